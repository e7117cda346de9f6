"""Join large DataFrames to lookup tables whose size is not known in advance.

A table is broadcast when it passes `fits_broadcast`. Otherwise both sides are shuffled, and hot keys
with too many rows for one task are salted. Hot keys are counted in a single pass for all tables,
so building the plan triggers Spark jobs when the tables are large.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from haulbook.operators.salting import SALT, HotKeys
from haulbook.operators.sizing import fits_broadcast, input_bytes, is_plain_scan
from haulbook.sources.scratch import materialize

_MIN_PRUNE_RATIO = 4
"""Minimum ratio of total table size to batch size for pruning to pay off, since it takes several extra jobs."""


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table and its join specification: left, inner, semi or anti.

    `on` lists the join keys present on both sides, and `where` is an additional SQL join condition. Table
    columns that start with an underscore are used only by that condition and are dropped after the join.
    `growth` is an upper bound on the table's rows per input row; materialize a table that has no such bound.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    where: str | None = None
    null_safe: bool = False
    growth: int = 1

    @cached_property
    def is_small(self) -> bool:
        return fits_broadcast(self.table, self.growth)

    def materialized(self) -> "Lookup":
        """Return a copy with the table materialized for reuse."""
        return replace(
            self,
            table=self.table if is_plain_scan(self.table) else materialize(self.table),
            growth=1,
        )

    def measured(self) -> "Lookup":
        """Return a copy sized against the current broadcast threshold.

        A table derived from large inputs may still be small, so it is materialized to measure its actual size.
        """
        uncached = replace(self)
        return uncached if uncached.is_small else uncached.materialized()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: str | None = None,
    where: str | None = None,
    null_safe: bool = False,
    growth: int = 1,
) -> DataFrame:
    """Join one table to `rows`. See `Lookup` and `lookup_all` for the arguments."""
    return lookup_all(
        rows, [Lookup(table, on, how, where, null_safe, growth)], spread_by
    )


def lookup_all(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    spread_by: str | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join several tables to `rows`. Join order is unspecified, so all join keys must already be in `rows`.

    `spread_by` is a SQL list of columns that distinguish rows with the same key, used to salt hot keys.
    Omit it when `rows` cannot be skewed. If `hot_keys` were precomputed on representative data,
    `rows` is read only once and may be a stream. Otherwise its key columns are scanned up front,
    which also lets tables whose join keys are subsets of another's share one shuffle of the rows.
    """
    steps = [step.measured() for step in lookups]
    small = [step for step in steps if step.is_small]
    large = [step for step in steps if not step.is_small]
    joined = rows
    if large and (batch_keys := _get_keys_if_small(rows, large)):
        joined = reduce(
            _join,
            (_choose_join_strategy(_prune_lookup(step, batch_keys)) for step in large),
            rows,
        )
    elif not large or spread_by is None or (rows.isStreaming and hot_keys is None):
        joined = reduce(_join, map(_force_shuffle_join, large), rows)
    else:
        groups = [[step] for step in large] if hot_keys else _group_by_join_keys(large)
        hot_keys = hot_keys or HotKeys.among(rows, [step.on for step in large])
        for group in groups:
            distinct_keys = rows.select(*group[0].on).distinct()
            joined = _join_salted(
                joined,
                [_align_join_keys(step, distinct_keys, hot_keys) for step in group],
                spread_by,
                hot_keys,
            )
    return reduce(_join, map(_choose_join_strategy, small), joined)


def _group_by_join_keys(steps: Sequence[Lookup]) -> list[list[Lookup]]:
    """Group lookups so that each one's join keys are a subset of those of the first lookup in its group."""
    groups: list[list[Lookup]] = []
    for step in sorted(steps, key=lambda step: -len(step.on)):
        for group in groups:
            if set(step.on) <= set(group[0].on):
                group.append(step)
                break
        else:
            groups.append([step])
    return groups


def _get_keys_if_small(rows: DataFrame, steps: Sequence[Lookup]) -> DataFrame | None:
    """Return the batch's join key columns if it is small enough for pruning, otherwise None.

    Small inputs can still produce many rows, so the keys are materialized to measure their actual size.
    """
    if _MIN_PRUNE_RATIO * input_bytes(rows) > sum(
        input_bytes(step.table) for step in steps
    ) or not fits_broadcast(rows):
        return None
    keys = materialize(
        rows.select(*dict.fromkeys(key for step in steps for key in step.on))
    )
    return keys if fits_broadcast(keys) else None


def _prune_lookup(step: Lookup, batch_keys: DataFrame) -> Lookup:
    """Filter the table to rows matching `batch_keys`. The result may be small enough to broadcast."""
    key_filter = Lookup(
        broadcast(batch_keys.select(*step.on)),
        step.on,
        "left_semi",
        null_safe=step.null_safe,
    )
    return replace(step, table=_join(step.table, key_filter)).materialized()


def _align_join_keys(
    step: Lookup, distinct_keys: DataFrame, hot_keys: HotKeys
) -> Lookup:
    """Re-key a table on all columns of `distinct_keys`, as Spark only reuses partitioning for identical join keys."""
    keys = distinct_keys.columns
    if set(step.on) == set(keys):
        table = step.table if step.null_safe else step.table.dropna(subset=keys)
    else:
        table = _join_salted(
            distinct_keys,
            [replace(step, how="inner", where=None)],
            ", ".join(keys),
            hot_keys,
        )
    return replace(step, table=table, on=keys, null_safe=True)


def _join_salted(
    rows: DataFrame, steps: Sequence[Lookup], spread_by: str, hot_keys: HotKeys
) -> DataFrame:
    keys = steps[0].on
    salted = (
        _force_shuffle_join(
            replace(step, table=hot_keys.repeat(step.table, keys), on=[*keys, SALT])
        )
        for step in steps
    )
    return reduce(_join, salted, hot_keys.split(rows, keys, spread_by)).drop(SALT)


def _choose_join_strategy(step: Lookup) -> Lookup:
    return (
        replace(step, table=broadcast(step.table))
        if step.is_small
        else _force_shuffle_join(step)
    )


def _force_shuffle_join(step: Lookup) -> Lookup:
    """Hint a sort-merge join so Spark does not broadcast based on its estimate, which uses compressed file sizes."""
    return replace(step, table=step.table.hint("merge"))


def _join(rows: DataFrame, step: Lookup) -> DataFrame:
    key_aliases = {key: f"_on_{key}" for key in step.on}
    table = step.table.withColumnsRenamed(key_aliases)
    conditions = [
        f"{key} {'<=>' if step.null_safe else '='} {alias}"
        for key, alias in key_aliases.items()
    ]
    temp_cols = list(key_aliases.values())
    if step.where:
        conditions.append(f"({step.where})")
        temp_cols = [name for name in table.columns if name.startswith("_")]
    return rows.join(table, expr(" AND ".join(conditions)), step.how).drop(*temp_cols)
