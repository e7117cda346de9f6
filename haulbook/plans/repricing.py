"""Find the loads affected by registry and price changes. Lines for all other loads are unaffected."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from haulbook.operators.intervals import (
    explode_date_buckets,
    date_bucket,
    merge_intervals,
)
from haulbook.operators.joins import lookup
from haulbook.operators.sieve import KeyMatchSplitter
from haulbook.plans.edits import ensure_unknown_driver
from haulbook.sources.changes import net, read_changes, build_signed_changes
from haulbook.sources.database import Snapshot
from haulbook.sources.schemas import (
    STORED_SPECS,
    DISPATCH_RATES,
    DRIVERS,
    FSC_RATES,
    LOADS,
    PRICE_TABLES,
    RATES,
    TableSpec,
)
from haulbook.sources.scratch import materialize

BOOK_TABLES = (DRIVERS, *PRICE_TABLES)


@dataclass(frozen=True)
class _Scope:
    """A matching rule: rows of `table` that satisfy the `rows` predicate apply to loads with the same `keys`."""

    table: TableSpec
    rows: str
    keys: str

    @property
    def key(self) -> str:
        """Hashed join key that lets all scopes share one join. A collision only causes redundant repricing."""
        return f"xxhash64({_SCOPES.index(self)}, {self.keys})"


_SCOPES = (
    _Scope(DRIVERS, "true", "lower(driver_name)"),
    _Scope(
        RATES,
        "company_name IS NOT NULL",
        "lower(pick_up), lower(drop_off), company_name",
    ),
    _Scope(RATES, "company_name IS NULL", "lower(pick_up), lower(drop_off)"),
    _Scope(DISPATCH_RATES, "driver_name IS NOT NULL", "company_name, driver_name"),
    _Scope(DISPATCH_RATES, "driver_name IS NULL", "company_name"),
    _Scope(FSC_RATES, "true", "calendar_slot"),
)


def match_loads_to_changes(
    loads: DataFrame,
    changes: Mapping[TableSpec, DataFrame],
    id_columns: Sequence[str] = ("load_id",),
) -> DataFrame:
    """Return the distinct pairs of a load's `id_columns` and the `mark` of each changed row that applies to it.

    Date intervals with the same key and mark are merged first, so a load matches at most one of them.
    """
    scopes = [scope for scope in _SCOPES if scope.table in changes]
    intervals = materialize(
        reduce(
            DataFrame.union, (_spans(scope, changes[scope.table]) for scope in scopes)
        )
    )
    merged = merge_intervals(intervals, ["scope", "mark"]).unionByName(
        intervals.where("start_date IS NULL").distinct()
    )

    scope_expr = f"explode(array({', '.join(scope.key for scope in scopes)})) AS scope"
    bucketed_loads = loads.withColumn("calendar_slot", date_bucket("delivery_date"))
    keyed_loads = bucketed_loads.selectExpr(*id_columns, "delivery_date", scope_expr)
    date_condition = (
        "start_date IS NULL OR delivery_date BETWEEN start_date AND end_date"
    )
    matched_loads = lookup(
        keyed_loads,
        merged,
        ["scope"],
        "inner",
        spread_by="load_id",
        where=date_condition,
    )
    return matched_loads.select(*id_columns, "mark").distinct()


def changed_loads(
    before: Snapshot, after: Snapshot, with_fallback: bool = False
) -> DataFrame:
    """Return before and after images, distinguished by `sign`, of loads whose lines may differ between two snapshots.

    Set `with_fallback` when both snapshots are priced as if they contained the `Unknown` driver.
    """

    def diff_table(spec: TableSpec) -> DataFrame:
        old, new = (
            _select_pricing_columns(snapshot, spec, with_fallback)
            for snapshot in (before, after)
        )
        return net(build_signed_changes(old, new)).selectExpr("*", "0 AS mark")

    old_version = before.version_of(LOADS)
    new_version = after.version_of(LOADS)
    load_changes = read_changes(after.stored(LOADS), old_version, new_version).select(
        *LOADS.columns, "sign"
    )
    book_changes = {
        spec: diff_table(spec)
        for spec in BOOK_TABLES
        if before.version_of(spec) != after.version_of(spec)
    }
    if not book_changes:
        return load_changes
    affected_ids = match_loads_to_changes(after.read(LOADS), book_changes).select(
        "load_id"
    )
    if old_version != new_version:
        load_changes = materialize(load_changes)
        affected_ids = lookup(
            affected_ids, load_changes.select("load_id"), ["load_id"], "left_anti"
        )
    affected_loads = KeyMatchSplitter(
        after.read(LOADS), materialize(affected_ids)
    ).matching()
    return load_changes.union(affected_loads.selectExpr("*", "explode(array(-1L, 1L))"))


def _spans(scope: _Scope, df: DataFrame) -> DataFrame:
    if scope.table is DRIVERS:
        df = df.selectExpr("*", "date(NULL) AS start_date", "date(NULL) AS end_date")
    elif scope.table is FSC_RATES:
        df = explode_date_buckets(df)
    return df.where(scope.rows).selectExpr(
        f"{scope.key} AS scope", "mark", "start_date", "end_date"
    )


def _select_pricing_columns(
    snapshot: Snapshot, spec: TableSpec, with_fallback: bool
) -> DataFrame:
    """Select the columns that affect pricing.

    The ids of streamed inserts are excluded because renumbering preserves their order.
    """
    if spec is DRIVERS:
        drivers = (
            ensure_unknown_driver(snapshot.read(spec))
            if with_fallback
            else snapshot.read(spec)
        )
        return drivers.selectExpr(
            "driver_name", "statement_type <=> 'individual' AS is_individual"
        )
    stable_id_expr = f"if(new_edit_id IS NULL, {spec.id_column}, NULL) AS kept_id"
    return snapshot.read(STORED_SPECS[spec]).selectExpr(
        f"* EXCEPT ({spec.id_column})", stable_id_expr
    )
