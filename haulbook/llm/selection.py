"""Distributed selection of the k-th smallest key without a full sort or shuffle (Saukas and Song, 1998).

Each partition computes the median of its remaining keys. The pivot is the median of those medians, weighted by
partition size. At least a quarter of the remaining keys lie on each side of it, so every pass discards at least a
quarter, and usually half.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, lit, when

from haulbook.llm.row_batches import map_batches
from haulbook.sources.scratch import materialize, scratch_scope

Key = tuple[int, int]

_REWRITE_THRESHOLD = 64
"""Rematerialize the remaining keys once they shrink by this factor, keeping the total cost to a few scans."""

_KEYS_PER_PARTITION = 1 << 22
_BELOW, _AT, _ABOVE = -1, 0, 1


def compare_to_key(key: Key, major: Column, minor: Column) -> Column:
    """Return -1, 0 or 1 when (`major`, `minor`) is less than, equal to or greater than `key`."""
    row_key = array(major, minor)
    target = array(*(lit(part).cast("long") for part in key))
    return (
        when(row_key < target, _BELOW)
        .when(row_key == target, _AT)
        .when(row_key > target, _ABOVE)
    )


@scratch_scope()
def kth_least(keys: DataFrame, k: int) -> Key:
    """Return the `k`-th smallest key (one-based), counting duplicates.

    `keys` must be a materialized DataFrame of two non-null long columns.
    """
    keys = keys.toDF("major", "minor")
    medians = _collect_partition_medians(keys.withColumn("side", lit(_AT)))[_AT]
    num_materialized = _total_size(medians)
    if not 1 <= k <= num_materialized:
        raise ValueError(f"There is no place {k} among {num_materialized} keys.")
    while True:
        pivot = _weighted_median(medians)
        keys_with_side = keys.withColumn(
            "side", compare_to_key(pivot, col("major"), col("minor"))
        )
        side_medians = _collect_partition_medians(keys_with_side)
        num_below = _total_size(side_medians[_BELOW])
        num_at_or_below = _total_size(side_medians[_BELOW]) + _total_size(
            side_medians[_AT]
        )
        if num_below < k <= num_at_or_below:
            return pivot
        target_side, k = (
            (_BELOW, k) if k <= num_below else (_ABOVE, k - num_at_or_below)
        )
        keys = keys_with_side.where(col("side") == target_side).drop("side")
        medians = side_medians[target_side]
        if _total_size(medians) * _REWRITE_THRESHOLD <= num_materialized:
            num_materialized = _total_size(medians)
            keys = materialize(
                keys.repartition(
                    num_materialized // _KEYS_PER_PARTITION + 1, "major", "minor"
                )
            )


def _collect_partition_medians(keys_with_side: DataFrame) -> dict[int, list[Row]]:
    """Collect each partition's `size` and median per side of the pivot, so the next pivot needs no extra pass."""
    rows = map_batches(
        keys_with_side,
        _compute_partition_medians,
        "side int, size bigint, major bigint, minor bigint",
    ).collect()
    return {
        side: [row for row in rows if row.side == side]
        for side in (_BELOW, _AT, _ABOVE)
    }


def _compute_partition_medians(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    if not (batches := list(batches)):
        return
    majors, minors, sides = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    for side in np.unique(sides).tolist():
        major = majors[sides == side]
        minor = minors[sides == side]
        middle = len(major) // 2
        median = np.partition(major, middle)[middle]
        tie_index = middle - np.count_nonzero(major < median)
        yield side, len(major), int(median), int(
            np.partition(minor[major == median], tie_index)[tie_index]
        )


def _weighted_median(medians: Sequence[Row]) -> Key:
    sorted_medians = sorted((row.major, row.minor, row.size) for row in medians)
    total = _total_size(medians)
    cum_weights = accumulate(size for _, _, size in sorted_medians)
    return next(
        median[:2]
        for median, weight in zip(sorted_medians, cum_weights, strict=True)
        if 2 * weight >= total
    )


def _total_size(medians: Sequence[Row]) -> int:
    return sum(row.size for row in medians)
