"""Operators on date intervals with inclusive `start_date` and `end_date` bounds.

Inverted intervals are empty. Null is treated as a regular key value. Rows are deduplicated by date before
a group is shuffled to one task, so its size there is bounded by the date range rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from haulbook.operators.joins import lookup
from haulbook.operators.sizing import repartition_if_needed

IS_NON_EMPTY = "start_date <= end_date"

DATE_BUCKETS = 256
"""Number of eight-day buckets. Bucket numbers wrap around, which caps the buckets per interval."""


def _bucket_number(date_col: str) -> str:
    return f"shiftright(unix_date({date_col}), 3)"


def date_bucket(date_col: str) -> Column:
    """Return an equi-join key for joining dates to intervals that have no other join key."""
    return expr(f"pmod({_bucket_number(date_col)}, {DATE_BUCKETS})")


def explode_date_buckets(intervals: DataFrame) -> DataFrame:
    """Emit one row per date bucket (`calendar_slot`) an interval overlaps. The join must still check the date range."""
    first = _bucket_number("start_date")
    last = _bucket_number("end_date")
    return (
        intervals.where(IS_NON_EMPTY)
        .selectExpr(
            "*",
            f"explode(sequence({first}, least({last}, {first} + {DATE_BUCKETS - 1}))) AS _slot",
        )
        .selectExpr(*intervals.columns, f"pmod(_slot, {DATE_BUCKETS}) AS calendar_slot")
    )


def flatten_intervals(
    intervals: DataFrame, keys: Sequence[str], priority_col: str
) -> DataFrame:
    """Split each group's intervals into non-overlapping segments, keeping the maximum `priority_col` for each.

    A group is split at every interval boundary, which gives at most two segments per interval.
    Overlaps between intervals with the same start date are resolved first. A segment then has at most
    one candidate per start date, regardless of how many intervals the group has.
    """
    max_priority = expr(f"max({priority_col}) AS {priority_col}")
    partition_by = f"PARTITION BY {', '.join(keys)}"
    higher_priority_window = f"{partition_by}, start_date ORDER BY {priority_col} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    effective_start = f"coalesce(max(end_date) OVER ({higher_priority_window}) + 1, start_date) AS opens"
    trimmed = (
        intervals.where(IS_NON_EMPTY)
        .groupBy(*keys, "start_date", "end_date")
        .agg(max_priority)
        .repartition(*keys)
        .selectExpr("*", effective_start, "end_date + 1 AS closes")
        .where("opens < closes")
    )
    boundaries = f"sort_array(array_union(collect_set(opens) OVER ({partition_by}), collect_set(closes) OVER ({partition_by})))"
    return (
        trimmed.selectExpr("*", f"{boundaries} AS cuts")
        .selectExpr(
            "*",
            "explode(sequence(array_position(cuts, opens), array_position(cuts, closes) - 1)) AS piece",
        )
        .groupBy(
            *keys,
            expr("cuts[piece - 1] AS start_date"),
            expr("cuts[piece] - 1 AS end_date"),
        )
        .agg(max_priority)
    )


def _with_previous_max_end(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and start date, with `reach`: the latest end date of intervals that start earlier."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    longest = (
        intervals.where(IS_NON_EMPTY)
        .groupBy(*keys, "start_date")
        .agg(expr("max(end_date) AS end_date"))
    )
    return longest.withColumn("reach", F.max("end_date").over(preceding_window))


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's adjacent or overlapping intervals into maximal contiguous date ranges."""
    new_range_start = expr("if(start_date <= reach + 1, NULL, start_date)")
    range_start = F.max(new_range_start).over(
        Window.partitionBy(*keys).orderBy("start_date")
    )
    ranges = _with_previous_max_end(intervals, keys).withColumn(
        "start_date", range_start
    )
    return ranges.groupBy(*keys, "start_date").agg(expr("max(end_date) AS end_date"))


def find_gaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the uncovered date ranges between each group's intervals."""
    return (
        _with_previous_max_end(intervals, keys)
        .where("start_date > reach + 1")
        .selectExpr(
            *keys,
            "reach + 1 AS gap_start",
            "start_date - 1 AS gap_end",
            "datediff(start_date, reach) - 1 AS gap_days",
        )
    )


def find_overlaps(intervals: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return each group's overlapping pairs, as `first` and `second` values of `id_col`, with the overlap dates.

    Two intervals overlap when one contains the other's start date. Each interval is therefore equi-joined
    on the start dates it contains, which avoids generating non-overlapping pairs.
    """
    non_empty = intervals.where(IS_NON_EMPTY).select(
        *keys, id_col, "start_date", "end_date"
    )
    starts = non_empty.selectExpr(*keys, "start_date AS overlap_start").distinct()
    contains_start = "overlap_start BETWEEN start_date AND end_date"
    repartitioned = repartition_if_needed(non_empty, id_col, growth=20)
    left = lookup(
        repartitioned,
        starts,
        keys,
        "inner",
        spread_by=id_col,
        where=contains_start,
        null_safe=True,
    )

    right = non_empty.selectExpr(
        *keys,
        "start_date AS overlap_start",
        f"{id_col} AS other",
        "end_date AS other_end",
    )
    dedup_condition = f"start_date < overlap_start OR {id_col} < other"
    pairs = lookup(
        left,
        right,
        [*keys, "overlap_start"],
        "inner",
        spread_by=id_col,
        where=dedup_condition,
        null_safe=True,
    )
    return pairs.selectExpr(
        *keys,
        f"least({id_col}, other) AS first",
        f"greatest({id_col}, other) AS second",
        "overlap_start",
        "least(end_date, other_end) AS overlap_end",
    )
