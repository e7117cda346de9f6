"""Sums over many overlapping date ranges, computed as differences of prefix sums.

The range endpoints split the calendar into segments. Rows are summed per group and segment, then accumulated across
segments. A range's sum is the prefix sum at its last non-empty segment minus the prefix sum before its first, so it
needs two rows regardless of its length. A group has at most one segment per calendar day, so it always fits in a task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from haulbook.functions.aggregates import aggregate, stack_expr
from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.sources.scratch import materialize

RANGE = ("first_day", "last_day")


def range_sums(
    daily: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum `measures`, which must not be null, for each range and each group of `keys` that has rows in it.

    Both inputs should be materialized. `ranges` holds distinct pairs of `first_day` and `last_day`, both inclusive.
    An inverted range matches nothing. A range with two null bounds matches every row, even if its `date_col` is null.
    """
    calendar = materialize(_segments(daily.select(date_col), ranges))
    segmented = lookup(
        daily, calendar.toDF(date_col, "segment"), [date_col], spread_by=", ".join(keys)
    )
    sum_exprs = [f"sum({name}) AS {name}" for name in measures]
    # Use a fixed partition count: the rows are about to be exploded, which AQE cannot anticipate.
    repartitioned = segmented.repartition(
        int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    segment_sums = aggregate(
        repartitioned, [*keys, "coalesce(segment, 0) AS segment"], *sum_exprs
    )

    last_segment = calendar.selectExpr("coalesce(max(segment), 0)").first()[0]
    endpoints = _range_endpoints(ranges, calendar, last_segment)
    prefix_sums = _prefix_sums(segment_sums, keys, measures, last_segment)
    in_range = "segment BETWEEN _first AND _last"
    terms = lookup(
        prefix_sums,
        endpoints,
        ["opens", "edge"],
        "inner",
        spread_by=", ".join(keys),
        where=in_range,
    )
    return aggregate(terms.select(*RANGE, *keys, "term.*"), [*RANGE, *keys], *sum_exprs)


def _segments(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Map each row date and range endpoint to a `segment`. Segments start on a `first_day` or after a `last_day`."""
    boundaries = ranges.selectExpr(
        stack_expr(
            ["day", "begins"],
            "first_day, true",
            "last_day, false",
            "last_day + 1, true",
        )
    )
    all_days = aggregate(
        boundaries.union(days.selectExpr("*", "false")),
        ["day"],
        "bool_or(begins) AS begins",
    )
    return all_days.where("day IS NOT NULL").selectExpr(
        "day", "count_if(begins) OVER (ORDER BY day) AS segment"
    )


def _range_endpoints(
    ranges: DataFrame, calendar: DataFrame, last_segment: int
) -> DataFrame:
    """Return two rows per valid range: one for its first segment (`opens` is true) and one for its last."""
    lookups = [Lookup(calendar.toDF(name, f"{name}_segment"), [name]) for name in RANGE]
    segment_ranges = lookup_all(ranges, lookups).selectExpr(
        *RANGE,
        "coalesce(first_day_segment, 0) AS _first",
        f"coalesce(last_day_segment, {last_segment}) AS _last",
    )
    valid_ranges = segment_ranges.where("first_day IS NULL OR first_day <= last_day")
    return materialize(
        valid_ranges.selectExpr(
            "*", stack_expr(["opens", "edge"], "true, _first", "false, _last")
        )
    )


def _prefix_sums(
    segment_sums: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    last_segment: int,
) -> DataFrame:
    """Compute the signed prefix sum (`term`) for ranges that start or end at `edge`, filling across empty segments."""
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY segment)"
    cumulative = segment_sums.selectExpr(
        "*",
        f"lag(segment, 1, -1) {over_clause} + 1 AS reach_back",
        f"lead(segment, 1, {last_segment + 1}) {over_clause} - 1 AS reach_on",
        *(f"sum({name}) {over_clause} AS {name}_so_far" for name in measures),
    )
    start_terms = ", ".join(f"{name} - {name}_so_far AS {name}" for name in measures)
    end_terms = ", ".join(f"{name}_so_far AS {name}" for name in measures)
    return cumulative.selectExpr(
        "*", "explode(array(true, false)) AS opens"
    ).selectExpr(
        *keys,
        "segment",
        "opens",
        f"if(opens, struct({start_terms}), struct({end_terms})) AS term",
        "explode(if(opens, sequence(reach_back, segment), sequence(segment, reach_on))) AS edge",
    )
