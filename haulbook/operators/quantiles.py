"""Exact quantiles computed from value counts, so that no single task has to hold all rows of a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative count `at_or_below` and the total `counted` to a per-group histogram, ignoring null values."""
    non_null_count = f"sum(if({value_col} IS NULL, 0, {count_col}))"
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {value_col}"
    return histogram.selectExpr(
        "*",
        f"{non_null_count} OVER ({window_spec}) AS at_or_below",
        f"{non_null_count} OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS counted",
    )


def lower_quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least `percent` percent of the rows at or below it.

    Apply it to the output of `add_cumulative_counts`.
    """
    return expr(
        f"min({value_col}) FILTER (WHERE 100 * at_or_below >= {percent} * counted)"
    )
