"""A mergeable quantile sketch stored as counts per logarithmic bucket (DDSketch; Masson, Rim and Lee, VLDB 2019).

Quantile estimates have a relative error of at most `ACCURACY`. Each group takes at most a few thousand rows,
regardless of its number of values. Sketches merge by summing counts, so the result is independent of
partitioning and row order, and the sketch of a new crawl can be merged into a stored one.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, when

from haulbook.operators.quantiles import add_cumulative_counts, lower_quantile

ACCURACY = 0.005
_GROWTH = (1 + ACCURACY) / (1 - ACCURACY)
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a sketch of `value_column` for each group of `keys`. Nulls are ignored, and negative values count as 0."""
    bucket = when(
        col(value_column) > 0, ceil(F.log(value_column) / log(_GROWTH))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.where(col(value_column).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's value count (`counted`) and one estimate column per `name: percentile` entry."""

    def estimate(percentile: int) -> Column:
        bucket = lower_quantile("bucket", percentile)
        return when(
            bucket > _ZERO_BUCKET, 2 * F.pow(_GROWTH, bucket) / (_GROWTH + 1)
        ).otherwise(0.0)

    estimates = (
        estimate(percentile).alias(name) for name, percentile in percentiles.items()
    )
    cumulative_counts = add_cumulative_counts(sketches, keys, "bucket", "count")
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("counted"), *estimates
    )
