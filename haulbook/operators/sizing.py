"""Input size estimates for deciding when to broadcast, materialize or repartition a DataFrame."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from haulbook.sources.scratch import materialize

BYTES_WORTH_A_TASK = 512 * 1024

BYTES_PER_SPLIT = 32 * 1024 * 1024
"""Assumed size of a Parquet row group. Files can only be split at row group boundaries."""

MAX_INFLATION = 8
"""Maximum decoded size of a broadcast table, as a multiple of the threshold that Spark applies to file sizes."""

_decoded_size_cache: dict[tuple, int] = {}
_MAX_CACHED_SIZES = 1024


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the sources of `df`. A source of unknown size is treated as very large."""
    return sum(size for _, size in _get_source_sizes(df))


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` is an untransformed source, in which case `input_bytes` is its own size."""
    return df._jdf.queryExecution().analyzed().nodeName() in (
        "LogicalRelation",
        "LocalRelation",
    )


def broadcast_limit(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, growth: float = 1) -> bool:
    """Return whether `df`, which has at most `growth` rows per input row, is small enough to broadcast.

    The stored size of its inputs must be within `spark.sql.autoBroadcastJoinThreshold`. Because a small file can
    decode to any size, inputs that pass are then scanned, once per application, to measure their decoded size.
    """
    threshold = broadcast_limit(df.sparkSession)
    sources = _get_source_sizes(df)
    if df.isStreaming or sum(size for _, size in sources) * growth > threshold:
        return False
    return (
        sum(_decoded_bytes(df.sparkSession, *source) for source in sources) * growth
        <= MAX_INFLATION * threshold
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless its inputs are small enough that recomputing it is cheaper."""
    return df if fits_broadcast(df) else materialize(df)


def repartition_if_needed(
    df: DataFrame, partition_col: str, growth: int = 1
) -> DataFrame:
    """Repartition an input that has too few files to keep all cores busy during expensive per-row work.

    `growth` is the factor by which that work expands a row. An input with enough parallelism is returned unchanged.
    """
    if df.isStreaming:
        return df
    size = input_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size * growth // BYTES_WORTH_A_TASK,
    )
    if num_partitions <= max(1, size // BYTES_PER_SPLIT):
        return df
    if growth == 1:
        return (
            df
            if num_partitions <= len(df.inputFiles())
            else df.repartition(num_partitions, partition_col)
        )
    # Hash the key, as Spark would optimize away a repartition on a key that the data is already partitioned by.
    return df.repartition(num_partitions, xxhash64(partition_col))


def _get_source_sizes(df: DataFrame) -> list[tuple[JavaObject, int]]:
    jvm_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [jvm_leaves.apply(i) for i in range(jvm_leaves.size())]
    return [(leaf, int(str(leaf.computeStats().sizeInBytes()))) for leaf in leaves]


def _decoded_bytes(spark: SparkSession, source: JavaObject, stored_bytes: int) -> int:
    """Estimate a source's decoded size as eight bytes per value, plus the length of each variable-length value."""
    if source.nodeName() != "LogicalRelation":
        return stored_bytes
    cache_key = (source.semanticHash(), stored_bytes)
    if (size := _decoded_size_cache.get(cache_key)) is None:
        df = DataFrame(
            spark._jsparkSession.baseRelationToDataFrame(source.relation()), spark
        )
        variable_length_cols = [
            name
            for name, dtype in df.dtypes
            if dtype in ("string", "binary") or "<" in dtype
        ]
        length_exprs = (
            f" + coalesce(octet_length(string(`{name.replace('`', '``')}`)), 0)"
            for name in variable_length_cols
        )
        df = df if stored_bytes > 2 * BYTES_WORTH_A_TASK else df.coalesce(1)
        size = (
            df.selectExpr(
                f"sum({8 * len(df.columns)}L{''.join(length_exprs)})"
            ).collect()[0][0]
            or 0
        )
        if len(_decoded_size_cache) >= _MAX_CACHED_SIZES:
            _decoded_size_cache.clear()
        _decoded_size_cache[cache_key] = size
    return size
