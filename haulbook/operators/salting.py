"""Hot key detection and salting for skewed joins.

Adaptive query execution also splits skewed joins, but not in streaming queries, not next to an aggregate,
and not without losing the partitioning that a subsequent join could reuse.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

SALT = "_salt"

BUCKETS_PER_PARTITION = 256
"""Keys are counted in hash buckets, so the histogram has a fixed size regardless of key cardinality."""

PARTS_PER_PARTITION = 8
"""A hot key is split into parts this many times smaller than a partition, since several may hash to the same one."""


@dataclass(frozen=True)
class HotKeys:
    """Maps each list of join key columns to a SQL expression for the number of salts (`parts`) of a row's key."""

    parts: Mapping[tuple[str, ...], str]

    @classmethod
    def among(cls, df: DataFrame, key_lists: Iterable[Sequence[str]]) -> "HotKeys":
        """Detect hot keys for all `key_lists` in one pass, and allocate salts in proportion to their row counts."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_parts = PARTS_PER_PARTITION * num_partitions
        num_buckets = BUCKETS_PER_PARTITION * num_partitions
        dtypes = dict(df.dtypes)
        bucket_exprs = {}
        for keys in dict.fromkeys(map(tuple, key_lists)):
            typed_keys = ", ".join(f"CAST({key} AS {dtypes[key]})" for key in keys)
            bucket_exprs[keys] = (
                f"({len(bucket_exprs) * num_buckets} + pmod(xxhash64({typed_keys}), {num_buckets}))"
            )
        if not bucket_exprs:
            return cls({})

        # The null bucket counts every row, giving the total. Per key list, fewer than `num_parts` buckets can be hot.
        bucketed = df.selectExpr(
            f"explode(array(NULL, {', '.join(bucket_exprs.values())})) AS bucket"
        )
        top_counts = dict(
            bucketed.groupBy("bucket")
            .count()
            .orderBy(desc("count"))
            .take(1 + num_parts * len(bucket_exprs))
        )
        total = top_counts.pop(None, 0)
        hot_buckets = {
            bucket: ceil(size * num_parts / total)
            for bucket, size in top_counts.items()
            if size * num_parts > total
        }

        parts = {}
        for i, (keys, bucket_expr) in enumerate(bucket_exprs.items()):
            if salt_counts := {
                f"{bucket}L": count
                for bucket, count in hot_buckets.items()
                if bucket // num_buckets == i
            }:
                entries = ", ".join(
                    f"{bucket}, {count}" for bucket, count in salt_counts.items()
                )
                parts[keys] = (
                    f"if({bucket_expr} IN ({', '.join(salt_counts)}), map({entries})[{bucket_expr}], 1)"
                )
        return cls(parts)

    def split(self, df: DataFrame, keys: Sequence[str], spread_by: str) -> DataFrame:
        """Add a deterministic salt from the hash of `spread_by`, so a row keeps its salt when a task is retried."""
        return df.withColumn(
            SALT, expr(f"pmod(xxhash64({spread_by}), {self.parts.get(tuple(keys), 1)})")
        )

    def repeat(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return df.withColumn(
            SALT, expr(f"explode(sequence(0L, {self.parts.get(tuple(keys), 1)} - 1))")
        )
