"""A persistent key index that supports batch lookups without a full scan."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.schemas import TableSpec
from haulbook.sources.stored import StoredTable

DEFAULT_NUM_BUCKETS = 32
"""Sufficient for most ledgers. With far more buckets than keys per batch, partition pruning skips most Bloom filters too."""

MOST_PROBES = 20_000
"""Above this many keys, a batch matches too many Bloom filters to benefit from them, so its buckets are scanned in full."""

_BUCKET_COUNT = "buckets"


class BucketedKeyIndex(StoredTable):
    """An index of string keys, hash-partitioned into `buckets` directories. The bucket count is fixed at creation.

    Each row group of `keys_per_filter` keys has a Parquet Bloom filter on the hash. The false positive rate is
    one in a million, so a lookup rarely decodes row groups other than those containing the batch's duplicate keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        buckets: int = DEFAULT_NUM_BUCKETS,
        keys_per_filter: int = 12_500,
    ):
        super().__init__(
            spark, location, TableSpec("keys", {key: "string", "digest": "bigint"})
        )
        self.start_from([], {_BUCKET_COUNT: buckets})
        self.partition_by = ("bucket", f"pmod(digest, {self.progress[_BUCKET_COUNT]})")
        self.write_options = {
            "parquet.enable.dictionary": False,
            "parquet.block.row.count.limit": keys_per_filter,
            "parquet.bloom.filter.enabled#digest": True,
            "parquet.bloom.filter.expected.ndv#digest": keys_per_filter,
            "parquet.bloom.filter.fpp#digest": 1e-6,
        }

    def entries(self, df: DataFrame) -> DataFrame:
        """Return the index entries for `df`: each key and its hash."""
        return df.selectExpr(
            self.spec.id_column, f"xxhash64({self.spec.id_column}) AS digest"
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Return a superset of the indexed keys that occur in `df`. Callers must join on the key to drop false positives."""
        digests = (
            self.entries(df)
            .selectExpr("digest", f"{self.partition_by[1]} AS bucket")
            .distinct()
        )
        probe_rows = digests.take(MOST_PROBES + 1)
        if len(probe_rows) > MOST_PROBES:
            candidates = self.read_partitions(
                [bucket for (bucket,) in digests.select("bucket").distinct().collect()]
            )
        else:
            digest_literals = (
                ", ".join(f"{row.digest}L" for row in probe_rows) or "NULL"
            )
            candidates = self.read_partitions({row.bucket for row in probe_rows}).where(
                f"digest IN ({digest_literals})"
            )
        return candidates.select(self.spec.id_column)
