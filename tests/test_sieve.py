"""Test bulk deletes and upserts by key that avoid shuffling the large target table."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from haulbook.operators.sieve import KeyMatchSplitter
from haulbook.sources.scratch import materialize
from haulbook.sources.stored import StoredTable
from tests.support import collect_rows, settings

BROADCAST_BITMAPS_ONLY_CONF = {"spark.sql.autoBroadcastJoinThreshold": "8k"}


@contextmanager
def shuffled_writes(column: str) -> Iterator[list[int]]:
    """Record the row count of each Parquet write in the block that includes `column` and requires a shuffle."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        df = writer._df
        if column in df.columns and re.search(
            r"\bExchange ", df._jdf.queryExecution().executedPlan().toString()
        ):
            row_counts.append(df.sparkSession.read.parquet(path).count())

    with patch.object(DataFrameWriter, "parquet", write_and_record):
        yield row_counts


def test_splitter_matches_semi_and_anti_joins_with_duplicate_and_null_keys(spark):
    df = materialize(
        spark.range(0, 20_000, 1, 2).selectExpr(
            "nullif(id % 9000, 7) AS key", "id AS note"
        )
    )
    keys_df = spark.range(0, 30_000, 3).selectExpr("nullif(id % 12000, 0) AS key")
    with settings(spark, BROADCAST_BITMAPS_ONLY_CONF):
        splitter = KeyMatchSplitter(df, keys_df, null_safe=True)
        matched_rows = collect_rows(splitter.matching(), "note")
        unmatched_rows = collect_rows(splitter.others(), "note")
    expected_matches = {
        n for n in range(20_000) if n % 9000 == 7 or (n % 3 == 0 and n % 9000)
    }
    assert matched_rows == [(n,) for n in sorted(expected_matches)]
    assert unmatched_rows == [(n,) for n in range(20_000) if n not in expected_matches]


def test_merge_shuffles_only_new_rows(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "a table"), partition_by=("half", "id div 10000")
    )
    table.replace(spark.range(20_000).selectExpr("id", "'old' AS note"))
    with settings(spark, BROADCAST_BITMAPS_ONLY_CONF), shuffled_writes(
        "note"
    ) as shuffled_row_counts:
        table.merge(
            spark.range(0, 20_000, 4),
            spark.range(0, 20_000, 8).selectExpr("id", "'new' AS note"),
        )
    assert shuffled_row_counts == [2500]
    assert collect_rows(table.read()) == [
        (n, "old" if n % 4 else "new") for n in range(20_000) if n % 8 != 4
    ]
    assert table.read_partitions([1]).count() == 8750
