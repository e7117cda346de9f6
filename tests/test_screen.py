"""Test the semi join that prefilters rows with a Bloom filter."""

import pytest

from haulbook.operators.screen import semi_join
from haulbook.sources.scratch import materialize
from tests.support import settings, collect_values
from tests.test_large_batches import BROADCAST_FILTERS_ONLY_CONF


@pytest.mark.parametrize(
    ("null_safe", "spread_by", "key_type"),
    [(False, "id", "bigint"), (True, None, "bigint"), (False, None, "int")],
)
def test_semi_join_is_exact_with_null_and_duplicate_keys(
    spark, null_safe, spread_by, key_type
):
    df = materialize(spark.range(30_000).selectExpr("id", "nullif(id div 2, 5) AS key"))
    keys_df = spark.range(6000).selectExpr(
        f"{key_type}(nullif(id div 2 * 5, 5)) AS key"
    )
    with settings(spark, BROADCAST_FILTERS_ONLY_CONF):
        matched_df = semi_join(df, keys_df, spread_by, null_safe)
        assert collect_values(matched_df, "id") == [
            n for n in range(30_000) if n // 2 % 5 == 0 and (null_safe or n // 2 != 5)
        ]
    assert matched_df.columns == df.columns
