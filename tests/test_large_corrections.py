"""Tests for correction batches that are too large to broadcast."""

from haulbook.jobs.upkeep import update_ledger
from haulbook.sources.changes import read_changes
from haulbook.sources.stored import StoredTable
from tests.support import collect_rows, settings
from tests.test_sieve import BROADCAST_BITMAPS_ONLY_CONF, shuffled_writes


def test_only_corrected_loads_are_shuffled(spark, tmp_path):
    ledger = StoredTable(spark, str(tmp_path / "ledger"))
    ledger.replace(
        spark.range(20_000).selectExpr("id AS load_id", "'Quarry' AS pick_up")
    )
    with settings(spark, BROADCAST_BITMAPS_ONLY_CONF), shuffled_writes(
        "pick_up"
    ) as shuffle_row_counts:
        update_ledger(
            ledger,
            spark.range(0, 20_000, 5).selectExpr(
                "id AS load_id", "'Pit' AS new_pick_up"
            ),
        )
    assert collect_rows(ledger.read()) == [
        (n, "Quarry" if n % 5 else "Pit") for n in range(20_000)
    ]
    assert collect_rows(read_changes(ledger, 1, 2), "count(*)", "sum(sign)") == [
        (8000, 0)
    ]
    assert max(shuffle_row_counts) == 8000
