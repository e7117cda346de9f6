"""Tests for booking and pricing ticket batches that are too large to broadcast."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from haulbook.jobs.intake import Intake
from haulbook.operators import containment, joins
from haulbook.plans.names import Registry
from haulbook.plans.pricing import PriceBook
from haulbook.plans.tickets import filter_ledger_by_ticket_numbers
from haulbook.sources.buckets import BucketedKeyIndex
from haulbook.sources.schemas import DISPATCH_RATES, RAW_TICKETS, TICKET_PAYLOADS
from haulbook.sources.scratch import materialize
from haulbook.sources.stored import StoredTable
from haulbook.streaming import booking, intake
from haulbook.streaming.batches import MicroBatch
from tests.fleet import make_submission, make_ticket
from tests.support import make_df, collect_rows, rows_shuffled, settings, collect_values

BROADCAST_FILTERS_ONLY_CONF = {"spark.sql.autoBroadcastJoinThreshold": "2000"}


def numbers(spark, *bounds: int) -> DataFrame:
    return materialize(
        spark.range(*bounds).selectExpr("concat('T', id) AS ticket_number")
    )


def test_finds_existing_ticket_numbers_without_shuffling_full_ledger(spark):
    batch = numbers(spark, 99_900, 103_000)
    ledger = numbers(spark, 100_000)
    with (
        settings(spark, BROADCAST_FILTERS_ONLY_CONF),
        rows_shuffled(spark) as shuffle_row_counts,
    ):
        existing_numbers = collect_values(
            filter_ledger_by_ticket_numbers(batch, ledger), "ticket_number"
        )
    assert existing_numbers == [f"T{n}" for n in range(99_900, 100_000)]
    assert 0 < max(shuffle_row_counts) < 10_000


def test_lookup_skips_prefilter_when_table_and_batch_sizes_are_similar(spark):
    batch = numbers(spark, 2000)
    table = numbers(spark, 1000, 6000)
    broadcast_batch_only_conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(joins.input_bytes(batch))
    }
    with (
        settings(spark, broadcast_batch_only_conf),
        patch.object(joins, "materialize", wraps=materialize) as materialize_spy,
    ):
        assert joins.lookup(batch, table, ["ticket_number"], "inner").count() == 1000
    assert materialize_spy.call_count == 0


def test_substring_search_does_not_fetch_candidates_for_unused_anchors(spark):
    candidates = spark.range(300).selectExpr(
        "id", "concat('n', 100 + id) AS name", "'fleet' AS firm", "id AS standing"
    )
    queries = make_df(
        spark, "part string, company string, exactly string", [("n107", "fleet", None)]
    )
    substring_columns = {"part": "name", "company": "firm"}
    with patch.object(containment, "materialize", wraps=materialize) as materialize_spy:
        matches = containment.first_containing(
            queries,
            candidates,
            substring_columns,
            ("exactly", "name"),
            "id",
            "standing",
        )
    assert collect_values(matches, "standing") == [7]
    assert [
        call.args[0].count()
        for call in materialize_spy.call_args_list
        if "firm" in call.args[0].columns
    ] == [1]


@pytest.mark.parametrize("large", [True, False])
def test_first_batch_builds_ledger_and_registry_indexes_only_when_small(
    spark, database, tmp_path, large
):
    stream = booking.StreamIntake(
        Intake.of(database, RAW_TICKETS), str(tmp_path / "numbers"), buckets=4
    )
    base_tickets = make_df(
        spark, RAW_TICKETS, [make_ticket(0, "T1"), make_ticket(1, "N1")]
    )
    replicated = spark.range(10_001 if large else 2).crossJoin(base_tickets)
    tickets = materialize(
        replicated.selectExpr(
            "2 * id + ingest_seq AS ingest_seq", "* EXCEPT (id, ingest_seq)"
        )
    )
    with (
        patch.object(
            BucketedKeyIndex,
            "replace",
            autospec=True,
            side_effect=BucketedKeyIndex.replace,
        ) as ledger_index_spy,
        patch.object(
            Registry, "indexed", autospec=True, side_effect=Registry.indexed
        ) as registry_index_spy,
    ):
        accepted = stream.admit(tickets).where("outcome = 'accepted'")
    assert collect_rows(accepted, "ticket_number", "ingest_seq") == [("N1", 1)]
    assert (ledger_index_spy.call_count, registry_index_spy.call_count) == (
        (0, 0) if large else (1, 1)
    )
    assert collect_values(stream.admit(base_tickets), "reason") == ["ledger", "ledger"]


def test_balance_stream_caches_prices_until_a_price_table_changes(
    spark, database, tmp_path
):
    with patch.object(intake, "for_each_batch") as for_each_batch_mock:
        intake.stream_balances(
            None, str(tmp_path / "progress"), database, str(tmp_path / "balances")
        )

    def run_batch(batch_id: int) -> list[tuple]:
        batch_handler = for_each_batch_mock.call_args.args[2]
        batch_handler(
            MicroBatch(
                make_df(
                    spark, TICKET_PAYLOADS, [make_submission(batch_id, f"N{batch_id}")]
                ),
                "stream",
                batch_id,
            )
        )
        return collect_rows(
            StoredTable(spark, str(tmp_path / "balances")).read(),
            "tickets",
            "final_total",
        )

    with patch.object(PriceBook, "read", wraps=PriceBook.read) as read_spy:
        assert (run_batch(1), run_batch(2), read_spy.call_count) == (
            [(1, "255.65")],
            [(2, "511.30")],
            1,
        )
        database.stored(DISPATCH_RATES).replace(database.read(DISPATCH_RATES).limit(0))
        assert (run_batch(3), read_spy.call_count) == ([(3, "511.30")], 2)
