"""Tests for streaming jobs across restarts, replayed batches and late-arriving data."""

from unittest.mock import patch

import pytest

from haulbook.jobs.intake import Intake
from haulbook.jobs.upkeep import apply_load_corrections, merge_price_edits
from haulbook.plans.pricing import PriceBook, read_statements
from haulbook.plans.reports import panel_totals
from haulbook.queries import streams
from haulbook.sources.buckets import BucketedKeyIndex
from haulbook.sources.schemas import (
    DRIVERS,
    FSC_RATES,
    LOAD_CORRECTIONS,
    LOADS,
    PRICE_EDITS,
    RAW_TICKETS,
    TICKET_PAYLOADS,
)
from haulbook.sources.stored import StoredTable
from haulbook.streaming import booking, intake, monitoring, price_edits, pricing
from haulbook.streaming.batches import read_inbox
from haulbook.streaming.sessions import stream_session_changes
from tests.fleet import (
    LOAD_ROWS,
    RIDGE,
    make_correction,
    make_price_edit,
    make_submission,
    make_ticket,
)
from tests.support import (
    Inbox,
    make_df,
    collect_rows,
    stopped_before_commit,
    collect_values,
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_ingest_deduplicates_ticket_numbers_across_batches(spark, database, tmp_path):
    inbox = Inbox(spark, tmp_path, RAW_TICKETS, intake.stream_ingest, database=database)
    inbox.deliver(make_ticket(1, "N1"), make_ticket(2, "N2", tons=None))
    redated = make_ticket(3, "N1", delivery_date="2030-01-01")
    very_late = make_ticket(4, "N2", delivery_date="2001-01-01")
    inbox.deliver(redated, very_late, make_ticket(5, None))
    inbox.replay_last_batch()
    new_loads_df = database.stored(LOADS).read().where("load_id > 10")
    assert collect_rows(new_loads_df, "ticket_number", "ingest_seq") == [
        ("N1", 1),
        ("N2", 4),
    ]
    assert collect_values(database.quarantine(RAW_TICKETS).read(), "ingest_seq") == [
        2,
        5,
    ]


def test_ticket_index_is_rebuilt_after_restore_but_not_after_correction(
    spark, database, tmp_path
):
    inbox = Inbox(spark, tmp_path, RAW_TICKETS, intake.stream_ingest, database=database)
    snapshot_df = database.stored(LOADS).read()
    inbox.deliver(make_ticket(1, "N1"))
    with patch.object(
        BucketedKeyIndex, "replace", autospec=True, side_effect=BucketedKeyIndex.replace
    ) as spy_replace:
        apply_load_corrections(
            database, make_df(spark, LOAD_CORRECTIONS, [make_correction(1, 11, tons=5)])
        )
        inbox.deliver(make_ticket(2, "N1"), make_ticket(3, "N2", tons=7))
        new_loads_df = database.read(LOADS).where("load_id > 10")
        assert collect_rows(new_loads_df, "ticket_number", "tons") == [
            ("N1", "5.00"),
            ("N2", "7.00"),
        ]
        assert spy_replace.call_count == 0

        database.stored(LOADS).replace(snapshot_df)
        inbox.deliver(make_ticket(4, "N1"))
        assert collect_values(
            database.stored(LOADS).read().where("load_id > 10"), "ingest_seq"
        ) == [4]
        assert spy_replace.call_count == 1


def test_dedup_state_survives_replay(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path, RAW_TICKETS, intake.stream_dedup, output=output)
    inbox.deliver(
        make_ticket(9, "A", submitted_at="2030-01-01"),
        make_ticket(8, ""),
        make_ticket(7, None),
    )
    inbox.replay_last_batch()
    inbox.deliver(
        make_ticket(1, "A"),
        make_ticket(2, "a", submitted_at="2001-01-01"),
        make_ticket(3, ""),
    )
    assert collect_rows(
        StoredTable(spark, output).read(), "ticket_number", "ingest_seq"
    ) == [("", 8), ("A", 9), ("a", 2)]


def test_second_stream_to_same_sink_is_not_treated_as_replay(spark, tmp_path, output):
    for seq in (1, 2):
        Inbox(
            spark, tmp_path / str(seq), RAW_TICKETS, intake.stream_dedup, output=output
        ).deliver(make_ticket(seq, "A"))
    assert collect_values(StoredTable(spark, output).read(), "ingest_seq") == [1, 2]


def test_dedup_emits_one_unmodified_input_row_per_ticket_number(spark, data_dir):
    result_df = streams.stream_dedup(spark, data_dir)
    input_rows = set(
        collect_rows(
            spark.read.parquet(f"{data_dir}/raw_tickets.parquet"), *result_df.columns
        )
    )
    output_rows = collect_rows(result_df)
    assert set(output_rows) <= input_rows
    assert [row[0] for row in output_rows] == sorted(
        {row[0] for row in input_rows} - {None}
    )


def test_balances_recover_from_failure_after_ledger_commit(
    spark, database, tmp_path, output
):
    inbox = Inbox(
        spark,
        tmp_path,
        TICKET_PAYLOADS,
        intake.stream_balances,
        database=database,
        output=output,
    )
    inbox.deliver(make_submission(1, "N1"), (2, "2025-03-20", None))
    with stopped_before_commit("output"):
        inbox.deliver(
            make_submission(1, "N1"),
            make_submission(3, "N3", delivery_date="2025-03-21"),
        )
    assert database.read(LOADS).count() == 12

    inbox.restart()
    balances_df = StoredTable(spark, output).read()
    balances = collect_rows(
        balances_df, "statement_recipient", "tickets", "final_total", "last_delivery"
    )
    assert balances == [(RIDGE, 2, "511.30", "2025-03-21")]
    assert database.read(LOADS).count() == 12


@pytest.mark.parametrize(
    ("job", "in_batch"),
    [
        (pricing.stream_statements, lambda df: df),
        (pricing.stream_scorecards, panel_totals),
    ],
)
def test_pricing_streams_match_batch_result(
    spark, database, tmp_path, output, job, in_batch
):
    inbox = Inbox(
        spark, tmp_path, LOADS, job, book=PriceBook.read(database), output=output
    )
    inbox.deliver(*LOAD_ROWS[5:])
    inbox.deliver(*LOAD_ROWS[:5])
    inbox.replay_last_batch()
    assert collect_rows(StoredTable(spark, output).read()) == collect_rows(
        in_batch(read_statements(database))
    )


def test_late_price_edits_do_not_undo_newer_updates_or_deletes(
    spark, database, tmp_path
):
    def fsc_edit(edit_id, row_id, **fields):
        return make_price_edit(edit_id, "fsc_rates", row_id, **fields)

    inbox = Inbox(
        spark, tmp_path, PRICE_EDITS, price_edits.stream_price_edits, database=database
    )
    inbox.deliver(
        fsc_edit(10, 1),
        fsc_edit(11, 2, fsc_percentage=11),
        fsc_edit(12, 3, fsc_percentage=12),
    )
    late = [fsc_edit(n, n, fsc_percentage=n) for n in (1, 2)] + [
        fsc_edit(3, None, fsc_percentage=3),
        fsc_edit(4, 4, start_date=""),
    ]
    with stopped_before_commit("price_edits"):
        inbox.deliver(*late, fsc_edit(13, 3, fsc_percentage=13))
    inbox.restart()
    inbox.replay_last_batch()

    prices_df = price_edits.read_live_prices(database).where(
        "price_table = 'fsc_rates'"
    )
    periods = collect_rows(prices_df, "row_id", "new_edit_id", "amount")
    assert periods == [(2, None, "11.00"), (3, None, "13.00"), (4, 3, "3.00")]
    assert collect_rows(
        database.quarantine(PRICE_EDITS).read(), "edit_id", "problem"
    ) == [(4, "amount")]


def test_out_of_order_price_edits_get_same_ids_as_batch_merge(
    spark, database, tmp_path
):
    def fsc_edit(edit_id, row_id, percentage=None):
        return make_price_edit(
            edit_id,
            "fsc_rates",
            row_id,
            **({"fsc_percentage": percentage} if percentage else {}),
        )

    # The first insert is temporarily assigned ID 3. Later-arriving edits to IDs 3 and 4 refer to different rows.
    batches = [
        [fsc_edit(7, None, 7), fsc_edit(8, 2)],
        [fsc_edit(5, None, 5), fsc_edit(6, 3, 6)],
        [fsc_edit(1, 4), fsc_edit(9, None, 9)],
    ]
    batch_db = database.sandbox()
    merge_price_edits(
        batch_db,
        make_df(spark, PRICE_EDITS, [edit for batch in batches for edit in batch]),
    )

    inbox = Inbox(
        spark, tmp_path, PRICE_EDITS, price_edits.stream_price_edits, database=database
    )
    for batch, expected_ids in zip(
        batches, ([1, 3], [1, 3, 4, 5], [1, 3, 5, 6, 7]), strict=True
    ):
        inbox.deliver(*batch)
        assert collect_values(database.read(FSC_RATES), "id") == expected_ids
    assert collect_rows(database.read(FSC_RATES)) == collect_rows(
        batch_db.read(FSC_RATES)
    )


def test_feed_health_counts_late_rows_in_their_event_time_hour(
    spark, database, tmp_path, output
):
    drivers_df = database.read(DRIVERS)
    inbox = Inbox(
        spark,
        tmp_path,
        RAW_TICKETS,
        monitoring.stream_feed_health,
        drivers=drivers_df,
        output=output,
    )
    inbox.deliver(
        make_ticket(1, "A", submitted_at="2025-03-27 23:59"),
        make_ticket(2, "B", submitted_at="2025-03-28 00:00"),
    )
    inbox.deliver(
        make_ticket(3, None, submitted_at="2025-03-27 23:00", driver_name="nobody"),
        make_ticket(4, "D"),
    )
    inbox.replay_last_batch()
    hourly_counts = collect_rows(StoredTable(spark, output).read())
    assert hourly_counts == [
        ("2025-03-27 23:00:00", 2, 1, 1, 0),
        ("2025-03-28 00:00:00", 1, 0, 0, 1),
    ]


def test_late_submission_merges_two_retry_bursts(spark, tmp_path, output):
    def make_retry(submission_id, time):
        return make_submission(submission_id, "A", f"2025-03-20 {time}", tons="bad")

    def read_bursts():
        rows = collect_rows(
            StoredTable(spark, output).read(), "first_at", "last_at", "submissions"
        )
        return [(first[11:16], last[11:16], size) for first, last, size in rows]

    inbox = Inbox(
        spark, tmp_path, TICKET_PAYLOADS, monitoring.stream_retry_bursts, output=output
    )
    inbox.deliver(
        make_retry(1, "10:00"),
        make_retry(2, "10:10"),
        make_retry(3, "10:30"),
        make_retry(4, "10:31"),
        make_retry(5, "10:41:00.000001"),
    )
    assert read_bursts() == [("10:00", "10:10", 2), ("10:30", "10:31", 2)]
    inbox.deliver(make_retry(1, "10:00"), make_retry(6, "10:20"))
    inbox.replay_last_batch()
    assert read_bursts() == [("10:00", "10:31", 5)]

    files_before = set(StoredTable(spark, output).files())
    inbox.deliver(make_retry(7, "10:45"))
    assert read_bursts() == [("10:00", "10:31", 5), ("10:41", "10:45", 2)]
    assert files_before < set(StoredTable(spark, output).files())


def test_later_batches_do_not_rescan_ledger_or_reload_registry(
    spark, database, tmp_path
):
    stream = booking.StreamIntake(
        Intake.of(database, RAW_TICKETS), str(tmp_path / "numbers"), buckets=64
    )
    initial_ledger_files = set(database.read(LOADS).inputFiles())

    def ingest_tickets(*ticket_numbers: str) -> list[str]:
        tickets_df = make_df(
            spark,
            RAW_TICKETS,
            [make_ticket(seq, number) for seq, number in enumerate(ticket_numbers)],
        )
        return collect_values(
            stream.admit(tickets_df).where("outcome = 'accepted'"), "ticket_number"
        )

    with patch.object(
        Intake, "book", autospec=True, side_effect=Intake.book
    ) as spy_book:
        assert ingest_tickets("T1", "N1") == ["N1"]
        with patch(
            "haulbook.jobs.intake.last_id",
            side_effect=AssertionError("The ledger was searched."),
        ):
            assert ingest_tickets("T2", "N1", "N2") == ["N2"]
    (_, _, first_registry, _), (_, _, second_registry, known_df) = (
        call.args for call in spy_book.call_args_list
    )
    assert second_registry is first_registry
    assert (
        initial_ledger_files.isdisjoint(known_df.inputFiles()) and known_df.count() < 5
    )

    with patch.object(booking, "UNFILED_APPENDS", 1):
        assert ingest_tickets("N1", "N2", "N3") == ["N3"]
    ledger = database.stored(LOADS)
    ledger.replace(ledger.read().where("ticket_number != 'T1'"))
    assert ingest_tickets("T1", "T2", "N3") == ["T1"]


def test_streaming_from_ledger_prices_each_committed_load_exactly_once(
    spark, database, tmp_path
):
    def run_pricing_stream() -> list[int]:
        folders = str(tmp_path / "progress"), str(tmp_path / "lines")
        job = pricing.stream_statements(
            database.stored(LOADS), folders[0], PriceBook.read(database), folders[1]
        )
        job.awaitTermination()
        return collect_values(StoredTable(spark, folders[1]).read(), "load_id")

    assert run_pricing_stream() == [*range(1, 10)]
    with stopped_before_commit("loads"):
        database.stored(LOADS).append(database.stored(LOADS).read())
    Intake.of(database, RAW_TICKETS).admit(
        make_df(spark, RAW_TICKETS, [make_ticket(1, "N1")])
    )
    apply_load_corrections(
        database, make_df(spark, LOAD_CORRECTIONS, [make_correction(1, 2, tons="1.00")])
    )
    assert run_pricing_stream() == [*range(1, 10), 11]


def test_sessionization_uses_no_grouped_python_udf(spark, tmp_path):
    changes_df = stream_session_changes(
        read_inbox(spark, TICKET_PAYLOADS, str(tmp_path)), "payload", "received_at", 600
    )
    assert "FlatMapGroups" not in changes_df._jdf.queryExecution().analyzed().toString()
