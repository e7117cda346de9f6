import json

from haulbook.jobs.billing_cycle import run_billing_cycle
from haulbook.jobs.intake import Intake, ingest_feed
from haulbook.jobs.table_files import dump_tables, restore_tables
from haulbook.plans.tickets import find_duplicate_ticket_numbers
from haulbook.sources.schemas import DRIVERS, LOADS, RAW_TICKETS, TICKET_PAYLOADS
from tests.fleet import RIDGE, make_submission, make_ticket
from tests.support import (
    make_df,
    collect_rows,
    stopped_before_commit,
    collect_values,
    write_table,
)

BATCH = [
    make_ticket(101, "T1"),
    make_ticket(102, "t1"),
    make_ticket(103, "T20", tons=None),
    make_ticket(104, "T20", statement_date="2025-03-23"),
    make_ticket(105, "T20", tons="22.00"),
    make_ticket(106, None),
    make_ticket(107, "T22", tons="-5.00", driver_name=None),
]


def admit(database, tickets):
    return Intake.of(database, RAW_TICKETS).admit(
        make_df(database.spark, RAW_TICKETS, tickets)
    )


def collect_booked_loads(database, *columns):
    return collect_rows(database.stored(LOADS).read().where("load_id > 10"), *columns)


def test_batch_is_booked_exactly_once_after_failed_commit_and_replay(database):
    with stopped_before_commit("loads"):
        admit(database, BATCH)
    assert collect_booked_loads(database) == []

    assert [
        row[1:]
        for row in collect_rows(
            admit(database, BATCH), "ingest_seq", "outcome", "reason"
        )
    ] == [
        ("duplicate", "ledger"),
        ("accepted", None),
        ("rejected", "tons"),
        ("accepted", None),
        ("duplicate", "batch"),
        ("rejected", "ticket_number"),
        ("accepted", None),
    ]
    ledger = collect_booked_loads(
        database,
        "load_id",
        "ticket_number",
        "company_name",
        "raw_driver_name",
        "statement_date",
    )
    assert [row[1:] for row in ledger] == [
        ("t1", RIDGE, "josé muñoz", "2025-03-20"),
        ("T20", RIDGE, "josé muñoz", "2025-03-23"),
        ("T22", "Unknown", None, "2025-03-20"),
    ]
    assert (
        collect_booked_loads(database, "created_at > now() - INTERVAL 1 HOUR")
        == [(True,)] * 3
    )

    loads_before_replay = collect_booked_loads(database)
    assert "accepted" not in collect_values(admit(database, BATCH), "outcome")
    assert collect_booked_loads(database) == loads_before_replay
    quarantined = collect_rows(
        database.quarantine(RAW_TICKETS).read(), "ingest_seq", "driver_name", "reason"
    )
    assert quarantined == [
        (103, "josé muñoz", "tons"),
        (106, "josé muñoz", "ticket_number"),
    ]


def test_sparse_sequence_numbers_get_consecutive_load_ids(database, at_scale):
    admit(
        database,
        [
            make_ticket(2**63 - 1, "last"),
            make_ticket(-(2**63), "first"),
            make_ticket(0, "middle"),
            make_ticket(1, "middle"),
        ],
    )
    assert collect_booked_loads(database, "load_id", "ticket_number") == [
        (11, "first"),
        (12, "middle"),
        (13, "last"),
    ]


def test_fallback_driver_is_inserted_once_and_does_not_affect_name_matching(database):
    registry = database.stored(DRIVERS)
    registry.replace(registry.read().where("driver_name != 'Unknown'"))
    for seq in (1, 2):
        admit(
            database, [make_ticket(seq, f"N{seq}", driver_name="no", company_name="")]
        )
    fallback = database.read(DRIVERS).where("driver_name = 'Unknown'")
    assert collect_rows(fallback) == [(8, "Unknown", "Unknown", None, True, "company")]
    assert collect_booked_loads(database, "driver_name") == [("Jose Munoz",)] * 2


def test_rejected_submissions_are_quarantined_with_raw_payload(database, tmp_path):
    invalid_tons = make_submission(2, "N2", tons="12,5")
    truncated_json = (3, "2025-03-20", '{"ticket_number": "N3"')
    feed = write_table(
        tmp_path,
        TICKET_PAYLOADS,
        [make_submission(1, "N1", tons="20.005"), invalid_tons, truncated_json] * 2,
    )
    outcomes = ingest_feed(database, TICKET_PAYLOADS, feed)
    assert collect_rows(outcomes, "ingest_seq", "outcome") == [
        (1, "accepted"),
        (2, "rejected"),
        (3, "rejected"),
    ]
    assert collect_booked_loads(database, "ticket_number", "tons") == [("N1", "20.01")]
    quarantined = collect_rows(
        database.quarantine(TICKET_PAYLOADS).read(), "ingest_seq", "payload", "reason"
    )
    assert quarantined == [
        (2, invalid_tons[2], "tons"),
        (3, truncated_json[2], "payload"),
    ]


def test_billing_cycle_retry_after_partial_failure_does_not_double_bill(
    database, tmp_path
):
    feed = write_table(
        tmp_path,
        TICKET_PAYLOADS,
        [make_submission(1, "N1"), make_submission(2, "N1"), make_submission(3, "T1")],
    )
    with stopped_before_commit("payouts"):
        run_billing_cycle(database, feed, str(tmp_path / "payouts"))
    payouts = run_billing_cycle(database, feed, str(tmp_path / "payouts")).where(
        f"statement_recipient = '{RIDGE}'"
    )
    assert collect_rows(
        payouts, "statement_month", "line_count", "new_lines", "final_total"
    ) == [
        ("2025-03-01", 3, 1, "706.45"),
        ("2025-04-01", 2, 0, "461.88"),
    ]


def test_ingests_tickets_from_json_lines(database, tmp_path):
    feed = tmp_path / "tickets.json"
    feed.write_text(
        json.dumps(make_ticket(1, "007"))
        + "\n"
        + json.dumps(make_ticket(2, "7", tons=1.5))
    )
    ingest_feed(database, RAW_TICKETS, str(feed))
    assert collect_booked_loads(database, "ticket_number", "tons") == [
        ("007", "20.00"),
        ("7", "1.50"),
    ]


def test_raw_tickets_are_not_counted_as_new_lines_and_restore_preserves_lineage(
    spark, database, tmp_path
):
    ingest_feed(
        database,
        RAW_TICKETS,
        write_table(tmp_path, RAW_TICKETS, [make_ticket(70, "typed")]),
    )
    payouts = run_billing_cycle(
        database, write_table(tmp_path, TICKET_PAYLOADS, []), str(tmp_path / "payouts")
    )
    assert collect_rows(payouts, "sum(line_count)", "sum(new_lines)") == [(10, 0)]

    dump_dir = dump_tables(database, str(tmp_path / "dump"), ["csv"])
    restore_tables(database, f"{dump_dir}/csv", "csv", str(tmp_path / "report"))
    assert collect_booked_loads(database, "load_id", "feed", "ingest_seq") == [
        (11, "raw_tickets", 70)
    ]


def test_duplicate_lookup_returns_only_batch_and_ledger_duplicates(spark):
    batch = make_df(
        spark,
        "ingest_seq bigint, ticket_number string",
        enumerate(["new", "twice", "booked", "twice"]),
    )
    ledger = make_df(spark, "ticket_number string", [("booked",), ("other",)])
    assert collect_rows(find_duplicate_ticket_numbers(batch, ledger)) == [
        ("booked", None, True),
        ("twice", 1, None),
    ]
