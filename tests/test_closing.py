"""Tests for the journaled multi-table jobs: closing the books and repairing double billing."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import Mock, patch

import pytest

from haulbook.jobs import closing, repair
from haulbook.jobs.journal import Journal
from haulbook.plans.pricing import read_statements
from haulbook.sources.paths import SharedPath
from haulbook.sources.schemas import (
    BILLING_TABLES,
    DISPATCH_RATES,
    DRIVERS,
    FSC_RATES,
    LOADS,
    RATES,
)
from haulbook.sources.stored import ConcurrentWriteError
from tests.fleet import (
    DEFAULT_VALIDITY,
    RIDGE,
    make_correction,
    make_driver_edit,
    load,
    make_price_edit,
    make_submission,
    make_ticket,
)
from tests.support import make_df, collect_rows, collect_values


@contextmanager
def stopped_before_recording(stage: str) -> Iterator[None]:
    """Inject a failure after `stage` runs but before it is recorded in the journal, and expect the block to raise."""
    create_text = SharedPath.create_text

    def fail_on_stage(path: SharedPath, text: str) -> None:
        if path.uri.endswith(f"-{stage}.json"):
            raise OSError("power cut")
        create_text(path, text)

    with patch.object(SharedPath, "create_text", fail_on_stage), pytest.raises(
        OSError, match="power cut"
    ):
        yield


def test_journal_skips_completed_stages_and_rejects_other_jobs_and_concurrent_writes(
    database, tmp_path
):
    journal_dir = str(tmp_path / "journal")
    stage_fn = Mock()
    for _ in range(2):
        journal = Journal(database, journal_dir, "a job")
        journal.run("first", [LOADS], stage_fn)
    database.stored(RATES).replace(database.read(RATES).limit(1))
    with pytest.raises(ConcurrentWriteError, match="rates"):
        journal.run("second", [LOADS], stage_fn)
    with pytest.raises(ValueError, match="new folder"):
        Journal(database, journal_dir, "another job")
    assert (stage_fn.call_count, journal.opening.read(RATES).count()) == (1, 6)


def test_close_books_recovers_from_failure_after_each_stage(spark, database, tmp_path):
    kim_edit = make_driver_edit(
        1, driver_name="Kim Lee", company_name=RIDGE, statement_type="individual"
    )
    ana_edit = make_driver_edit(
        2,
        driver_name="Ana Pena",
        company_name="House Fleet",
        statement_type="individual",
    )
    feed_rows = (
        [kim_edit, ana_edit, make_driver_edit(3)],
        [
            make_price_edit(1, "dispatch_rates", None, company_name="Delta Freight"),
            make_price_edit(2, "tolls", 1),
        ],
        [make_correction(1, 6, driver_name="Kim Lee"), make_correction(2, 11, tons=1)],
        [make_ticket(1, "N1"), make_ticket(2, None)],
        [
            make_submission(1, "N1", tons="99"),
            make_submission(2, "N2", driver_name="kim"),
            (3, "2025-06-01", "{"),
        ],
    )
    feeds = {
        feed: make_df(spark, feed, rows)
        for feed, rows in zip(closing.FEEDS, feed_rows, strict=True)
    }
    output_dir = str(tmp_path / "close")
    for stage in closing.STAGES:
        with stopped_before_recording(stage):
            closing.close_books(database, feeds, output_dir)

    assert collect_rows(closing.close_books(database, feeds, output_dir)) == [
        ("Ana Pena", 0, "0.00", "250.00", "0.00", "0.00", "0.00", "0.00", 1, "250.00"),
        (
            "Delta Freight",
            1,
            "0.00",
            "0.00",
            "186.30",
            "0.00",
            "0.00",
            "0.00",
            1,
            "186.30",
        ),
        (
            "House Fleet",
            1,
            "250.00",
            "-250.00",
            "0.00",
            "0.00",
            "0.00",
            "0.00",
            0,
            "0.00",
        ),
        (
            "Jose Munoz Jr.",
            2,
            "290.38",
            "0.00",
            "0.00",
            "0.00",
            "0.00",
            "0.00",
            2,
            "290.38",
        ),
        (
            "Kim Lee",
            0,
            "0.00",
            "0.00",
            "0.00",
            "276.00",
            "127.82",
            "255.65",
            3,
            "659.47",
        ),
        (RIDGE, 4, "912.68", "0.00", "0.00", "-276.00", "0.00", "255.65", 4, "892.33"),
        ("Unknown", 1, "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", 0, "0.00"),
    ]
    assert collect_values(database.read(DISPATCH_RATES), "id") == [1, 2, 3, 4]
    assert collect_rows(
        closing.read_close_output(spark, output_dir, "lines")
    ) == collect_rows(read_statements(database))
    assert collect_rows(closing.read_close_output(spark, output_dir, "refused")) == [
        ("driver_edits", 3, "company_name"),
        ("load_corrections", 2, "unknown_load"),
        ("price_edits", 2, "target"),
        ("raw_tickets", 2, "ticket_number"),
        ("ticket_payloads", 3, "payload"),
    ]


def test_repair_resumed_after_partial_failure_pays_each_load_once_and_logs_changes(
    spark, database, tmp_path
):
    duplicate_driver = {"driver_name": "JOSE MUNOZ"}
    extra_rows = {
        DRIVERS: [
            (-1, "Other", "UNKNOWN", None, True, "individual"),
            (8, "Other", "JOSE MUNOZ", None, True, None),
        ],
        FSC_RATES: [
            (3, "20.00", "2025-03-10", "2025-03-12"),
            (4, "1.00", "2025-03-09", "2025-03-01"),
        ],
        DISPATCH_RATES: [
            (4, RIDGE, "JOSE MUNOZ", "10.00", *DEFAULT_VALIDITY),
            (5, RIDGE, "Jose Munoz", "8.00", *DEFAULT_VALIDITY),
        ],
        LOADS: [
            load(
                11,
                1,
                "2025-03-11",
                None,
                "Quarry A > Plant 1",
                "20.00",
                **duplicate_driver,
            )
        ],
    }
    for spec, rows in extra_rows.items():
        table = database.stored(spec)
        table.append(make_df(spark, table.spec, rows))
    output_dir = str(tmp_path / "repair")
    with stopped_before_recording("fees"):
        repair.repair_double_billing(database, output_dir)

    adjustments_df = repair.repair_double_billing(database, output_dir)
    assert collect_values(adjustments_df, "load_id") == [*range(1, 10), 11]
    # Load 11 was paid four times (2 duplicate drivers x 2 surcharges) at a 10% fee: 2 x 250.09 + 2 x 266.76.
    assert collect_rows(
        adjustments_df.where("load_id IN (5, 11)").drop("statement_date")
    ) == [
        (5, "Unknown", "Unknown", None, "20.00", None, 4, None, "0.00"),
        (11, "Jose Munoz", RIDGE, "8.00", "20.00", "272.69", 4, "1033.70", "-761.01"),
    ]
    assert collect_rows(
        database.read(FSC_RATES).where("fsc_percentage IN (1, 12.5)"),
        "id",
        "start_date",
        "end_date",
    ) == [
        (1, "2025-03-01", "2025-03-09"),
        (4, "2025-03-09", "2025-03-01"),
        (5, "2025-03-13", "2025-03-31"),
    ]
    audit_log = {
        row[:3]: json.loads(row[3])
        for row in collect_rows(repair.read_repair_output(spark, output_dir, "log"))
    }
    assert sorted(audit_log) == [
        ("dispatch_rates", 4, "removed"),
        ("dispatch_rates", 4, "renamed"),
        ("drivers", -1, "removed"),
        ("drivers", 8, "removed"),
        ("fsc_rates", 1, "cut"),
        ("loads", 11, "renamed"),
    ]
    assert (
        audit_log["loads", 11, "renamed"],
        audit_log["fsc_rates", 1, "cut"]["end_date"],
    ) == (duplicate_driver, "2025-03-31")

    repaired_rows = [collect_rows(database.read(spec)) for spec in BILLING_TABLES]
    repair.repair_double_billing(database, str(tmp_path / "again"))
    assert [
        collect_rows(database.read(spec)) for spec in BILLING_TABLES
    ] == repaired_rows
    assert repair.read_repair_output(spark, str(tmp_path / "again"), "log").isEmpty()
