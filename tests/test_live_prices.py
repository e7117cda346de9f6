"""Tests for incremental priced table and dashboard updates from the ledger change feed and from driver and price edits."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from haulbook.jobs import live_dashboard, priced_table
from haulbook.jobs.clustering import compact_small_files
from haulbook.jobs.intake import Intake
from haulbook.jobs.live_dashboard import LiveDashboard
from haulbook.jobs.priced_table import PricedTable
from haulbook.jobs.upkeep import apply_load_corrections
from haulbook.plans.pricing import read_statements, statements
from haulbook.plans.reports import dashboard_panels
from haulbook.sources.changes import has_change_feed, read_changes
from haulbook.sources.schemas import (
    DISPATCH_RATES,
    DRIVER_EDITS,
    DRIVERS,
    LOAD_CORRECTIONS,
    LOADS,
    PRICE_EDITS,
    RATES,
    RAW_TICKETS,
)
from haulbook.streaming.batches import read_inbox
from haulbook.streaming.priced_table import (
    stream_dashboard_changes,
    stream_ledger_changes,
    stream_repricing,
)
from tests.fleet import (
    RIDGE,
    make_correction,
    make_driver_edit,
    make_price_edit,
    make_ticket,
)
from tests.support import (
    make_df,
    collect_rows,
    stopped_before_commit,
    collect_values,
    write_table,
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "priced")


@contextmanager
def loads_priced(job=priced_table) -> Iterator[list[int]]:
    """Collect the IDs of the loads that a job prices."""
    load_ids: list[int] = []

    def statements_spy(loads, price_book):
        load_ids.extend(collect_values(loads, "load_id"))
        return statements(loads, price_book)

    with patch.object(job, "statements", statements_spy):
        yield load_ids


def test_change_feed_returns_net_changes_without_scanning_ledger(spark, database):
    for corrections in (
        [make_correction(1, 2, tons=5), make_correction(2, 3, tons=25)],
        [make_correction(3, 2, tons=6)],
    ):
        apply_load_corrections(database, make_df(spark, LOAD_CORRECTIONS, corrections))
    ledger = database.stored(LOADS)
    changes = read_changes(ledger, 1, 3)
    assert collect_rows(changes, "load_id", "sign", "tons") == [
        (2, -1, "22.00"),
        (2, 1, "6.00"),
    ]
    assert set(changes.inputFiles()).isdisjoint(
        ledger.read().inputFiles() + ledger.read(1).inputFiles()
    )

    ledger.replace(ledger.read().where("load_id != 7"))
    assert not has_change_feed(ledger, 2, 4)
    assert collect_rows(read_changes(ledger, 2, 4), "load_id", "sign") == [
        (2, -1),
        (2, 1),
        (7, -1),
    ]


def test_priced_table_applies_appends_and_corrections_across_failed_writes_and_restarts(
    spark, database, tmp_path, output
):
    def run_stream() -> list[int]:
        with loads_priced() as load_ids:
            stream_ledger_changes(
                database, str(tmp_path / "progress"), output
            ).awaitTermination()
        return load_ids

    def apply_corrections(*rows: dict) -> None:
        apply_load_corrections(database, make_df(spark, LOAD_CORRECTIONS, rows))

    assert run_stream() == [*range(1, 11)]
    april_files = (
        PricedTable(spark, output).table.read_partitions(["2025-04-01"]).inputFiles()
    )

    Intake.of(database, RAW_TICKETS).admit(
        make_df(spark, RAW_TICKETS, [make_ticket(1, "N1")])
    )
    with stopped_before_commit("loads"):
        apply_corrections(make_correction(1, 1, tons=999))
    to_priced_lane = make_correction(2, 10, pick_up="Quarry A")
    to_unpriced_lane = make_correction(3, 6, drop_off="Nowhere")
    apply_corrections(
        to_priced_lane,
        to_unpriced_lane,
        make_correction(4, 11, driver_name="Jose Munoz Jr."),
        make_correction(5, 3, tons=25),
    )
    with stopped_before_commit("priced"):
        run_stream()
    compact_small_files(database.stored(LOADS))
    assert run_stream() == [6, 10, 11]

    expected = collect_rows(read_statements(database))
    lines = PricedTable(spark, output).read()
    assert collect_rows(lines) == expected and set(april_files) <= set(
        lines.inputFiles()
    )
    changed = collect_rows(
        lines.where("load_id IN (1, 6, 10, 11)"),
        "load_id",
        "statement_recipient",
        "subtotal",
    )
    assert changed == [
        (1, RIDGE, "250.71"),
        (10, RIDGE, "247.00"),
        (11, "Jose Munoz Jr.", "247.00"),
    ]

    database.stored(LOADS).replace(database.stored(LOADS).read())
    run_stream()
    assert collect_rows(PricedTable(spark, output).read()) == expected


def test_dashboard_retracts_corrected_loads_and_deleted_fees_across_restarts(
    spark, database, tmp_path, output
):
    def run_stream() -> list[int]:
        with loads_priced(live_dashboard) as load_ids:
            stream_dashboard_changes(
                database, str(tmp_path / "progress"), output
            ).awaitTermination()
        assert collect_rows(LiveDashboard(spark, output).read()) == collect_rows(
            dashboard_panels(read_statements(database))
        )
        return load_ids

    LiveDashboard(spark, output).catch_up(database)
    corrections = [
        make_correction(1, 10, pick_up="Quarry A"),
        make_correction(2, 7, drop_off="Nowhere"),
        make_correction(3, 2, tons=5),
    ]
    apply_load_corrections(database, make_df(spark, LOAD_CORRECTIONS, corrections))
    with stopped_before_commit("priced"):
        run_stream()
    assert run_stream() == [2, 7, 10] * 2

    database.stored(DISPATCH_RATES).replace(database.read(DISPATCH_RATES).limit(0))
    run_stream()
    assert set(collect_values(LiveDashboard(spark, output).read(), "final_total")) == {
        None
    }
    assert run_stream() == []


def test_edits_reprice_only_affected_loads_even_after_failed_commit(
    spark, database, tmp_path, output
):
    def write_edits(batch_name: str, price_edits: list, driver_edits: list) -> None:
        write_table(tmp_path / "prices", PRICE_EDITS, price_edits, batch_name)
        write_table(tmp_path / "registry", DRIVER_EDITS, driver_edits, batch_name)

    def run_stream() -> list[int]:
        sources = (PRICE_EDITS, tmp_path / "prices"), (
            DRIVER_EDITS,
            tmp_path / "registry",
        )
        with loads_priced() as load_ids:
            streams = (
                read_inbox(spark, spec, str(input_dir)) for spec, input_dir in sources
            )
            stream_repricing(
                *streams, str(tmp_path / "progress"), database, output
            ).awaitTermination()
        assert collect_rows(PricedTable(spark, output).read()) == collect_rows(
            read_statements(database)
        )
        return load_ids

    new_lane_edit = make_price_edit(
        2, "rates", None, pick_up="Quarry-A", drop_off="Plant 1", rate_per_ton=1
    )
    statement_type_edit = make_driver_edit(
        1,
        driver_name="Li Chen",
        company_name="Delta Freight",
        statement_type="individual",
    )
    write_edits(
        "first",
        [make_price_edit(1, "rates", 3), new_lane_edit, make_price_edit(3, "tolls", 1)],
        [statement_type_edit, make_driver_edit(2)],
    )
    PricedTable(spark, output).catch_up(database)
    with stopped_before_commit("priced"):
        run_stream()
    assert run_stream() == [1, 2, 4, 10]

    # The inserted rate is reassigned a higher ID, and a driver changes company. Neither affects any statement line.
    single_day_fsc_edit = make_price_edit(
        5,
        "fsc_rates",
        9,
        fsc_percentage=1,
        start_date="2025-04-01",
        end_date="2025-04-01",
    )
    write_edits(
        "second",
        [make_price_edit(4, "rates", 7), single_day_fsc_edit],
        [make_driver_edit(3, driver_name="Ana Pena", company_name="X")],
    )
    assert run_stream() == [7]
    assert collect_values(database.read(RATES), "rate_id") == [1, 2, 4, 5, 6, 8]
    quarantined = [
        collect_rows(database.quarantine(feed).read(), "edit_id", "problem")
        for feed in (PRICE_EDITS, DRIVER_EDITS)
    ]
    assert quarantined == [[(3, "target")], [(2, "company_name")]]


def test_large_table_applies_correction_and_rate_edit_to_same_load_in_one_refresh(
    spark, database, output, at_scale
):
    registry = database.stored(DRIVERS)
    rates = database.stored(RATES)
    priced = PricedTable(spark, output)
    registry.replace(registry.read().where("driver_name != 'Unknown'"))
    priced.catch_up(database)
    rates.replace(rates.read().where("rate_id != 3"))
    apply_load_corrections(
        database, make_df(spark, LOAD_CORRECTIONS, [make_correction(1, 2, tons=1)])
    )
    priced.catch_up(database)
    lines = collect_rows(priced.read().where("load_id <= 5"), "load_id", "subtotal")
    assert lines == [
        (1, "203.00"),
        (2, "10.00"),
        (3, "250.00"),
        (4, "180.00"),
        (5, "100.00"),
    ]
