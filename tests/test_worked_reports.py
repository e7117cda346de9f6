"""Check reports against hand-calculated results, using both the small-table and large-table query plans."""

from collections.abc import Iterator
from concurrent.futures import Future
from decimal import Decimal

import pytest

from haulbook.queries.catalog import QUERIES
from haulbook.sources.stored import StoredTable
from tests.support import (
    LARGE_DATA_CONF,
    in_background,
    collect_rows,
    settings,
    write_table,
)
from tests.worked_books import EXPECTED_REPORTS, TABLES

LINES = 9
PAYOUT = Decimal("799.20")
FEES = Decimal("88.80")


@pytest.fixture(scope="module")
def books(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("books")
    for spec, rows in TABLES.items():
        write_table(folder, spec, rows)
    return str(folder)


@pytest.fixture(scope="module", params=[{}, LARGE_DATA_CONF], ids=["small", "large"])
def results(request, spark, books) -> Iterator[dict[str, Future]]:
    with settings(spark, request.param):
        with in_background(
            lambda name: collect_rows(QUERIES[name](spark, books)), EXPECTED_REPORTS
        ) as futures:
            yield futures


def spelled(value: object) -> str:
    return (
        "-"
        if value is None
        else f"{value:g}" if isinstance(value, float) else str(value)
    )


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(results, name):
    expected = [
        [cell.strip() for cell in line.split("|")]
        for line in EXPECTED_REPORTS[name].strip().splitlines()
    ]
    assert sorted([*map(spelled, row)] for row in results[name].result()) == sorted(
        expected
    )


def test_totals_reconcile_across_reports(results):
    def total(name: str, *columns: int, level: str | None = None) -> Decimal:
        rows = [row for row in results[name].result() if level in (None, row[0])]
        return sum(Decimal(row[column] or 0) for row in rows for column in columns)

    assert (
        total("statement_coverage", 1, 2, 3)
        == total("ledger_control_totals", 3, 4, 5)
        == LINES
    )
    assert total("ledger_control_totals", 2, 3, 4) == total("ledger_control_totals", 1)
    assert total("rate_usage", 3) == total("scorecards", 1)
    assert (
        total("monthly_trend", 6)
        == total("route_performance", 8)
        == total("year_to_date_payouts", 4)
        == PAYOUT
    )
    assert {
        total("revenue_pools", 7, level=level)
        for level in ("total", "company", "recipient")
    } == {PAYOUT}
    assert {
        total("profit_margin", 3, level=level)
        for level in ("company", "material", "month")
    } == {FEES}
    assert total("recipient_changes", 5) == 0


def test_data_quality_checks_write_each_violation(spark, books, tmp_path, either_scale):
    def run_check(name: str) -> list[tuple]:
        QUERIES[name](spark, books, output=str(tmp_path / name))
        return collect_rows(
            StoredTable(spark, str(tmp_path / name)).read(),
            "row_id",
            "column_name",
            "value",
            "reason",
        )

    assert run_check("check_required") == [(5, "ticket_number", None, "null")]
    raw_names = {1: "ann lee", 2: "ann lee", 4: "rene", 5: "LEE"}
    assert run_check("check_foreign_key") == [
        (seq, "driver_name", name, "unregistered") for seq, name in raw_names.items()
    ]
