"""Tests that eager jobs, which count, train or iterate before building their plan, complete on an empty database."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from haulbook.queries.catalog import QUERIES
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import in_background, write_table

EAGER_QUERIES = [
    "ingest_loads",
    "merge_price_edits",
    "export_statements",
    "refresh_priced_table",
    "haul_regions",
    "approx_heavy_hitters",
    "stream_tickets_to_payouts",
    "stream_retry_bursts",
    "stream_ledger_changes",
    "stream_repricing",
    "deliver_statements",
    "reissue_statements",
    "replay_booking_history",
    "answer_dashboard_windows",
    "close_books",
    "repair_double_billing",
    "payout_restatements",
    "cluster_ledger",
    "approx_similar_drivers",
    "learn_driver_matches",
    "forecast_lane_loads",
    "predict_load_tons",
    "unbilled_accruals",
    "score_suspicious_tickets",
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for spec in EDGE_CASE_ROWS:
        write_table(tables_dir, spec, [])
    return str(tables_dir)


@pytest.fixture(scope="module")
def results(spark, empty_tables) -> Iterator[dict[str, Future]]:
    with in_background(
        lambda name: QUERIES[name](spark, empty_tables).collect(), EAGER_QUERIES
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EAGER_QUERIES)
def test_empty_input_returns_no_rows(results, name):
    assert results[name].result() == []


def test_empty_tables_have_no_constraint_violations(spark, empty_tables):
    report = QUERIES["check_constraints"](spark, empty_tables).collect()
    assert {(row.table_rows, row.violations) for row in report} == {(0, 0)}
