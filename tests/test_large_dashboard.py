"""Tests for the shuffle and write cost of incremental dashboard updates on a large ledger."""

from unittest.mock import patch

from haulbook.jobs import live_dashboard
from haulbook.jobs.intake import Intake
from haulbook.jobs.upkeep import apply_load_corrections, update_ledger
from haulbook.plans.edits import check_load_corrections
from haulbook.plans.pricing import read_statements, statements
from haulbook.plans.reports import dashboard_panels
from haulbook.sources.schemas import DRIVERS, LOAD_CORRECTIONS, RAW_TICKETS
from haulbook.sources.scratch import materialize
from haulbook.sources.stored import StoredTable
from tests.fleet import make_correction, make_ticket
from tests.support import make_df, collect_rows, rows_shuffled, settings


def test_dashboard_panels_plan_has_two_shuffles(database, capsys):
    dashboard_panels(materialize(read_statements(database))).explain()
    assert capsys.readouterr().out.count("Exchange ") == 2


def test_prices_new_loads_in_one_pass_and_merges_large_deltas_without_selective_rewrite(
    spark, database, tmp_path
):
    dashboard = live_dashboard.LiveDashboard(spark, str(tmp_path / "panels"))
    dashboard.catch_up(database)

    def refresh_and_count_pricing_passes() -> int:
        with (
            patch.object(
                live_dashboard, "statements", wraps=statements
            ) as statements_spy,
            patch.object(
                StoredTable,
                "rewrite",
                side_effect=AssertionError("The totals were searched."),
            ),
            settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}),
        ):
            dashboard.catch_up(database)
        assert collect_rows(dashboard.read()) == collect_rows(
            dashboard_panels(read_statements(database))
        )
        return statements_spy.call_count

    Intake.of(database, RAW_TICKETS).admit(
        make_df(spark, RAW_TICKETS, [make_ticket(1, "N1")])
    )
    assert refresh_and_count_pricing_passes() == 1
    apply_load_corrections(
        database,
        make_df(spark, LOAD_CORRECTIONS, [make_correction(1, 7, drop_off="Nowhere")]),
    )
    assert refresh_and_count_pricing_passes() == 2


def test_corrections_do_not_shuffle_all_ledger_ids(spark, database, tmp_path):
    ledger = StoredTable(spark, str(tmp_path / "ledger"))
    ledger.replace(
        spark.range(100_000).selectExpr("id AS load_id", "'Quarry' AS pick_up")
    )
    select_exprs = (
        "id AS correction_id",
        "id AS load_id",
        "string(NULL) AS driver_name",
        "'Pit' AS new_pick_up",
    )
    corrections = materialize(spark.range(0, 100_001, 25).selectExpr(*select_exprs))
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8000"}),
        rows_shuffled(spark) as shuffle_row_counts,
    ):
        validated = check_load_corrections(
            corrections, ledger.read(), database.read(DRIVERS)
        )
        assert collect_rows(
            validated.where("reason IS NOT NULL"), "load_id", "reason"
        ) == [(100_000, "unknown_load")]
        update_ledger(ledger, corrections.select("load_id", "new_pick_up"))
    assert collect_rows(ledger.read()) == [
        (n, "Quarry" if n % 25 else "Pit") for n in range(100_000)
    ]
    assert 0 < max(shuffle_row_counts) < 15_000
