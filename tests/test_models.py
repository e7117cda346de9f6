"""Tests that evaluate the models on holdout data and check for data leakage."""

import math
from datetime import date, timedelta
from statistics import median
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from haulbook.jobs.predictions import read_report
from haulbook.models import driver_matches, lane_forecast, suspicion, tons, unbilled
from haulbook.plans.pricing import PriceBook, attach_rate, subtotal_for_terms
from haulbook.queries import predictions
from haulbook.sources.database import read_tables
from haulbook.sources.schemas import (
    DISPATCH_RATES,
    DRIVERS,
    FSC_RATES,
    LOAD_CORRECTIONS,
    LOADS,
    RATES,
)
from haulbook.sources.scratch import materialize
from tests import fleet
from tests.support import connect_duckdb, make_df, collect_rows

NEW_YEAR = date(2026, 1, 1)


def test_driver_matches_are_accurate_without_label_leakage(spark, data_dir, tmp_path):
    matches = predictions.learn_driver_matches(spark, data_dir, output=str(tmp_path))
    rows = matches.collect()
    labelled = [row for row in rows if row.label_driver_id is not None]
    accuracy = sum(
        row.predicted_driver_id == row.label_driver_id for row in labelled
    ) / len(labelled)
    assert accuracy >= 0.85
    assert read_report(spark, str(tmp_path)).first().accuracy == pytest.approx(accuracy)
    assert all(
        (
            row.confidence is None
            if row.predicted_driver_id is None
            else 0 <= row.confidence <= 1
        )
        for row in rows
    )

    loads, drivers, corrections = read_tables(
        spark, data_dir, LOADS, DRIVERS, LOAD_CORRECTIONS
    )
    training_corrections = corrections.join(matches, "load_id", "left_anti")
    matches_without_holdout = driver_matches.learn_driver_matches(
        loads, drivers, training_corrections, NEW_YEAR
    )
    assert collect_rows(
        matches_without_holdout, "load_id", "predicted_driver_id"
    ) == collect_rows(matches, "load_id", "predicted_driver_id")


def test_predicts_driver_matches_without_training_labels(spark):
    def make_unmatched_load(load_id, name, company):
        raw_names = {"raw_driver_name": name, "raw_company_name": company}
        return fleet.load(load_id, 0, "2026-02-01", None, "X > Y", "1.00", **raw_names)

    loads = make_df(
        spark,
        LOADS,
        [
            *fleet.LOAD_ROWS,
            make_unmatched_load(11, "Diaz, Rene", "delta"),
            make_unmatched_load(12, None, ""),
        ],
    )
    tables = make_df(spark, DRIVERS, fleet.DRIVER_ROWS), make_df(
        spark, LOAD_CORRECTIONS, []
    )
    matches = driver_matches.learn_driver_matches(loads, *tables, NEW_YEAR)
    assert collect_rows(
        matches, "load_id", "predicted_driver_id", "confidence IS NULL"
    ) == [(11, 5, False), (12, None, True)]


def test_forecast_beats_last_week_baseline_without_data_leakage(
    spark, data_dir, tmp_path
):
    forecasts = predictions.forecast_lane_loads(spark, data_dir, output=str(tmp_path))
    rows = forecasts.collect()
    forecast_error = sum(abs(row.forecast_loads - row.actual_loads) for row in rows)
    baseline_error = sum(abs(row.baseline_loads - row.actual_loads) for row in rows)
    assert len(rows) >= 200
    assert forecast_error <= 0.9 * baseline_error
    assert read_report(spark, str(tmp_path)).first().error_ratio == pytest.approx(
        forecast_error / baseline_error
    )

    (loads,) = read_tables(spark, data_dir, LOADS)
    forecasts_without_holdout = lane_forecast.forecast_lane_loads(
        loads.where("delivery_date < '2026-05-04'"), date(2026, 5, 4)
    )
    select_exprs = "pick_up", "drop_off", "week_start", "round(forecast_loads, 9)"
    assert collect_rows(forecasts_without_holdout, *select_exprs) == collect_rows(
        forecasts, *select_exprs
    )


def test_network_forecast_applies_seasonality_only_with_enough_prior_year_data():
    this_year = dict.fromkeys(range(-8, 0), 100)
    last_year = dict.fromkeys(range(-60, -52), 50) | dict.fromkeys(range(-52, -40), 60)
    assert lane_forecast.forecast_network_volume(
        this_year | last_year, 2
    ) == pytest.approx(120)
    assert lane_forecast.forecast_network_volume(this_year | {-55: 1, -50: 9}, 2) == 100
    assert lane_forecast.forecast_network_volume({}, 0) == 0


def test_expected_tons_beat_global_median_baseline(spark, data_dir, tmp_path):
    rows = predictions.predict_load_tons(
        spark, data_dir, output=str(tmp_path)
    ).collect()
    training_median_sql = (
        "SELECT median(tons::DOUBLE) FROM loads WHERE delivery_date < '2026-01-01'"
    )
    ((training_median,),) = connect_duckdb(data_dir).sql(training_median_sql).fetchall()
    error = median(abs(row.residual) for row in rows)
    assert all(math.isfinite(row.expected_tons) for row in rows)
    assert error <= 0.25 * median(
        abs(float(row.tons) - training_median) for row in rows
    )
    assert read_report(
        spark, str(tmp_path)
    ).first().median_absolute_error == pytest.approx(error, rel=0.02)


def test_expected_tons_ignore_outliers_and_holdout_weights(spark):
    weights_by_driver = {
        1: ["20.00"] * 6 + ["200.00", "0.00", "-20.00"],
        2: ["10.00"] * 3,
    }
    training = [
        (driver, "2025-06-01", weight)
        for driver, weights in weights_by_driver.items()
        for weight in weights
    ]
    holdout = [
        (1, "2026-01-01", "999.00"),
        (2, "2026-01-01", "0.00"),
        (3, "2026-01-01", "5.00"),
    ]
    rows = [
        fleet.load(n, driver, day, None, "A > B", weight)
        for n, (driver, day, weight) in enumerate(training + holdout)
    ]
    predicted_rows = collect_rows(
        tons.predict_load_tons(make_df(spark, LOADS, rows), NEW_YEAR),
        "load_id",
        "expected_tons",
    )
    assert [expected_tons for _, expected_tons in predicted_rows] == pytest.approx(
        [20, 10, 20]
    )


def test_unbilled_prediction_intervals_cover_holdout_lanes(spark, data_dir):
    loads, drivers, rates, *fee_tables = read_tables(
        spark, data_dir, LOADS, DRIVERS, RATES, FSC_RATES, DISPATCH_RATES
    )
    training_rates = rates.where(
        "pmod(xxhash64(lower(pick_up), lower(drop_off)), 4) > 0"
    )
    price_book = PriceBook.of(drivers, training_rates, *fee_tables)
    estimates = unbilled.estimate_unbilled_loads(
        loads,
        training_rates,
        price_book,
        unbilled.PriceModel.fit(loads, training_rates),
    )
    actuals = (
        attach_rate(loads, rates)
        .select("load_id", subtotal_for_terms("terms").alias("subtotal"))
        .dropna()
    )
    holdout_count, coverage, estimate_ratio = (
        estimates.join(actuals, "load_id")
        .selectExpr(
            "count(*)",
            "avg(int(subtotal BETWEEN low_subtotal AND high_subtotal))",
            "double(sum(estimated_subtotal) / sum(subtotal))",
        )
        .first()
    )
    assert holdout_count > 1000
    assert 0.65 <= coverage <= 0.95
    assert estimate_ratio == pytest.approx(1, abs=0.15)


def test_misspelled_lane_is_estimated_from_canonical_lane(spark, database):
    trips = [
        ("Quarry B > Plant 2", "10"),
        ("Quarry B > Plant2", "20"),
        ("Quarry B > Harbour", "-2"),
        ("X > Y", "0"),
    ]
    loads = make_df(
        spark,
        LOADS,
        [fleet.load(n, 1, "2025-05-05", None, *trip) for n, trip in enumerate(trips)],
    )
    rates = database.read(RATES)
    model = unbilled.PriceModel.fit(loads, rates)
    estimates = materialize(
        unbilled.estimate_unbilled_loads(loads, rates, PriceBook.read(database), model)
    )
    assert collect_rows(
        estimates,
        "load_id",
        "basis",
        "respelled",
        "estimated_subtotal",
        "estimated_payout",
    ) == [
        (1, "lane", True, "190.00", "174.80"),
        (2, "sites", False, "-19.00", "-17.48"),
        (3, "network", False, "0.00", "0.00"),
    ]
    accruals = unbilled.monthly_accruals(estimates)
    assert collect_rows(accruals, "delivery_month", "loads", "estimated_subtotal") == [
        ("2025-05-01", 3, "171.00")
    ]


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    def make_normal_load(n: int) -> dict:
        day = date(2025, 1, 1) + timedelta(n)
        driver = 1 + n % 3
        return fleet.load(
            n,
            driver,
            str(day),
            None,
            f"Pit {driver} > Yard",
            f"{10 * driver}.00",
            created_at=day,
        )

    # The injected weight and lane are normal for other drivers but anomalous for this one.
    anomalies = {
        "weight": make_normal_load(300) | {"tons": "30.00"},
        "timing": make_normal_load(303) | {"created_at": "2026-06-01"},
        "lane": make_normal_load(306) | {"pick_up": "Pit 2"},
        "number": make_normal_load(309) | {"ticket_number": "n/a"},
    }
    loads = make_df(
        spark, LOADS, [*map(make_normal_load, range(300)), *anomalies.values()]
    )
    ranked = suspicion.score_suspicious_tickets(
        loads, make_df(spark, DRIVERS, fleet.DRIVER_ROWS)
    )
    assert collect_rows(
        ranked.agg(count_distinct("audit_rank"), F.max("audit_rank"))
    ) == [(304, 304)]
    top_ranked = collect_rows(ranked.where("audit_rank <= 4"), "load_id", "main_reason")
    assert top_ranked == [(row["load_id"], reason) for reason, row in anomalies.items()]


def test_forecast_includes_four_year_old_loads(spark):
    date_by_lane = {"Old > Lane": "2022-01-03", "New > Lane": "2026-04-27"}
    rows = [
        fleet.load(n, 1, day, None, lane, "1")
        for lane, day in date_by_lane.items()
        for n in range(20)
    ]
    with patch.object(lane_forecast, "HALF_LIVES", (32,)):
        forecasts = lane_forecast.forecast_lane_loads(
            make_df(spark, LOADS, rows), date(2026, 5, 4)
        )
    assert collect_rows(
        forecasts.where("pick_up = 'old'"), "bool_and(forecast_loads > 0)"
    ) == [(True,)]


def test_accuracy_report_flags_untrained_model(spark, database):
    tables = (
        database.read(LOADS),
        database.read(DRIVERS),
        make_df(spark, LOAD_CORRECTIONS, []),
    )
    matches = driver_matches.learn_driver_matches(*tables, date(2025, 1, 1))
    assert collect_rows(driver_matches.match_accuracy(matches), "learned") == [(False,)]
