"""Queries that train a model and return its predictions. Evaluation metrics are written alongside them to `output`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs.predictions import publish_predictions
from haulbook.models import driver_matches, lane_forecast, suspicion, tons, unbilled
from haulbook.plans.pricing import PriceBook
from haulbook.sources.database import Database, read_tables
from haulbook.sources.schemas import DRIVERS, LOAD_CORRECTIONS, LOADS, RATES
from haulbook.sources.scratch import scratch_folder


def learn_driver_matches(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict the driver of each load in the review queue from `first_day` onward, training on earlier manual corrections."""
    tables = read_tables(spark, data_dir, LOADS, DRIVERS, LOAD_CORRECTIONS)
    predictions = driver_matches.learn_driver_matches(*tables, first_day)
    published = publish_predictions(
        predictions, driver_matches.match_accuracy, output or scratch_folder(spark)
    )
    return published.drop("learned")


def forecast_lane_loads(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2026, 5, 4),
    output: str | None = None,
) -> DataFrame:
    """Return forecast and actual loads per high-volume lane for the four weeks starting at `first_week`."""
    forecasts = lane_forecast.forecast_lane_loads(
        *read_tables(spark, data_dir, LOADS), first_week
    )
    return publish_predictions(
        forecasts, lane_forecast.forecast_error, output or scratch_folder(spark)
    )


def predict_load_tons(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict each ticket's weight from `first_day` onward and report how far the entered weight deviates from it."""
    predictions = tons.predict_load_tons(
        *read_tables(spark, data_dir, LOADS), first_day
    )
    return publish_predictions(
        predictions, tons.tons_error, output or scratch_folder(spark)
    )


def estimate_unbilled_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the subtotal (with an 80% prediction interval) and the payout of each load that has no rate."""
    loads, rates = read_tables(spark, data_dir, LOADS, RATES)
    model = unbilled.PriceModel.fit(loads, rates)
    estimates = unbilled.estimate_unbilled_loads(
        loads, rates, PriceBook.read(Database(spark, data_dir)), model
    )
    return publish_predictions(
        estimates, lambda _: model.errors, output or scratch_folder(spark)
    )


def unbilled_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accrual per delivery month for loads that have no rate, with conservative bounds."""
    return unbilled.monthly_accruals(estimate_unbilled_revenue(spark, data_dir))


def score_suspicious_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all loads for audit by how anomalous their weight, timing, lane and ticket number are for the driver."""
    return suspicion.score_suspicious_tickets(
        *read_tables(spark, data_dir, LOADS, DRIVERS)
    )
