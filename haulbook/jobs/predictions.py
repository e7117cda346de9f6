"""Publish model predictions together with an evaluation report."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.editions import get_current_edition_path, new_edition

log = logging.getLogger(__name__)


def publish_predictions(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output: str
) -> DataFrame:
    """Write `predictions` and the small report from `evaluate`, log the report, and return the stored predictions."""
    spark = predictions.sparkSession
    read_predictions = spark.read.schema(predictions.schema).parquet
    with new_edition(spark, output) as edition_dir:
        predictions.write.parquet(f"{edition_dir}/predictions")
        evaluate(read_predictions(f"{edition_dir}/predictions")).write.parquet(
            f"{edition_dir}/report"
        )
    if log.isEnabledFor(logging.INFO):
        for row in read_report(spark, output).collect():
            log.info("Model report: %s", row.asDict())
    return read_predictions(f"{get_current_edition_path(spark, output)}/predictions")


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the evaluation report for the current predictions at `output`."""
    return spark.read.parquet(f"{get_current_edition_path(spark, output)}/report")
