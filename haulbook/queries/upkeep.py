"""Queries that apply back-office edits to a copy of the tables and return the result."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.aggregates import AMOUNT_COLUMNS
from haulbook.jobs import closing, clustering, repair, upkeep
from haulbook.jobs.priced_table import PricedTable
from haulbook.jobs.table_files import dump_tables, load_tables
from haulbook.operators.joins import lookup
from haulbook.plans import edits
from haulbook.plans.checks import apply_defaults
from haulbook.plans.pricing import PriceBook
from haulbook.session import run_concurrently
from haulbook.sources.database import Database, read_tables
from haulbook.sources.schemas import (
    DRIVER_EDITS,
    DRIVERS,
    LEDGER,
    LOAD_CORRECTIONS,
    LOADS,
    PRICE_EDITS,
    PRICE_TABLES,
)
from haulbook.sources.scratch import scratch_folder
from haulbook.sources.text_files import FORMATS
from haulbook.streaming.replay import split_into_batches


def check_driver_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver edit as a typed row with defaults applied and its first validation error."""
    checked_edits = edits.check_driver_edits(
        *read_tables(spark, data_dir, DRIVER_EDITS)
    )
    return checked_edits.selectExpr("edit_id", *edits.DRIVER_FIELDS, "problem")


def merge_driver_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver registry after merging valid edits, with IDs for new drivers and the fallback driver included."""
    source = Database(spark, data_dir)
    database = source.sandbox()
    upkeep.merge_driver_edits(database, source.read(DRIVER_EDITS))
    return database.read(DRIVERS).selectExpr(
        "driver_name",
        "driver_id",
        "company_name",
        "truck_number",
        "is_active",
        "statement_type",
    )


def check_price_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price edit as a typed row with defaults applied and its first validation error."""
    checked_edits = edits.check_price_edits(*read_tables(spark, data_dir, PRICE_EDITS))
    return checked_edits.selectExpr("edit_id", *edits.PRICE_FIELDS, "problem")


def merge_price_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three price tables after applying valid upserts and deletes."""
    source = Database(spark, data_dir)
    database = source.sandbox()
    upkeep.merge_price_edits(database, source.read(PRICE_EDITS))
    return edits.stack_price_tables(
        {spec: database.read(spec) for spec in PRICE_TABLES}
    )


def apply_load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after applying manual corrections, with the correction count for each load."""
    source = Database(spark, data_dir)
    database = source.sandbox()
    corrected = upkeep.apply_load_corrections(database, source.read(LOAD_CORRECTIONS))
    return lookup(database.read(LOADS), corrected, ["load_id"]).selectExpr(
        "load_id",
        "ticket_number",
        "delivery_date",
        *edits.CORRECTABLE_FIELDS,
        "coalesce(corrections, 0) AS corrections",
    )


def rematch_unknown_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun driver matching on the review queue after merging driver edits, and report which loads are resolved."""
    source = Database(spark, data_dir)
    database = source.sandbox()
    upkeep.merge_driver_edits(database, source.read(DRIVER_EDITS))
    return upkeep.release_unknown_loads(database)


def refresh_priced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored priced table after applying load corrections and repricing only the changed loads."""
    source = Database(spark, data_dir)
    database = source.sandbox()
    price_book = PriceBook.read(database)
    priced_table = PricedTable(spark, scratch_folder(spark))
    priced_table.rebuild(database.read(LOADS), price_book)
    corrected = upkeep.apply_load_corrections(database, source.read(LOAD_CORRECTIONS))
    priced_table.refresh(database.read(LOADS), price_book, corrected)
    party_columns = "company_name", "driver_name", "statement_recipient"
    return priced_table.read().selectExpr(
        "load_id",
        *party_columns,
        "delivery_date",
        "statement_date",
        "tons",
        *AMOUNT_COLUMNS,
    )


def reload_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all tables through CSV and JSON, validate them, and return the reloaded ledger for each format."""
    export_dir = dump_tables(Database(spark, data_dir), scratch_folder(spark))

    def reload_ledger(file_format: str) -> DataFrame:
        loaded = load_tables(
            spark,
            f"{export_dir}/{file_format}",
            file_format,
            report=scratch_folder(spark),
        )
        return loaded.tables[LOADS].selectExpr(
            f"'{file_format}' AS file_format", *LOADS.columns
        )

    return reduce(DataFrame.union, run_concurrently(spark, reload_ledger, FORMATS))


def close_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's payout before and after all pending edits, corrections and tickets, with per-stage deltas."""
    source = Database(spark, data_dir)
    feeds = {feed: source.read(feed) for feed in closing.FEEDS}
    return closing.close_books(source.sandbox(), feeds, scratch_folder(spark))


def repair_double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate drivers, trim overlapping fee periods, and return one line per load with its payout change."""
    return repair.repair_double_billing(
        Database(spark, data_dir).sandbox(), scratch_folder(spark)
    )


def cluster_ledger(spark: SparkSession, data_dir: str, appends: int = 8) -> DataFrame:
    """Build the ledger from multiple appends, cluster it by month and company, and return each load with its file path.

    The row limit per file is 10% of the loads, clamped between 1,000 and `clustering.ROWS_PER_FILE`.
    """
    (loads,) = read_tables(spark, data_dir, LOADS)
    ledger = Database(spark, scratch_folder(spark)).open(LOADS)
    for batch in split_into_batches(loads, LOADS, appends):
        ledger.append(apply_defaults(batch, LEDGER))
    clustering.cluster_ledger(
        ledger, min(max(loads.count() // 10, 1000), clustering.ROWS_PER_FILE)
    )
    return ledger.read().selectExpr(
        *LOADS.columns, "substring_index(_metadata.file_path, '/', -3) AS location"
    )
