"""Queries that find and help resolve unbilled, held or double-billed loads."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.plans import audits, checks, lanes, review
from haulbook.plans.pricing import read_ledger_and_book, priced_lines
from haulbook.queries.pricing import statements
from haulbook.sources.database import Database, read_tables
from haulbook.sources.schemas import (
    BILLING_TABLES,
    DISPATCH_RATES,
    DRIVERS,
    LOADS,
    PRICE_TABLES,
    RATES,
)


def unpriced_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads excluded from billing because no rate applies, with the reason."""
    unpriced = audits.unpriced_loads(*read_tables(spark, data_dir, LOADS, RATES))
    return unpriced.selectExpr(
        "load_id",
        "ticket_number",
        "company_name",
        "delivery_date",
        "pick_up",
        "drop_off",
        "tons",
        "reason",
    )


def interval_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of price rows with overlapping date ranges, which cause ambiguous rates or duplicated loads."""
    return audits.interval_overlaps(
        {spec: Database(spark, data_dir).read(spec) for spec in PRICE_TABLES}
    )


def interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in date coverage between price rows."""
    return audits.interval_gaps(
        {spec: Database(spark, data_dir).read(spec) for spec in PRICE_TABLES}
    )


def reconcile_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find priced loads with no payout, multiple lines, or a one-cent mismatch with their printed amounts."""
    return audits.reconcile_payouts(statements(spark, data_dir))


def held_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount held per company because of a missing price or fee agreement, with the affected dates."""
    database = Database(spark, data_dir)
    return audits.held_payouts(
        priced_lines(*read_ledger_and_book(database)), database.read(DISPATCH_RATES)
    )


def double_billing_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the registry, surcharge and fee rows that duplicate loads, with the cost of each conflict."""
    return audits.double_billing_causes(
        priced_lines(*read_ledger_and_book(Database(spark, data_dir)))
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of every declared constraint on the five billing tables."""
    return checks.constraint_report(
        {spec: Database(spark, data_dir).read(spec) for spec in BILLING_TABLES}
    )


def ledger_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly control totals that account for every load as payable, held, or dropped by pricing."""
    return audits.ledger_control_totals(
        *read_ledger_and_book(Database(spark, data_dir))
    )


def registry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers whose loads do not match their registered company or truck, or who haul while inactive."""
    return audits.registry_mismatches(*read_tables(spark, data_dir, LOADS, DRIVERS))


def tonnage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weights that are outliers for the driver and may be data entry errors."""
    return audits.tonnage_outliers(*read_tables(spark, data_dir, LOADS))


def duplicate_load_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate loads: one trip re-entered with a variant of its ticket number or the same image."""
    return audits.duplicate_load_groups(*read_tables(spark, data_dir, LOADS))


def suggest_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a rated lane for each unrated lane that may be misspelled."""
    return lanes.suggest_lanes(*read_tables(spark, data_dir, LOADS, RATES))


def unknown_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads awaiting manual review, with the amount held for each."""
    return review.unknown_queue(*read_tables(spark, data_dir, LOADS, RATES))


def suggest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most similar registered drivers for each raw name in the review queue."""
    return review.suggest_matches(*read_tables(spark, data_dir, LOADS, DRIVERS))


def unknown_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each name in the review queue so they can be resolved together."""
    return review.unknown_name_groups(*read_tables(spark, data_dir, LOADS))


def similar_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate registry entries by name similarity. No similar pair is missed."""
    return review.similar_drivers(*read_tables(spark, data_dir, DRIVERS))


def approx_similar_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `similar_drivers` with MinHash for large registries, with few missed pairs and no false positives."""
    return review.similar_drivers(*read_tables(spark, data_dir, DRIVERS), exact=False)
