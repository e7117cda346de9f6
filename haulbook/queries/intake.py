"""Queries on incoming tickets: parsing, name matching, validation and ingestion."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs import intake
from haulbook.jobs.billing_cycle import run_billing_cycle
from haulbook.jobs.intake import ingest_feed
from haulbook.operators.numbering import last_id
from haulbook.plans import checks, names, tickets
from haulbook.sources.database import Database, read_tables
from haulbook.sources.schemas import (
    DISPATCH_RATES,
    DRIVER_EDITS,
    DRIVERS,
    LOAD_CORRECTIONS,
    LOADS,
    RAW_TICKETS,
    TICKET_FIELDS,
    TICKET_PAYLOADS,
)
from haulbook.sources.scratch import scratch_folder
from haulbook.sources.stored import StoredTable


def parse_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each form submission into typed ticket fields, listing parse errors in `problems`."""
    return tickets.parse_tickets(*read_tables(spark, data_dir, TICKET_PAYLOADS)).drop(
        "payload"
    )


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticket's raw names to a registry entry, or to `Unknown`."""
    resolved = names.resolve_names(*read_tables(spark, data_dir, RAW_TICKETS, DRIVERS))
    return resolved.select("ingest_seq", "driver_id", "driver_name", "company_name")


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every candidate driver for each pair of raw names, to show which matches were ambiguous."""
    return names.match_candidates(*read_tables(spark, data_dir, RAW_TICKETS, DRIVERS))


def accent_fold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that would match a different driver if registry names were also accent-folded."""
    return names.accent_fold_changes(
        *read_tables(spark, data_dir, RAW_TICKETS, DRIVERS)
    )


def unreachable_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers who are not matched even when their registered names are entered exactly."""
    return names.unmatchable_drivers(*read_tables(spark, data_dir, DRIVERS))


def clean_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion to show whether each ticket would be accepted, dropped as a duplicate, or rejected."""
    cleaned = tickets.clean_loads(
        *read_tables(spark, data_dir, RAW_TICKETS, DRIVERS, LOADS)
    )
    return cleaned.select(
        "ingest_seq",
        "ticket_number",
        "company_name",
        "driver_name",
        "outcome",
        "reason",
    )


def dropped_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dropped duplicates that differ from the retained ticket: lost amendments and ticket number collisions."""
    return tickets.dropped_resubmissions(
        *read_tables(spark, data_dir, RAW_TICKETS, DRIVERS, LOADS)
    )


def check_required(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report ticket feed completeness per day and field. Each missing required value is written to `output`."""
    (feed,) = read_tables(spark, data_dir, RAW_TICKETS)
    StoredTable(spark, output or scratch_folder(spark)).replace(
        checks.check_required(feed, RAW_TICKETS)
    )
    return checks.feed_completeness(feed)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticket numbers that would be billed twice if the feed were appended to the ledger without deduplication."""
    return checks.duplicate_ticket_numbers(
        *read_tables(spark, data_dir, LOADS, RAW_TICKETS)
    )


def check_foreign_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find referenced driver names that are not registered. The violating rows are written to `output`."""
    database = Database(spark, data_dir)
    drivers = database.read(DRIVERS)
    referencing_tables = {
        spec: database.read(spec)
        for spec in (LOADS, RAW_TICKETS, LOAD_CORRECTIONS, DISPATCH_RATES)
    }
    violations = StoredTable(spark, output or scratch_folder(spark))
    violations.replace(checks.check_foreign_key(referencing_tables, drivers))
    return checks.unregistered_names(violations.read(), drivers)


def ingest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw tickets and return the full ledger; `is_new` flags the inserted loads."""
    source = Database(spark, data_dir)
    database = source.sandbox()
    ingest_feed(database, RAW_TICKETS, source.location(RAW_TICKETS))
    fields = [name for name in TICKET_FIELDS if name != "ticket_number"]
    is_new = f"load_id > {last_id(source.read(LOADS), 'load_id')} AS is_new"
    ledger = database.read(LOADS)
    return ledger.selectExpr(
        "ticket_number",
        "load_id",
        is_new,
        *fields,
        "raw_driver_name",
        "raw_company_name",
    )


def ingest_ticket_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the form submissions and return the outcome of each."""
    source = Database(spark, data_dir)
    return ingest_feed(
        source.sandbox(), TICKET_PAYLOADS, source.location(TICKET_PAYLOADS)
    ).selectExpr(
        "ingest_seq AS submission_id",
        "outcome",
        "ticket_number",
        "company_name",
        "driver_name",
        "delivery_date",
        "statement_date",
        "tons",
    )


def tickets_to_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and price the form submissions, then return payouts per recipient and statement month."""
    source = Database(spark, data_dir)
    return run_billing_cycle(
        source.sandbox(), source.location(TICKET_PAYLOADS), scratch_folder(spark)
    )


def replay_booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each accepted submission against the registry as of its arrival, with the id of the last edit applied."""
    source = Database(spark, data_dir)
    history = read_tables(spark, data_dir, DRIVERS, DRIVER_EDITS, TICKET_PAYLOADS)
    accepted = intake.replay_booking_history(source.sandbox(), *history).where(
        "outcome = 'accepted'"
    )
    return accepted.selectExpr(
        "ingest_seq AS submission_id",
        "ticket_number",
        "driver_id",
        "driver_name",
        "company_name",
        "edit_id",
    )
