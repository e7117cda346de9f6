"""Queries that replay a table through a streaming job and return the job's final stored output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.aggregates import AMOUNT_COLUMNS
from haulbook.jobs.intake import Intake
from haulbook.jobs.live_dashboard import LiveDashboard
from haulbook.jobs.priced_table import PricedTable
from haulbook.jobs.upkeep import apply_load_corrections
from haulbook.operators.numbering import last_id
from haulbook.plans.edits import check_load_corrections
from haulbook.plans.pricing import PriceBook
from haulbook.sources.database import Database
from haulbook.sources.schemas import (
    DRIVER_EDITS,
    DRIVERS,
    LOAD_CORRECTIONS,
    LOADS,
    PRICE_EDITS,
    RAW_TICKETS,
    TICKET_PAYLOADS,
    TableSpec,
)
from haulbook.sources.scratch import materialize, scratch_folder, scratch_scope
from haulbook.sources.stored import StoredTable
from haulbook.streaming import intake, monitoring, price_edits, priced_table, pricing
from haulbook.streaming.replay import split_into_batches, replay

_PARTY_AND_DATE_COLUMNS = (
    "company_name",
    "driver_name",
    "statement_recipient",
    "delivery_date",
    "statement_date",
)


def _replay_and_read_output(
    source: Database, feed: TableSpec, job: Callable[..., StreamingQuery], **job_kwargs
) -> DataFrame:
    """Replay a feed through a job that writes to an `output` table, then read that table."""
    output = scratch_folder(source.spark)
    replay({feed: source.read(feed)}, partial(job, output=output, **job_kwargs))
    return StoredTable(source.spark, output).read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw tickets as a stream and return the loads added to the ledger."""
    source = Database(spark, data_dir)
    database = source.sandbox()
    replay(
        {RAW_TICKETS: source.read(RAW_TICKETS)},
        partial(intake.stream_ingest, database=database),
    )
    new_loads = (
        database.stored(LOADS)
        .read()
        .where(f"load_id > {last_id(source.read(LOADS), 'load_id')}")
    )
    trip_columns = (
        "delivery_date",
        "statement_date",
        "truck_number",
        "pick_up",
        "drop_off",
        "tons",
    )
    return new_loads.selectExpr(
        "ticket_number", "ingest_seq", "company_name", "driver_name", *trip_columns
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ticket stream by ticket number, regardless of how late duplicates arrive."""
    deduplicated = _replay_and_read_output(
        Database(spark, data_dir), RAW_TICKETS, intake.stream_dedup
    )
    return deduplicated.select("ticket_number", "ingest_seq", "delivery_date", "tons")


def stream_tickets_to_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and price form submissions as they arrive, and return each recipient's running balance."""
    source = Database(spark, data_dir)
    return _replay_and_read_output(
        source, TICKET_PAYLOADS, intake.stream_balances, database=source.sandbox()
    )


def stream_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price loads as they are added to the ledger and return their statement lines."""
    source = Database(spark, data_dir)
    return _replay_and_read_output(
        source,
        LOADS,
        pricing.stream_statements,
        book=PriceBook.read(source).materialized(),
    )


def stream_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard, month and route panels, updated incrementally as loads arrive."""
    source = Database(spark, data_dir)
    return _replay_and_read_output(
        source,
        LOADS,
        pricing.stream_scorecards,
        book=PriceBook.read(source).materialized(),
    )


def stream_price_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the price edits as a stream and return the updated price tables."""
    source = Database(spark, data_dir)
    database = source.sandbox()
    replay(
        {PRICE_EDITS: source.read(PRICE_EDITS)},
        partial(price_edits.stream_price_edits, database=database),
    )
    return price_edits.read_live_prices(database)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of incomplete, unmatched and overdue tickets in the stream."""
    source = Database(spark, data_dir)
    return _replay_and_read_output(
        source, RAW_TICKETS, monitoring.stream_feed_health, drivers=source.read(DRIVERS)
    )


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of submissions with the same ticket number, which indicate a webhook retry loop."""
    return _replay_and_read_output(
        Database(spark, data_dir), TICKET_PAYLOADS, monitoring.stream_retry_bursts
    )


def _replay_ledger_changes(
    source: Database, job: Callable[..., StreamingQuery], batches: int
) -> str:
    """Apply alternating ticket and correction batches to a sandbox, running `job` after each. Return its output path."""
    database = source.sandbox()
    checkpoint = scratch_folder(source.spark)
    output = scratch_folder(source.spark)
    # Validate up front so that a correction for a nonexistent load cannot match a new load that is later assigned its ID.
    checked = check_load_corrections(
        source.read(LOAD_CORRECTIONS), source.read(LOADS), source.read(DRIVERS)
    )
    corrections = split_into_batches(
        materialize(checked.where("reason IS NULL").drop("reason")),
        LOAD_CORRECTIONS,
        batches,
    )

    def process_changes() -> None:
        job(database, checkpoint, output).awaitTermination()

    process_changes()
    for tickets, updates in zip(
        split_into_batches(source.read(RAW_TICKETS), RAW_TICKETS, batches),
        corrections,
        strict=True,
    ):
        with scratch_scope():
            Intake.of(database, RAW_TICKETS).admit(tickets)
            process_changes()
            apply_load_corrections(database, updates)
            process_changes()
    return output


def stream_ledger_changes(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return a priced table kept in sync with the ledger across alternating `batches` of tickets and corrections."""
    source = Database(spark, data_dir)
    output = _replay_ledger_changes(source, priced_table.stream_ledger_changes, batches)
    is_new = f"load_id > {last_id(source.read(LOADS), 'load_id')} AS is_new"
    lines = PricedTable(spark, output).read()
    return lines.selectExpr(
        "ticket_number",
        is_new,
        *_PARTY_AND_DATE_COLUMNS,
        "pick_up",
        "drop_off",
        "tons",
        *AMOUNT_COLUMNS,
    )


def stream_dashboard_changes(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return the dashboard panels, overall and per company, after streaming new tickets and then corrections."""
    output = _replay_ledger_changes(
        Database(spark, data_dir), priced_table.stream_dashboard_changes, batches
    )
    return LiveDashboard(spark, output).read()


def stream_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a priced table kept up to date by repricing the affected loads as price and driver edits arrive."""
    source = Database(spark, data_dir)
    output = scratch_folder(spark)
    feeds = {feed: source.read(feed) for feed in (PRICE_EDITS, DRIVER_EDITS)}
    replay(
        feeds,
        partial(
            priced_table.stream_repricing, database=source.sandbox(), output=output
        ),
    )
    pricing_columns = "rate", "subtotal", "active_dispatch_rate", "active_fsc_rate"
    return (
        PricedTable(spark, output)
        .read()
        .select(
            "load_id", *_PARTY_AND_DATE_COLUMNS, *pricing_columns, *AMOUNT_COLUMNS[1:]
        )
    )
