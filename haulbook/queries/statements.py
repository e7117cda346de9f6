"""Queries that issue statements and audit previously issued ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulbook.jobs import delivery, statement_files, upkeep
from haulbook.jobs.restatements import publish_restatements
from haulbook.jobs.statement_archive import StatementArchive
from haulbook.plans import requests
from haulbook.plans import statements as rules
from haulbook.plans.pricing import read_ledger_and_book, priced_lines
from haulbook.plans.restatements import OfficeWork
from haulbook.plans.statements import TRUCK_PREFIX, DateBound
from haulbook.queries.pricing import statements
from haulbook.sources.database import Database, read_tables
from haulbook.sources.schemas import (
    DRIVER_EDITS,
    LOAD_CORRECTIONS,
    PRICE_EDITS,
    STATEMENT_REQUESTS,
)
from haulbook.sources.scratch import scratch_folder


def generate_statement(
    spark: SparkSession,
    data_dir: str,
    recipient: str | None = "House Fleet",
    start: DateBound = "2026-01-01",
    end: DateBound = "2026-06-30",
    truck_prefix: str = TRUCK_PREFIX,
    output: str | None = None,
) -> DataFrame:
    """Write one recipient's statement and return its lines, with the header and totals repeated on each row."""
    loads, price_book = read_ledger_and_book(Database(spark, data_dir))
    output = output or scratch_folder(spark)
    sections = statement_files.generate_statement(
        loads, price_book, output, recipient, start, end, truck_prefix
    )
    summary_fields = {
        "title": sections["header"].select("title"),
        "period": sections["header"].select("period"),
        "subtotal_sum": sections["totals"].select("subtotal"),
        "fsc_sum": sections["totals"].select("fsc_amount"),
    }
    return sections["lines"].select(
        col("*"), *(df.scalar().alias(name) for name, df in summary_fields.items())
    )


def export_statements(
    spark: SparkSession,
    data_dir: str,
    start: DateBound = "2025-01-01",
    end: DateBound = "2025-12-31",
    truck_prefix: str = TRUCK_PREFIX,
    output: str | None = None,
) -> DataFrame:
    """Export all recipients' statements for a date range to CSV and return the lines read back from the files."""
    loads, price_book = read_ledger_and_book(Database(spark, data_dir))
    output = output or scratch_folder(spark)
    return statement_files.export_statements(
        loads, price_book, output, start, end, truck_prefix
    )["lines"]


def deliver_statements(
    spark: SparkSession,
    data_dir: str,
    start: DateBound = "2025-01-01",
    end: DateBound = "2025-12-31",
    truck_prefix: str = TRUCK_PREFIX,
    output: str | None = None,
) -> DataFrame:
    """Write one document per recipient, then read each back to report its location and contents."""
    output = output or scratch_folder(spark)
    delivery.deliver_statements(
        *read_ledger_and_book(Database(spark, data_dir)),
        output,
        start,
        end,
        truck_prefix
    )
    return delivery.audit_documents(spark, output)


def reissue_statements(
    spark: SparkSession,
    data_dir: str,
    start: DateBound = "2026-01-01",
    end: DateBound = "2026-06-30",
) -> DataFrame:
    """Return all statement revisions for a date range: as first issued, after load corrections and after price edits."""
    source = Database(spark, data_dir)
    database = source.sandbox()
    archive = StatementArchive(spark, scratch_folder(spark))
    archive.catch_up(database, start, end)
    upkeep.apply_load_corrections(database, source.read(LOAD_CORRECTIONS))
    archive.catch_up(database, start, end)
    upkeep.merge_price_edits(database, source.read(PRICE_EDITS))
    archive.catch_up(database, start, end)
    return archive.register().drop("location")


def answer_statement_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the statement for every dashboard request, and return each request's status, header and totals."""
    (statement_requests,) = read_tables(spark, data_dir, STATEMENT_REQUESTS)
    lines = statements(spark, data_dir)
    responses = statement_files.answer_statement_requests(
        statement_requests, lines, output or scratch_folder(spark)
    )
    return responses.statuses.drop("statement_id")


def statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's statement header and totals over the entire ledger."""
    return rules.statement_totals(statements(spark, data_dir))


def year_to_date_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's payout per statement date, with year-to-date totals."""
    return rules.year_to_date_payouts(statements(spark, data_dir))


def stale_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested statements that must be reissued because late-arriving tickets fall in their date range."""
    database = Database(spark, data_dir)
    lines = priced_lines(*read_ledger_and_book(database))
    return requests.stale_statements(database.read(STATEMENT_REQUESTS), lines)


def statement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per recipient, the lines covered by no requested statement and those covered by more than one."""
    return requests.statement_coverage(
        *read_tables(spark, data_dir, STATEMENT_REQUESTS), statements(spark, data_dir)
    )


def payout_restatements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report by accounting month how late tickets, corrections and backdated edits restated recipients' monthly payouts."""
    change_feeds = OfficeWork(
        *read_tables(spark, data_dir, LOAD_CORRECTIONS, DRIVER_EDITS, PRICE_EDITS)
    )
    return publish_restatements(
        Database(spark, data_dir), change_feeds, output or scratch_folder(spark)
    )
