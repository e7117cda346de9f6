"""Queries that price the ledger and analyze the resulting prices."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.aggregates import aggregate
from haulbook.jobs.intake import Intake
from haulbook.jobs.statements_view import StatementsView
from haulbook.plans import edits, price_analysis
from haulbook.plans.pricing import (
    HOUSE_COMPANIES,
    PriceBook,
    read_ledger_and_book,
    read_statements,
)
from haulbook.sources.database import Database, read_tables
from haulbook.sources.schemas import (
    DRIVER_EDITS,
    DRIVERS,
    FSC_RATES,
    LOADS,
    PRICE_EDITS,
    PRICE_TABLES,
    RATES,
    RAW_TICKETS,
)
from haulbook.sources.scratch import materialize

_MONTHLY_PAYOUTS_SQL = """
    SELECT trunc(statement_date, 'month') AS statement_month, :is_after AS is_after,
           count(*) AS line_count, sum(final_total) AS payout
    FROM IDENTIFIER(:view)
    GROUP BY 1
"""


def statements(
    spark: SparkSession,
    data_dir: str,
    exempt_companies: Sequence[str] = HOUSE_COMPANIES,
) -> DataFrame:
    """Price each load using the rate, fuel surcharge and dispatch fee as of its delivery date, and resolve its recipient."""
    return read_statements(Database(spark, data_dir), exempt_companies)


def publish_statements(
    spark: SparkSession, data_dir: str, view_name: str = "sandbox_statements"
) -> DataFrame:
    """Return monthly line counts and payouts from a published SQL view, before and after ingesting the raw tickets.

    The view `view_name` exists only while the query is being built.
    """
    source = Database(spark, data_dir)
    database = source.sandbox()
    # Give Intake a separate copy of the driver registry so that the ledger is the only view input that changes.
    intake = Intake(
        source.sandbox().stored(DRIVERS),
        database.stored(LOADS),
        database.quarantine(RAW_TICKETS),
    )
    with closing(StatementsView(database, view_name)) as view:
        before = materialize(
            view.sql(_MONTHLY_PAYOUTS_SQL, view=view.name, is_after=False)
        )
        intake.admit(source.read(RAW_TICKETS))
        after = view.sql(_MONTHLY_PAYOUTS_SQL, view=view.name, is_after=True)
    return aggregate(
        before.union(after),
        ["statement_month"],
        "sum(if(is_after, 0, line_count)) AS lines_before",
        "sum(if(is_after, line_count, 0)) AS lines_after",
        "max(payout) FILTER (WHERE NOT is_after) AS payout_before",
        "max(payout) FILTER (WHERE is_after) AS payout_after",
    )


def rank_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate rates for each load, with company contracts ahead of generic rates."""
    return price_analysis.rank_rates(*read_tables(spark, data_dir, LOADS, RATES))


def price_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each statement line to its source driver and price rows, for resolving disputes."""
    return price_analysis.price_lineage(
        *read_ledger_and_book(Database(spark, data_dir))
    )


def fuel_surcharge_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loads and fuel surcharge paid for each fuel index period."""
    database = Database(spark, data_dir)
    loads = database.read(LOADS)
    periods = database.read(FSC_RATES)
    return price_analysis.fuel_surcharge_by_period(
        loads, periods, PriceBook.read(database)
    )


def effective_rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten overlapping rates into one price history per lane and company."""
    return price_analysis.effective_rate_timeline(*read_tables(spark, data_dir, RATES))


def contract_rate_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's contract premium or discount relative to the generic lane rates."""
    return price_analysis.contract_rate_premium(
        *read_tables(spark, data_dir, LOADS, RATES)
    )


def rate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rates are applied, which are always outranked, and which never match a load."""
    return price_analysis.rate_usage(*read_tables(spark, data_dir, LOADS, RATES))


def repricing_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the back pay or clawback on existing loads that would result from merging the pending price edits."""
    database = Database(spark, data_dir)
    prices = edits.stack_price_tables(
        {spec: database.read(spec) for spec in PRICE_TABLES}
    )
    checked_edits = materialize(edits.check_price_edits(database.read(PRICE_EDITS)))
    merged = materialize(edits.apply_price_edits(prices, checked_edits))
    updated_book = PriceBook.of(
        database.read(DRIVERS),
        *(edits.unstack_price_table(merged, spec) for spec in PRICE_TABLES)
    )
    return price_analysis.repricing_adjustments(
        database.read(LOADS), PriceBook.read(database), updated_book
    )


def recipient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payouts on existing loads that merging the pending driver edits would reassign or duplicate."""
    loads, drivers, driver_edits, *prices = read_tables(
        spark, data_dir, LOADS, DRIVERS, DRIVER_EDITS, *PRICE_TABLES
    )
    updated_drivers = materialize(
        edits.apply_driver_edits(
            drivers, materialize(edits.check_driver_edits(driver_edits))
        )
    )
    return price_analysis.recipient_changes(
        loads, PriceBook.of(drivers, *prices), PriceBook.of(updated_drivers, *prices)
    )
