"""Queries for the management dashboard.

Panels filter `date_column` from `start` through `end`. As with statements, the date filter requires both bounds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs import dashboard
from haulbook.plans import lanes, pricing, reports, sketches
from haulbook.plans.statements import DateBound
from haulbook.queries.pricing import statements
from haulbook.sources.database import Database, read_tables
from haulbook.sources.schemas import DRIVERS, LOADS, STATEMENT_REQUESTS
from haulbook.sources.scratch import scratch_folder


def _get_lines_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start: DateBound,
    end: DateBound,
    date_column: str,
) -> DataFrame:
    loads, price_book = pricing.read_ledger_and_book(Database(spark, data_dir))
    return pricing.statements(
        reports.apply_dashboard_filters(loads, None, start, end, date_column),
        price_book,
    )


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: DateBound = None,
    end: DateBound = None,
    date_column: str = "statement_date",
) -> DataFrame:
    """Write and return the scorecard, month and route panels, overall and per company."""
    lines = _get_lines_in_date_range(spark, data_dir, start, end, date_column)
    return dashboard.refresh_dashboard(lines, output or scratch_folder(spark))


def answer_dashboard_windows(
    spark: SparkSession,
    data_dir: str,
    companies: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write and return the scorecard, month and route panels for each date range in the statement requests."""
    database = Database(spark, data_dir)
    output = output or scratch_folder(spark)
    requests = database.read(STATEMENT_REQUESTS)
    return dashboard.answer_windows(
        requests, *pricing.read_ledger_and_book(database), output, companies
    )


def dashboard_filter(
    spark: SparkSession,
    data_dir: str,
    companies: Sequence[str] | None = ("House Fleet", "Unknown"),
    start: DateBound = "2025-04-01",
    end: DateBound = "2026-03-31",
    date_column: str = "statement_date",
) -> DataFrame:
    """Return totals per recipient and statement date after applying the dashboard's company and date filters."""
    loads, price_book = pricing.read_ledger_and_book(Database(spark, data_dir))
    filtered_loads = reports.apply_dashboard_filters(
        loads, companies, start, end, date_column
    )
    return reports.statements_to_issue(pricing.statements(filtered_loads, price_book))


def scorecards(
    spark: SparkSession,
    data_dir: str,
    start: DateBound = None,
    end: DateBound = None,
    date_column: str = "statement_date",
) -> DataFrame:
    """Return the executive KPIs: loads, tons, subtotal, surcharge, fees and net payout."""
    return reports.scorecards(
        _get_lines_in_date_range(spark, data_dir, start, end, date_column)
    )


def monthly_trend(
    spark: SparkSession,
    data_dir: str,
    start: DateBound = None,
    end: DateBound = None,
    date_column: str = "statement_date",
) -> DataFrame:
    """Return trip counts and amounts per delivery month, with the month-over-month change."""
    return reports.monthly_trend(
        _get_lines_in_date_range(spark, data_dir, start, end, date_column)
    )


def company_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's monthly revenue, growth and rank among all companies."""
    return reports.company_month_over_month(statements(spark, data_dir))


def rolling_company_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's daily loads and revenue, with trailing 28-day totals."""
    return reports.rolling_company_revenue(statements(spark, data_dir))


def route_performance(
    spark: SparkSession,
    data_dir: str,
    start: DateBound = None,
    end: DateBound = None,
    date_column: str = "statement_date",
) -> DataFrame:
    """Aggregate trips, carriers, weight and amounts by lane."""
    return reports.route_performance(
        _get_lines_in_date_range(spark, data_dir, start, end, date_column)
    )


def top_routes(
    spark: SparkSession,
    data_dir: str,
    start: DateBound = None,
    end: DateBound = None,
    date_column: str = "statement_date",
) -> DataFrame:
    """Return the top ten lanes by total weight, overall and per company."""
    return reports.top_routes(
        _get_lines_in_date_range(spark, data_dir, start, end, date_column)
    )


def revenue_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by company and payee, with company subtotals and a grand total."""
    return reports.revenue_pools(statements(spark, data_dir))


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispatcher's commission as a share of gross billings, by company, material and month."""
    return reports.profit_margin(statements(spark, data_dir))


def load_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered driver's load frequency, busiest days and idle periods."""
    return reports.load_frequency(*read_tables(spark, data_dir, LOADS, DRIVERS))


def ticket_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's ticket ingestion lag and the number of tickets that arrive too late for their statement."""
    return reports.ticket_lateness(*read_tables(spark, data_dir, LOADS))


def haul_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating regions (connected components of the route network) and their traffic volumes."""
    return lanes.haul_regions(*read_tables(spark, data_dir, LOADS))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active drivers, trucks and lanes per month, per year and overall."""
    return sketches.active_counts(*read_tables(spark, data_dir, LOADS))


def approx_payout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the payout per statement line for each company."""
    return sketches.payout_quantiles(statements(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies, drivers, sites and materials that appear in at least 1% of loads."""
    return sketches.heavy_hitters(*read_tables(spark, data_dir, LOADS))
