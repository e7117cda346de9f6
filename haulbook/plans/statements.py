"""Earnings statements: filter and number a recipient's lines, and compute the header and totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from haulbook.functions.aggregates import AMOUNT_SUMS, AMOUNT_COLUMNS, aggregate
from haulbook.functions.dates import period_label
from haulbook.operators.numbering import number_rows
from haulbook.plans.pricing import PriceBook, statements

UNNAMED_RECIPIENT = "Unknown Company"
"""Placeholder for a missing recipient, distinct from the `Unknown` company of unmatched tickets."""

TRUCK_PREFIX = "TRK"

LINE_COLUMNS = {
    "line_no": "bigint",
    "load_id": "bigint",
    "delivery_date": "date",
    "ticket_number": "string",
    "truck": "string",
    "material": "string",
    "pick_up": "string",
    "drop_off": "string",
    "tons": "decimal(10,2)",
    "rate": "decimal(10,2)",
    "subtotal": "decimal(18,2)",
    "fsc_fraction": "decimal(7,4)",
    "fsc_amount": "decimal(18,2)",
}
"""Schema of a printed statement line."""

LINE_ORDER = ("delivery_date", "load_id", "fsc_fraction")

DateBound = date | str | None


def filter_by_date_range(
    df: DataFrame, start: DateBound, end: DateBound, date_column: str = "statement_date"
) -> DataFrame:
    """Keep the rows dated from `start` to `end`, inclusive. No filter is applied if either bound is missing."""
    if not (start and end):
        return df
    start_date, end_date = (date.fromisoformat(str(bound)) for bound in (start, end))
    return df.where(col(date_column).between(start_date, end_date))


def filter_statement(
    loads: DataFrame,
    book: PriceBook,
    recipient: str | None,
    start: DateBound = None,
    end: DateBound = None,
) -> DataFrame:
    """Return one recipient's lines in an accounting window. Only loads that match their name are read and priced."""
    name = lit(recipient or UNNAMED_RECIPIENT)
    candidate_loads = loads.where(
        (col("company_name") == name) | (col("driver_name") == name)
    )
    return statements(filter_by_date_range(candidate_loads, start, end), book).where(
        col("statement_recipient") == name
    )


def statement_lines(
    lines: DataFrame,
    truck_prefix: str = TRUCK_PREFIX,
    by: Sequence[str] = ("statement_recipient",),
) -> DataFrame:
    """Format and number each statement's lines, oldest delivery first."""
    return number_rows(format_lines(lines, truck_prefix, by), by, LINE_ORDER, "line_no")


def format_lines(
    lines: DataFrame,
    truck_prefix: str = TRUCK_PREFIX,
    by: Sequence[str] = ("statement_recipient",),
) -> DataFrame:
    """Select the printed columns except `line_no`, plus the columns that `statement_totals` needs."""
    display_columns = [name for name in LINE_COLUMNS if name != "line_no"]
    return lines.withColumns(
        {
            "truck": concat(lit(truck_prefix), "truck_number"),
            "fsc_fraction": expr("CAST(active_fsc_rate * 0.01 AS decimal(7,4))"),
        }
    ).selectExpr(
        *by, *display_columns, "statement_date", "dispatch_fee_total", "final_total"
    )


def statement_totals(lines: DataFrame) -> DataFrame:
    """Return each recipient's header and totals. The period comes from the lines' dates, not the requested window."""
    totals = aggregate(
        lines,
        ["statement_recipient"],
        "min(statement_date) AS period_start",
        "max(statement_date) AS period_end",
        "count(*) AS line_count",
        "count_if(final_total IS NULL) AS unpaid_lines",
        *AMOUNT_SUMS,
    )
    return totals.withColumn(
        "period", period_label("period_start", "period_end")
    ).selectExpr(
        "statement_recipient",
        "upper(statement_recipient) AS title",
        "period_start",
        "period_end",
        "period",
        "line_count",
        "unpaid_lines",
        *AMOUNT_COLUMNS,
    )


def year_to_date_payouts(lines: DataFrame) -> DataFrame:
    """Return each recipient's fee and payout per statement date, with year-to-date running totals."""
    daily_totals = aggregate(
        lines.where("statement_recipient IS NOT NULL AND statement_date IS NOT NULL"),
        ["statement_recipient", "statement_date"],
        "count(*) AS line_count",
        "coalesce(sum(dispatch_fee_total), 0) AS dispatch_fee_total",
        "coalesce(sum(final_total), 0) AS final_total",
    )
    ytd_window = "(PARTITION BY statement_recipient, year(statement_date) ORDER BY statement_date)"
    return daily_totals.selectExpr(
        "*",
        f"CAST(sum(dispatch_fee_total) OVER {ytd_window} AS decimal(28,2)) AS fee_to_date",
        f"CAST(sum(final_total) OVER {ytd_window} AS decimal(28,2)) AS payout_to_date",
    )


def monthly_payouts(lines: DataFrame) -> DataFrame:
    """Aggregate payouts by recipient and statement month. Lines flagged `is_new` are counted in `new_lines`."""
    return aggregate(
        lines,
        ["statement_recipient", "trunc(statement_date, 'month') AS statement_month"],
        "count(*) AS line_count",
        "count_if(is_new) AS new_lines",
        *AMOUNT_SUMS,
    )
