"""Metrics for the management dashboard.

Reports on statement lines count every line, so a load duplicated by overlapping price rows is counted
once per line. All reports aggregate first, so window functions run over days or months, never over lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from haulbook.functions.aggregates import (
    AMOUNT_SUMS,
    AMOUNT_COLUMNS,
    TONS_SUM,
    aggregate,
    stack_expr,
)
from haulbook.functions.dates import utc_date
from haulbook.operators.numbering import rank_rows
from haulbook.operators.quantiles import add_cumulative_counts, lower_quantile
from haulbook.plans.statements import DateBound, filter_by_date_range

TOTALS = ("count(*) AS loads", TONS_SUM, *AMOUNT_SUMS)
ROLLED_UP_TOTALS = ("sum(loads) AS loads", TONS_SUM, *AMOUNT_SUMS)
BY_MONTH = "trunc(delivery_date, 'month') AS delivery_month"
BY_LANE = ("lower(pick_up) AS pick_up", "lower(drop_off) AS drop_off")

PANELS = {
    "scorecard": (),
    "month": ("delivery_month",),
    "route": ("pick_up", "drop_off"),
}
"""Grouping columns for each dashboard panel."""

PANEL_KEYS = ("panel", "delivery_month", "pick_up", "drop_off")
DASHBOARD_KEYS = (
    "panel",
    "all_companies",
    "company_name",
    "delivery_month",
    "pick_up",
    "drop_off",
)
DATE_COLUMNS = ("statement_date", "delivery_date")


def apply_dashboard_filters(
    df: DataFrame,
    companies: Sequence[str] | None = None,
    start: DateBound = None,
    end: DateBound = None,
    date_column: str = "statement_date",
) -> DataFrame:
    """Filter loads or lines by company and date range. Statements use the same date filter, so the two agree."""
    if date_column not in DATE_COLUMNS:
        raise ValueError(f"The date column must be one of {DATE_COLUMNS}.")
    filtered = (
        df if companies is None else df.where(col("company_name").isin(list(companies)))
    )
    return filter_by_date_range(filtered, start, end, date_column)


def statements_to_issue(lines: DataFrame) -> DataFrame:
    """Return the totals for each statement to issue, one row per recipient and statement date."""
    return aggregate(lines, ["statement_recipient", "statement_date"], *TOTALS)


def scorecards(lines: DataFrame) -> DataFrame:
    """Return the executive KPIs as a single row.

    Distinct loads are counted with one bitmap per 64 ids, which avoids shuffling a row per load.
    """
    bitmaps = aggregate(
        lines,
        ["shiftright(load_id, 6)"],
        "bit_or(shiftleft(1L, int(load_id & 63))) AS seen",
        *TOTALS,
    )
    count_exprs = (
        "coalesce(sum(loads), 0) AS loads",
        "coalesce(sum(bit_count(seen)), 0) AS distinct_loads",
    )
    return aggregate(bitmaps, [], *count_exprs, TONS_SUM, *AMOUNT_SUMS)


def panel_totals(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute all three panels in one pass over the lines. The scorecard is rolled up from the monthly totals."""
    return aggregate(
        _panel_partial_totals(lines, per), [*per, *PANEL_KEYS], *ROLLED_UP_TOTALS
    )


def _panel_partial_totals(lines: DataFrame, per: Sequence[str]) -> DataFrame:
    """Aggregate by route and by month, repeating each monthly row as a partial aggregate for the scorecard."""
    keys = [*per, *PANEL_KEYS]
    measures = ["tons", *AMOUNT_COLUMNS]
    month_row = "'month', trunc(delivery_date, 'month'), NULL, NULL"
    route_row = "'route', NULL, lower(pick_up), lower(drop_off)"
    totals = aggregate(
        lines.selectExpr(*per, *measures, stack_expr(PANEL_KEYS, month_row, route_row)),
        keys,
        *TOTALS,
    )

    original_row = ", ".join(PANEL_KEYS)
    scorecard_row = "if(panel = 'month', 'scorecard', NULL), NULL, NULL, NULL"
    stacked = totals.selectExpr(
        *per, "loads", *measures, stack_expr(PANEL_KEYS, original_row, scorecard_row)
    )
    return stacked.where("panel IS NOT NULL")


def _add_all_companies_rows(by_company: DataFrame) -> DataFrame:
    """Add a copy of each row with a null company, flagged by `all_companies`."""
    other_cols = [name for name in by_company.columns if name != "company_name"]
    return by_company.selectExpr(
        stack_expr(
            ["all_companies", "company_name"], "false, company_name", "true, NULL"
        ),
        *other_cols,
    )


def dashboard_panels(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute the panels for each company and for all companies combined."""
    by_company = _panel_partial_totals(lines, per=["company_name", *per])
    return aggregate(
        _add_all_companies_rows(by_company), [*DASHBOARD_KEYS, *per], *ROLLED_UP_TOTALS
    )


def month_over_month(
    monthly: DataFrame, measures: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Add `previous_<measure>` from the previous calendar month, or null if that month is missing."""
    window_spec = (
        f"({'PARTITION BY ' + ', '.join(per) if per else ''} ORDER BY delivery_month)"
    )
    is_consecutive = (
        f"lag(delivery_month) OVER {window_spec} = add_months(delivery_month, -1)"
    )
    return monthly.selectExpr(
        "*",
        *(
            f"if({is_consecutive}, lag({name}) OVER {window_spec}, NULL) AS previous_{name}"
            for name in measures
        ),
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Return load counts and amounts per delivery month, with the month-over-month change."""
    monthly = aggregate(lines, [BY_MONTH], *TOTALS)
    return month_over_month(monthly, ["loads", "final_total"]).selectExpr(
        *monthly.columns,
        "loads - previous_loads AS loads_change",
        "CAST(final_total - previous_final_total AS decimal(28,2)) AS final_total_change",
    )


def _company_revenue(lines: DataFrame, period: str) -> DataFrame:
    return aggregate(
        lines,
        ["company_name", period],
        "count(*) AS loads",
        "coalesce(sum(subtotal), 0) AS subtotal",
    )


def company_month_over_month(lines: DataFrame) -> DataFrame:
    """Return each company's monthly revenue, month-over-month growth and revenue rank within the month."""
    monthly = _company_revenue(lines, BY_MONTH)
    with_growth = month_over_month(
        monthly, ["loads", "subtotal"], per=["company_name"]
    ).selectExpr(
        *monthly.columns,
        "loads - previous_loads AS loads_change",
        "try_divide(double(subtotal - previous_subtotal), double(abs(previous_subtotal))) AS subtotal_growth",
    )
    return rank_rows(
        with_growth,
        ["delivery_month"],
        "subtotal",
        tie_break="company_name",
        name="revenue_rank",
    )


def rolling_company_revenue(lines: DataFrame, days: int = 28) -> DataFrame:
    """Return each company's daily loads and revenue, with rolling totals over the trailing `days` calendar days."""
    window_spec = (
        f"(PARTITION BY company_name ORDER BY delivery_date RANGE {days - 1} PRECEDING)"
    )
    return _company_revenue(lines, "delivery_date").selectExpr(
        "*",
        f"sum(loads) OVER {window_spec} AS loads_{days}d",
        f"CAST(sum(subtotal) OVER {window_spec} AS decimal(28,2)) AS subtotal_{days}d",
    )


def route_performance(lines: DataFrame) -> DataFrame:
    """Return load and company counts, tonnage, amounts and revenue per ton for each lane."""
    return aggregate(
        lines,
        BY_LANE,
        "count(*) AS loads",
        "count(DISTINCT company_name) AS companies",
        TONS_SUM,
        *AMOUNT_SUMS,
        "try_divide(double(sum(subtotal)), double(sum(if(subtotal IS NULL, NULL, tons)))) AS subtotal_per_ton",
    )


def top_routes(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top lanes by tonnage, overall and per company.

    Spark keeps only each task's `top_n` lanes per company before the window shuffle.
    """
    by_company = aggregate(
        lines, ["company_name", *BY_LANE], TONS_SUM, "count(*) AS loads"
    )
    keys = "all_companies", "company_name"
    lanes = aggregate(
        _add_all_companies_rows(by_company),
        [*keys, "pick_up", "drop_off"],
        TONS_SUM,
        "sum(loads) AS loads",
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY tons DESC, pick_up, drop_off)"
    ranked = lanes.selectExpr(
        *keys, f"{rank_expr} AS lane_rank", "pick_up", "drop_off", "tons", "loads"
    )
    return ranked.where(f"lane_rank <= {top_n}")


def revenue_pools(lines: DataFrame) -> DataFrame:
    """Return load counts and amounts per company and recipient, with company subtotals and a grand total."""
    group_keys = ["company_name", "statement_recipient"]
    level_expr = "CASE grouping_id() WHEN 0 THEN 'recipient' WHEN 1 THEN 'company' ELSE 'total' END AS pool_level"
    return (
        aggregate(lines, group_keys, "count(*) AS loads", *AMOUNT_SUMS)
        .rollup(*group_keys)
        .agg(*map(expr, (level_expr, "sum(loads) AS loads", *AMOUNT_SUMS)))
        .where("loads > 0")
        .selectExpr("pool_level", *group_keys, "loads", *AMOUNT_COLUMNS)
    )


def profit_margin(lines: DataFrame) -> DataFrame:
    """Compute the dispatch fee as a share of subtotal plus surcharge, by company, material and month."""
    dimensions_expr = stack_expr(
        ["dimension", "dimension_value"],
        "'company', company_name",
        "'material', lower(material)",
        "'month', date_format(delivery_date, 'yyyy-MM')",
    )
    lines_with_fee = lines.where("dispatch_fee_total IS NOT NULL").selectExpr(
        "*", dimensions_expr
    )
    return aggregate(
        lines_with_fee,
        ["dimension", "dimension_value"],
        "count(*) AS loads",
        "sum(dispatch_fee_total) AS fee",
        "CAST(sum(subtotal + fsc_amount) AS decimal(28,2)) AS gross",
    ).selectExpr("*", "try_divide(double(fee), double(gross)) AS margin")


def load_frequency(loads: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return each registered driver's load frequency, peak daily load count and longest idle gap."""
    previous_date = (
        "lag(delivery_date) OVER (PARTITION BY driver_name ORDER BY delivery_date)"
    )
    daily_counts = aggregate(
        loads, ["driver_name", "delivery_date"], "count(*) AS loads"
    )
    activity = aggregate(
        daily_counts.selectExpr(
            "*", f"datediff(delivery_date, {previous_date}) - 1 AS idle_days"
        ),
        ["driver_name"],
        "sum(loads) AS loads",
        "count(*) AS active_days",
        "max(loads) AS most_in_a_day",
        "min(delivery_date) AS first_delivery",
        "max(delivery_date) AS last_delivery",
        "max(idle_days) AS longest_idle_days",
    )
    return (
        drivers.join(activity, "driver_name", "left")
        .selectExpr("driver_id", "driver_name", "company_name", *activity.columns[1:])
        .fillna(0, ["loads", "active_days", "most_in_a_day"])
    )


def ticket_lateness(loads: DataFrame) -> DataFrame:
    """Summarize each company's delivery-to-entry delay in days and count loads entered after their statement date."""
    delay_counts = aggregate(
        loads.withColumn("entered_on", utc_date("created_at")),
        ["company_name", "datediff(entered_on, delivery_date) AS delay"],
        "count(*) AS tickets",
        "count_if(entered_on > statement_date) AS missed",
    )
    return aggregate(
        add_cumulative_counts(delay_counts, ["company_name"], "delay", "tickets"),
        ["company_name"],
        "sum(tickets) AS loads",
        "max(counted) AS timed_loads",
        "sum(if(delay = 0, tickets, 0)) AS same_day",
        "sum(if(delay > 7, tickets, 0)) AS over_a_week",
        "sum(missed) AS missed_statement",
        lower_quantile("delay", 50).alias("median_delay"),
        lower_quantile("delay", 90).alias("p90_delay"),
    )
