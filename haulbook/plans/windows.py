"""Dashboard panels for many accounting windows at once. Lines are pre-aggregated by day, never joined to windows."""

from pyspark.sql import DataFrame

from haulbook.functions.aggregates import AMOUNT_COLUMNS, aggregate, stack_expr
from haulbook.operators.range_sums import RANGE, range_sums
from haulbook.plans.reports import PANEL_KEYS
from haulbook.plans.requests import check_requests
from haulbook.plans.statements import filter_by_date_range
from haulbook.sources.scratch import materialize

_SUM_COLUMN_TYPES = {"tons": "decimal(20,2)"} | dict.fromkeys(
    AMOUNT_COLUMNS, "decimal(28,2)"
)


def get_distinct_windows(requests: DataFrame) -> DataFrame:
    """Return the distinct windows of requests with valid dates. Requests missing a bound share one unbounded window."""
    return check_requests(requests).where("NOT bad_dates").select(*RANGE).distinct()


def filter_to_window_bounds(loads: DataFrame, windows: DataFrame) -> DataFrame:
    """Filter loads to the windows' overall date range, so that loads outside it are not read or priced."""
    bounds = windows.selectExpr(
        "min(first_day)", "max(last_day)", "count_if(first_day IS NULL) AS unbounded"
    ).first()
    return (
        loads if bounds.unbounded else filter_by_date_range(loads, bounds[0], bounds[1])
    )


def aggregate_window_panels(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate the scorecard, month and route panels over the lines whose statement date falls in each window.

    Subtracting prefix sums cannot distinguish null from zero, so each sum is paired with a count of non-null values.
    """
    measures = [
        "loads",
        *_SUM_COLUMN_TYPES,
        *(f"{name}_values" for name in _SUM_COLUMN_TYPES),
    ]
    totals = range_sums(
        materialize(_aggregate_daily_panels(lines)),
        windows,
        PANEL_KEYS,
        "statement_date",
        measures,
    )
    sums = (
        f"CAST(if({name}_values > 0, {name}, NULL) AS {dtype}) AS {name}"
        for name, dtype in _SUM_COLUMN_TYPES.items()
    )
    return totals.selectExpr(
        "first_day AS window_start",
        "last_day AS window_end",
        *PANEL_KEYS,
        "loads",
        *sums,
    )


def _aggregate_daily_panels(lines: DataFrame) -> DataFrame:
    panels = stack_expr(
        PANEL_KEYS,
        "'scorecard', date(NULL), string(NULL), string(NULL)",
        "'month', trunc(delivery_date, 'month'), NULL, NULL",
        "'route', NULL, lower(pick_up), lower(drop_off)",
    )
    return aggregate(
        lines.selectExpr("statement_date", *_SUM_COLUMN_TYPES, panels),
        [*PANEL_KEYS, "statement_date"],
        "count(*) AS loads",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _SUM_COLUMN_TYPES),
        *(f"count({name}) AS {name}_values" for name in _SUM_COLUMN_TYPES),
    )
