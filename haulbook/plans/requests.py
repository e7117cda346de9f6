"""Process statement requests from the dashboard and audit issued statements for staleness and coverage.

A high-volume recipient has both many requests and many lines, so the two are never joined directly.
Requests are joined to one summary row per recipient and statement date instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from haulbook.functions.aggregates import aggregate, exact_sum, stack_expr
from haulbook.functions.dates import period_label
from haulbook.functions.parsing import parse_iso_date
from haulbook.operators.joins import lookup
from haulbook.operators.numbering import running_totals
from haulbook.operators.sizing import materialize_if_large
from haulbook.plans.statements import (
    LINE_COLUMNS,
    TRUCK_PREFIX,
    UNNAMED_RECIPIENT,
    statement_lines,
)
from haulbook.sources.scratch import materialize

WINDOW_KEYS = ("recipient", "first_day", "last_day")
DAY_KEYS = ("recipient", "statement_date")
_IN_WINDOW = "first_day IS NULL OR statement_date BETWEEN first_day AND last_day"


def check_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's `recipient` and date range, flagging invalid dates with `bad_dates`.

    If either bound is missing, the request is unbounded: `first_day` and `last_day` are null and all lines match.
    """
    flagged = requests.selectExpr(
        "*", "(start_date != '' AND end_date != '') IS TRUE AS windowed"
    )
    bounds = {
        "first_day": parse_iso_date("if(windowed, start_date, NULL)"),
        "last_day": parse_iso_date("if(windowed, end_date, NULL)"),
    }
    return flagged.withColumns(bounds).selectExpr(
        "request_id",
        "requested_at",
        f"coalesce(nullif(statement_recipient, ''), '{UNNAMED_RECIPIENT}') AS recipient",
        "first_day",
        "last_day",
        "windowed AND (first_day IS NULL OR last_day IS NULL) AS bad_dates",
    )


@dataclass(frozen=True)
class RequestResults:
    """One status row per request, and the lines for each `statement_id` those rows reference."""

    statuses: DataFrame
    lines: DataFrame

    def lines_by_request(self) -> DataFrame:
        """Return the numbered lines for every request with a non-empty statement."""
        ok_requests = self.statuses.where("status = 'ok'").select(
            "statement_id", "request_id"
        )
        joined = lookup(
            self.lines, ok_requests, ["statement_id"], "inner", spread_by="line_no"
        )
        return joined.selectExpr("request_id", *LINE_COLUMNS)


def process_requests(
    requests: DataFrame, lines: DataFrame, truck_prefix: str = TRUCK_PREFIX
) -> RequestResults:
    """Build the statement for each request.

    Requests with the same recipient and date range share one statement, whose id is the lowest request id.
    """
    parsed = check_requests(requests)
    statements = aggregate(
        parsed.where("NOT bad_dates"), WINDOW_KEYS, "min(request_id) AS statement_id"
    )
    lines = materialize_if_large(
        lines.withColumnRenamed("statement_recipient", "recipient")
    )

    sum_exprs = exact_sum("subtotal"), exact_sum("fsc_amount")
    daily = aggregate(lines, DAY_KEYS, "count(*) AS line_count", *sum_exprs)
    covered = materialize(
        lookup(
            statements,
            daily,
            ["recipient"],
            "inner",
            spread_by="statement_id",
            where=_IN_WINDOW,
        )
    )

    totals = aggregate(
        covered,
        [*WINDOW_KEYS, "statement_id"],
        period_label("min(statement_date)", "max(statement_date)").alias("period"),
        "sum(line_count) AS line_count",
        *sum_exprs,
    )
    with_totals = lookup(
        parsed,
        totals,
        WINDOW_KEYS,
        spread_by="request_id",
        where="NOT bad_dates",
        null_safe=True,
    )
    statuses = with_totals.selectExpr(
        "request_id",
        "recipient",
        "CASE WHEN bad_dates THEN 'bad_dates' WHEN line_count > 0 THEN 'ok' ELSE 'empty' END AS status",
        "upper(recipient) AS title",
        "period",
        "coalesce(line_count, 0) AS line_count",
        "subtotal",
        "fsc_amount",
        "statement_id",
    )
    matched = lookup(
        lines,
        covered.select(*DAY_KEYS, "statement_id"),
        DAY_KEYS,
        "inner",
        spread_by="load_id",
        null_safe=True,
    )
    numbered_lines = statement_lines(matched, truck_prefix, by=["statement_id"])
    return RequestResults(
        statuses, numbered_lines.selectExpr("statement_id", *LINE_COLUMNS)
    )


def stale_statements(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the date-bounded requests whose statements have late-arriving lines. `lines` must have `created_at`.

    Each day's late lines and the requests covering that day are unioned into one timeline, sorted latest
    first. A running total then gives each request the count and payout of the lines created after it.
    """
    line_events = materialize(
        lines.dropna(subset=["statement_recipient", "statement_date"]).selectExpr(
            "statement_recipient AS recipient",
            "statement_date",
            "created_at AS moment",
            "load_id",
            "final_total",
        )
    )
    daily = aggregate(
        line_events, DAY_KEYS, "count(*) AS day_lines", "max(moment) AS last_entry"
    )
    ranges = check_requests(requests).where("NOT bad_dates AND first_day IS NOT NULL")
    request_events = lookup(
        ranges, daily, ["recipient"], "inner", spread_by="request_id", where=_IN_WINDOW
    ).selectExpr(
        *DAY_KEYS, "requested_at AS moment", "request_id", "day_lines", "last_entry"
    )
    cutoffs = aggregate(request_events, DAY_KEYS, "min(moment) AS _first_asked")
    late_lines = lookup(
        line_events,
        cutoffs,
        DAY_KEYS,
        "left_semi",
        spread_by="load_id",
        where="moment > _first_asked",
    )
    timeline = running_totals(
        late_lines.selectExpr("*", "1 AS entry").unionByName(
            request_events, allowMissingColumns=True
        ),
        DAY_KEYS,
        [desc("moment"), desc_nulls_last("request_id"), "load_id"],
        {"late_lines": "entry", "late_payout": "final_total"},
    )
    return aggregate(
        timeline.where("request_id IS NOT NULL"),
        ["request_id", "recipient"],
        "sum(day_lines) AS line_count",
        "sum(late_lines) AS late_lines",
        "CAST(sum(late_payout) AS decimal(28,2)) AS late_payout",
        "max(last_entry) AS last_entry",
    ).where("late_lines > 0")


def statement_coverage(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each recipient's lines covered by zero, one or multiple distinct requested date ranges.

    Uses a sweep line: each range adds 1 on its first day and subtracts 1 the day after its last. An unbounded
    range adds 1 on the null date, which sorts first, so it also covers lines without a statement date.
    """
    ranges = check_requests(requests).where(
        "NOT bad_dates AND (first_day > last_day) IS NOT TRUE"
    )
    boundaries_expr = stack_expr(
        ["statement_date", "step"], "first_day, 1", "last_day + 1, -1"
    )
    coverage_deltas = (
        ranges.select(*WINDOW_KEYS)
        .distinct()
        .selectExpr("recipient AS statement_recipient", boundaries_expr)
        .where("step = 1 OR statement_date IS NOT NULL")
    )
    payouts = lines.where("statement_recipient IS NOT NULL").select(
        "statement_recipient", "statement_date", "final_total"
    )
    daily_coverage = aggregate(
        payouts.unionByName(coverage_deltas, allowMissingColumns=True),
        ["statement_recipient", "statement_date"],
        "count_if(step IS NULL) AS day_lines",
        "sum(final_total) AS payout",
        "coalesce(sum(step), 0) AS step",
    ).selectExpr(
        "*",
        "sum(step) OVER (PARTITION BY statement_recipient ORDER BY statement_date) AS covers",
    )
    return aggregate(
        daily_coverage.where("day_lines > 0"),
        ["statement_recipient"],
        "sum(if(covers = 0, day_lines, 0)) AS uncovered_lines",
        "sum(if(covers = 1, day_lines, 0)) AS once_lines",
        "sum(if(covers > 1, day_lines, 0)) AS multiple_lines",
        "CAST(sum(payout) FILTER (WHERE covers = 0) AS decimal(28,2)) AS uncovered_payout",
        "CAST(sum(payout) FILTER (WHERE covers > 1) AS decimal(28,2)) AS multiple_payout",
    )
