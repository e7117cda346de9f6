"""Price analysis: statement line lineage, rate usage and the impact of price changes."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from haulbook.functions.aggregates import aggregate
from haulbook.operators.intervals import date_bucket, merge_intervals
from haulbook.operators.joins import lookup, lookup_all
from haulbook.operators.sizing import repartition_if_needed
from haulbook.plans.pricing import (
    IS_EFFECTIVE,
    LANE,
    LANE_KEYS,
    PRICING_INPUT_COLUMNS,
    VALID_DATES,
    PriceBook,
    attach_rate,
    lane_rates,
    priced_lines,
    subtotal_for_terms,
    surcharge_lookup,
    effective_rates,
    with_price_keys,
)
from haulbook.sources.scratch import materialize

RATE_GROUP = (*LANE, "company_name")
# A load can match its own company's rates as well as generic rates, which have a null company.
_CANDIDATE_COMPANIES = (
    "explode(array_distinct(array(company_name, NULL))) AS company_name"
)


def rate_candidates(loads: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each `load_id` with the `terms` of every applicable rate."""
    load_keys = repartition_if_needed(loads, "load_id").selectExpr(
        "load_id", "delivery_date", *LANE_KEYS, _CANDIDATE_COMPANIES
    )
    rate_periods = lane_rates(rates).selectExpr(*RATE_GROUP, *VALID_DATES, "terms")
    pairs = lookup(
        load_keys,
        rate_periods,
        RATE_GROUP,
        "inner",
        spread_by="load_id",
        where=IS_EFFECTIVE,
        null_safe=True,
    )
    return pairs.selectExpr(
        "load_id", "company_name IS NOT NULL AS is_contract", "terms"
    )


def rank_rates(loads: DataFrame, rates: DataFrame) -> DataFrame:
    """Rank each load's candidate rates: contracts first, then the latest start date, then the highest id."""
    return rate_candidates(loads, rates).selectExpr(
        "load_id",
        "terms.rate_id",
        "row_number() OVER (PARTITION BY load_id ORDER BY is_contract DESC, terms DESC) AS priority_rank",
        "is_contract",
        "terms.rate_per_ton",
        "terms.rate_type",
    )


def price_lineage(loads: DataFrame, price_book: PriceBook) -> DataFrame:
    """Return the source registry and price row ids for each statement line, with its load's line count."""
    source_columns = (
        "load_id",
        "driver_id",
        "fsc_id",
        "driver_fee_id",
        "company_fee_id",
        "rate_id",
    )
    lines = priced_lines(loads, price_book).selectExpr("*", "terms.rate_id")
    return lines.selectExpr(
        *source_columns, "count(*) OVER (PARTITION BY load_id) AS line_count"
    )


def effective_rate_timeline(rates: DataFrame) -> DataFrame:
    """Return the price history per lane and company, merging adjacent intervals with the same effective rate."""
    return merge_intervals(effective_rates(rates), [*RATE_GROUP, "terms"]).selectExpr(
        "terms.rate_id",
        "start_date AS valid_from",
        "end_date AS valid_to",
        "lane_from AS pick_up",
        "lane_to AS drop_off",
        "company_name",
        "terms.rate_per_ton",
        "terms.rate_type",
    )


def contract_rate_premium(loads: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each company's contract premium over the generic rates that would otherwise apply."""
    contract_loads = (
        attach_rate(loads, rates)
        .where("contract IS NOT NULL")
        .withColumns(
            {
                "agreed": subtotal_for_terms("contract"),
                "listed": subtotal_for_terms("generic"),
            }
        )
    )
    comparable_filter = "FILTER (WHERE agreed IS NOT NULL AND listed IS NOT NULL)"
    return aggregate(
        contract_loads,
        ["company_name"],
        "count(*) AS contract_loads",
        f"count(*) {comparable_filter} AS compared_loads",
        f"sum(agreed) {comparable_filter} AS contract_subtotal",
        f"sum(listed) {comparable_filter} AS generic_subtotal",
        "CAST(sum(agreed - listed) AS decimal(28,2)) AS premium",
    )


def rate_usage(loads: DataFrame, rates: DataFrame) -> DataFrame:
    """For each rate, count the eligible loads and the loads it actually prices.

    Eligible loads are counted by joining rates to daily counts rather than to individual loads.
    """
    load_keys = loads.selectExpr("delivery_date", *LANE_KEYS, _CANDIDATE_COMPANIES)
    rate_periods = lane_rates(rates).selectExpr(
        *RATE_GROUP, "start_date", "end_date", "terms.rate_id"
    )
    daily_counts = aggregate(
        load_keys, [*RATE_GROUP, "delivery_date"], "count(*) AS loads"
    )
    daily_counts = lookup(
        daily_counts,
        rate_periods.select(*RATE_GROUP).distinct(),
        RATE_GROUP,
        "left_semi",
        null_safe=True,
    )
    in_date_range = "delivery_date BETWEEN start_date AND end_date"
    joined = lookup(
        rate_periods,
        daily_counts,
        RATE_GROUP,
        spread_by="rate_id",
        where=in_date_range,
        null_safe=True,
        growth=2,
    )
    candidate_counts = aggregate(
        joined, ["rate_id"], "coalesce(sum(loads), 0) AS candidate_loads"
    )

    actual_usage = aggregate(
        attach_rate(loads, rates).where("terms IS NOT NULL"),
        ["terms.rate_id AS rate_id"],
        "count(*) AS won_loads",
        "sum(tons) AS tons",
        "min(delivery_date) AS first_delivery",
        "max(delivery_date) AS last_delivery",
    )
    return candidate_counts.join(actual_usage, "rate_id", "left").selectExpr(
        "rate_id",
        "CASE WHEN won_loads > 0 THEN 'used' WHEN candidate_loads > 0 THEN 'outranked' ELSE 'unused' END AS status",
        "candidate_loads",
        "coalesce(won_loads, 0) AS won_loads",
        "tons",
        "first_delivery",
        "last_delivery",
    )


def fuel_surcharge_by_period(
    loads: DataFrame, fsc_rates: DataFrame, price_book: PriceBook
) -> DataFrame:
    """Summarize the loads delivered and the surcharge paid on statement lines per fuel index period."""
    daily_counts = aggregate(loads, ["delivery_date"], "count(*) AS loads")
    daily_counts = daily_counts.withColumn(
        "calendar_slot", date_bucket("delivery_date")
    )
    period_counts = aggregate(
        lookup_all(daily_counts, [surcharge_lookup(fsc_rates)]),
        ["fsc_id"],
        "sum(loads) AS loads",
    )
    surcharge_totals = aggregate(
        priced_lines(loads, price_book),
        ["fsc_id"],
        "count(*) AS line_count",
        "count_if(fsc_amount != 0) AS charged_lines",
        "sum(subtotal) AS subtotal",
        "sum(fsc_amount) AS fsc_amount",
    )
    return (
        fsc_rates.withColumnRenamed("id", "fsc_id")
        .join(period_counts, "fsc_id", "left")
        .join(surcharge_totals, "fsc_id", "left")
        .fillna(0, ["loads", "line_count", "charged_lines"])
    )


def find_affected_loads(
    loads: DataFrame, before: PriceBook, after: PriceBook
) -> DataFrame:
    """Find loads in the keys and date ranges that differ between two price books. Only these can change price."""
    changes = []
    for i, (old, new) in enumerate(zip(before.lookups, after.lookups, strict=True)):
        signed_rows = old.table.selectExpr("*", "-1 AS side").union(
            new.table.selectExpr("*", "1")
        )
        changed_rows = aggregate(
            signed_rows, old.table.columns, "sum(side) AS net"
        ).where("net != 0")
        date_bounds = ("min(_from) AS _from", "max(_to) AS _to") if old.where else ()
        changes.append(
            replace(
                old,
                table=aggregate(
                    changed_rows, old.on, f"count(*) AS changes_{i}", *date_bounds
                ),
            )
        )
    is_affected = " OR ".join(f"changes_{i} > 0" for i in range(len(changes)))
    return (
        lookup_all(with_price_keys(loads), changes, "load_id")
        .where(is_affected)
        .select(*loads.columns)
    )


def repricing_adjustments(
    loads: DataFrame, before: PriceBook, after: PriceBook
) -> DataFrame:
    """Return loads whose line count or payout differs between two price books, with the back pay or clawback."""
    affected_loads = materialize(
        find_affected_loads(
            loads.select(*PRICING_INPUT_COLUMNS, "statement_date"), before, after
        )
    )
    group_columns = ["load_id", "company_name", "driver_name", "statement_date"]
    return _compare_totals(
        group_columns,
        (priced_lines(affected_loads, before), 1, 0),
        (priced_lines(affected_loads, after), 0, 1),
    )


def recipient_changes(
    loads: DataFrame, before: PriceBook, after: PriceBook
) -> DataFrame:
    """Return recipients whose line count or payout differs between two price books, with the net adjustment.

    The full ledger is priced once for the baseline totals. Lines of affected loads are then replaced by repriced ones.
    """
    affected_loads = materialize(
        find_affected_loads(loads.select(*PRICING_INPUT_COLUMNS), before, after)
    )
    deltas = (priced_lines(affected_loads, before), 0, -1), (
        priced_lines(affected_loads, after),
        0,
        1,
    )
    return _compare_totals(
        ["statement_recipient"], (priced_lines(loads, before), 1, 1), *deltas
    )


def _compare_totals(
    group_columns: list[str], *inputs: tuple[DataFrame, int, int]
) -> DataFrame:
    """Return groups whose weighted totals differ. Each input is `(lines, weight_before, weight_after)`."""
    weighted = (
        lines.selectExpr(
            *group_columns,
            "final_total",
            f"{weight_before} AS before",
            f"{weight_after} AS after",
        )
        for lines, weight_before, weight_after in inputs
    )
    sides = "before", "after"
    payouts = (
        f"if(sum({side}) FILTER (WHERE final_total IS NOT NULL) > 0, "
        f"CAST(sum({side} * final_total) AS decimal(28,2)), NULL) AS payout_{side}"
        for side in sides
    )
    line_counts = (f"sum({side}) AS lines_{side}" for side in sides)
    totals = aggregate(
        reduce(DataFrame.union, weighted), group_columns, *line_counts, *payouts
    )
    return totals.where(
        "lines_before != lines_after OR payout_before IS DISTINCT FROM payout_after"
    ).selectExpr(
        "*",
        "CAST(coalesce(payout_after, 0) - coalesce(payout_before, 0) AS decimal(28,2)) AS adjustment",
    )
