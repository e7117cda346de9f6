"""Audits that detect silently dropped or duplicated billing amounts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lower

from haulbook.functions.aggregates import TONS_SUM, aggregate, stack_expr
from haulbook.functions.labels import all_matching_labels, first_matching_label
from haulbook.functions.text import name_key
from haulbook.operators.components import connected_components
from haulbook.operators.intervals import find_gaps, find_overlaps
from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.operators.quantiles import add_cumulative_counts, lower_quantile
from haulbook.plans.edits import stack_price_tables
from haulbook.plans.pricing import (
    LANE,
    LANE_KEYS,
    PriceBook,
    lane_rates,
    price_all_loads,
    rate_lookups,
)
from haulbook.sources.schemas import UNKNOWN, TableSpec
from haulbook.sources.scratch import materialize

PRICE_GROUP = ("price_table", "pick_up", "drop_off", "company_name", "driver_name")
"""Price rows that match on these columns compete for the same loads."""

FAN_OUT_ID_COLUMNS = {
    "driver_twins": "driver_id",
    "surcharge_overlap": "fsc_id",
    "driver_fee_overlap": "driver_fee_id",
    "company_fee_overlap": "company_fee_id",
}
"""Maps each cause of a load fanning out into multiple lines to the id column that differs between those lines."""

OVERWEIGHT_FACTOR = 3


def unpriced_loads(loads: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the loads that have no applicable rate, with the `reason`."""
    rates_by_lane = lane_rates(rates)
    lanes = aggregate(
        rates_by_lane, LANE, "bool_or(company_name IS NULL) AS open_to_all"
    )
    contracts = rates_by_lane.selectExpr(
        *LANE, "company_name", "true AS has_contract"
    ).distinct()
    reasons = {
        "unknown_lane": "open_to_all IS NULL",
        "out_of_range": "open_to_all OR has_contract",
        "other_company": "true",
    }
    lookups = [
        *rate_lookups(rates),
        Lookup(lanes, LANE),
        Lookup(contracts, [*LANE, "company_name"]),
    ]
    joined = lookup_all(loads.selectExpr("*", *LANE_KEYS), lookups, "load_id")
    unpriced = joined.where("contract IS NULL AND generic IS NULL")
    return unpriced.withColumn("reason", first_matching_label(reasons)).selectExpr(
        *loads.columns, "reason"
    )


def _price_groups(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    return stack_price_tables(tables).withColumns(
        {site: lower(site) for site in ("pick_up", "drop_off")}
    )


def interval_overlaps(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Find pairs of rows in the same price group whose date ranges overlap.

    Overlapping rates cause ties; overlaps in the other price tables duplicate loads.
    """
    prices = _price_groups(tables).selectExpr("*", "struct(row_id, amount) AS price")
    return find_overlaps(prices, PRICE_GROUP, "price").selectExpr(
        "price_table",
        "first.row_id AS first_id",
        "second.row_id AS second_id",
        "overlap_start",
        "overlap_end",
        "first.amount <=> second.amount AS same_amount",
    )


def interval_gaps(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Find the uncovered date ranges between rows of the same price group."""
    return find_gaps(_price_groups(tables), PRICE_GROUP)


def reconcile_payouts(lines: DataFrame) -> DataFrame:
    """Find loads with a null payout, multiple lines, or a payout that differs from its itemized amounts."""
    loads = aggregate(
        lines.selectExpr(
            "*",
            "nullif(final_total - (subtotal + fsc_amount - dispatch_fee_total), 0) AS off_by",
        ),
        ["load_id", "ticket_number"],
        "count(*) AS all_lines",
        "count_if(final_total IS NULL) AS unpaid_lines",
        "count(off_by) AS off_lines",
        "CAST(sum(final_total) - max(final_total) AS decimal(28,2)) AS paid_again",
        "CAST(sum(off_by) AS decimal(28,2)) AS off_by",
    )
    issues = stack_expr(
        ["issue", "line_count", "amount"],
        "'null_payout', unpaid_lines, NULL",
        "'repeated', if(all_lines > 1, all_lines, 0), paid_again",
        "'rounding', off_lines, off_by",
    )
    return (
        loads.selectExpr("load_id", "ticket_number", issues)
        .where("line_count > 0")
        .selectExpr("load_id", "issue", "ticket_number", "line_count", "amount")
    )


def held_payouts(lines: DataFrame, dispatch_rates: DataFrame) -> DataFrame:
    """Summarize each company's unpayable `priced_lines`, grouped by the single price row that would release them.

    `no_price` rows identify the `rate_id` that lacks a price; their amount is unknown. A `no_fee` row represents one
    gap between the company's agreements, so a fee from its first through its last delivery overlaps none of them.
    """
    keys = ["company_name", "cause", "rate_id"]
    sum_exprs = TONS_SUM, "CAST(sum(gross_held) AS decimal(28,2)) AS gross_held"
    held_lines = lines.where("final_total IS NULL").selectExpr(
        "company_name",
        "if(subtotal IS NULL, 'no_price', 'no_fee') AS cause",
        "if(subtotal IS NULL, terms.rate_id, NULL) AS rate_id",
        "delivery_date AS day",
        "tons",
        "subtotal + fsc_amount AS gross_held",
    )
    daily = aggregate(held_lines, [*keys, "day"], "count(*) AS line_count", *sum_exprs)
    agreements = dispatch_rates.where("driver_name IS NULL AND start_date <= end_date")
    start_dates = agreements.selectExpr("company_name", "start_date AS day").distinct()
    gap_expr = "if(cause = 'no_fee', count_if(cause IS NULL) OVER (PARTITION BY company_name ORDER BY day), 0) AS gap"
    with_gap_ids = (
        daily.unionByName(start_dates, allowMissingColumns=True)
        .selectExpr("*", gap_expr)
        .where("cause IS NOT NULL")
    )
    date_exprs = "min(day) AS first_delivery", "max(day) AS last_delivery"
    return aggregate(
        with_gap_ids,
        [*keys, "gap"],
        "sum(line_count) AS line_count",
        *sum_exprs,
        *date_exprs,
    ).drop("gap")


def double_billing_causes(lines: DataFrame) -> DataFrame:
    """Summarize duplicated loads in `priced_lines`, grouped by all their conflicting registry, surcharge and fee rows.

    Each cause in `FAN_OUT_ID_COLUMNS` becomes a column that lists the conflicting ids, or is null. A load is counted
    in only one row, so `paid_again` sums to the repeated payouts reported by `reconcile_payouts`.
    """
    conflict_exprs = (
        f"if(min({id_col}) < max({id_col}), array_join(sort_array(collect_set({id_col})), ','), NULL) AS {cause}"
        for cause, id_col in FAN_OUT_ID_COLUMNS.items()
    )
    excess_exprs = (
        "count(*) - 1 AS extra_lines",
        "sum(final_total) - max(final_total) AS paid_again",
    )
    return aggregate(
        aggregate(lines, ["load_id"], *excess_exprs, *conflict_exprs).where(
            "extra_lines > 0"
        ),
        list(FAN_OUT_ID_COLUMNS),
        "count(*) AS loads",
        "sum(extra_lines) AS extra_lines",
        "CAST(sum(paid_again) AS decimal(28,2)) AS paid_again",
    )


def ledger_control_totals(loads: DataFrame, price_book: PriceBook) -> DataFrame:
    """Compute ledger totals per delivery month, split into loads dropped by pricing, held unpaid, and payable."""
    per_load = aggregate(
        price_all_loads(loads, price_book),
        ["load_id", "trunc(delivery_date, 'month') AS delivery_month", "tons"],
        "count_if(is_priced) AS line_count",
        "bool_or(is_priced AND final_total IS NOT NULL) AS payable",
    )
    return aggregate(
        per_load,
        ["delivery_month"],
        "count(*) AS ledger_loads",
        "count_if(line_count = 0) AS dropped_loads",
        "count_if(line_count > 0 AND NOT payable) AS held_loads",
        "count_if(payable) AS payable_loads",
        "sum(greatest(line_count - 1, 0)) AS extra_lines",
        "sum(tons) AS ledger_tons",
        "sum(if(line_count = 0, tons, 0.00)) AS dropped_tons",
        "CAST(sum(tons * line_count) AS decimal(20,2)) AS statement_tons",
    )


def registry_mismatches(loads: DataFrame, drivers: DataFrame) -> DataFrame:
    """Summarize, per driver, loads whose company or truck differs from the registry, or whose driver is inactive."""
    date_exprs = (
        "min(first_delivery) AS first_delivery",
        "max(last_delivery) AS last_delivery",
    )
    known_driver_loads = loads.where(f"driver_name != '{UNKNOWN}'").selectExpr(
        "*", "delivery_date AS first_delivery", "delivery_date AS last_delivery"
    )
    bookings = aggregate(
        known_driver_loads,
        ["driver_name", "company_name", "truck_number"],
        "count(*) AS loads",
        TONS_SUM,
        *date_exprs,
    )
    registry = drivers.selectExpr(
        "driver_name",
        "driver_id",
        "company_name AS own_company",
        "truck_number AS own_truck",
        "is_active",
    )
    issues = {
        "company": "company_name IS DISTINCT FROM own_company",
        "truck": "truck_number != own_truck",
        "inactive": "NOT is_active",
    }
    joined = lookup(
        bookings,
        registry,
        ["driver_name"],
        "inner",
        spread_by="company_name, truck_number",
    )
    flagged = joined.withColumn("issue", explode(all_matching_labels(issues)))
    return aggregate(
        flagged,
        ["driver_id", "issue", "driver_name"],
        "sum(loads) AS loads",
        TONS_SUM,
        *date_exprs,
    )


def median_tons_by_driver(loads: DataFrame) -> DataFrame:
    """Return the lower median of each driver's positive load weights as `usual_tons`."""
    histogram = aggregate(
        loads.where("tons > 0"), ["driver_name", "tons"], "count(*) AS loads"
    )
    cumulative = add_cumulative_counts(histogram, ["driver_name"], "tons", "loads")
    return aggregate(
        cumulative, ["driver_name"], lower_quantile("tons", 50).alias("usual_tons")
    )


def tonnage_outliers(loads: DataFrame) -> DataFrame:
    """Find loads whose weight is not positive or exceeds `OVERWEIGHT_FACTOR` times their driver's median."""
    reasons = {
        "not_positive": "tons <= 0",
        "too_heavy": f"tons > {OVERWEIGHT_FACTOR} * usual_tons",
    }
    load_weights = loads.select("load_id", "ticket_number", "driver_name", "tons")
    with_median = lookup(
        load_weights, median_tons_by_driver(loads), ["driver_name"], spread_by="load_id"
    )
    return with_median.withColumn("reason", first_matching_label(reasons)).where(
        "reason IS NOT NULL"
    )


def duplicate_load_groups(loads: DataFrame) -> DataFrame:
    """Find connected components of loads that share a normalized ticket number or a ticket image.

    Loads that share a match key are each linked to the one with the lowest id, rather than pairwise.
    """
    match_keys = (
        loads.withColumn("ticket_key", lower(name_key("ticket_number")))
        .selectExpr(
            "load_id",
            "posexplode(array(ticket_key, ticket_image_url)) AS (kind, trait)",
        )
        .where("trait != ''")
    )
    duplicate_keys = aggregate(
        match_keys, ["kind", "trait"], "min(load_id) AS first_id", "count(*) AS loads"
    ).where("loads > 1")
    edges = lookup(
        match_keys,
        duplicate_keys,
        ["kind", "trait"],
        "inner",
        spread_by="load_id",
        growth=2,
    )
    components = connected_components(edges.select("load_id", "first_id")).toDF(
        "load_id", "component"
    )

    members = materialize(
        lookup(
            loads.select("load_id", "ticket_number", "tons"),
            components,
            ["load_id"],
            "inner",
        )
    )
    group_stats = aggregate(
        members,
        ["component"],
        "min(load_id) AS group_id",
        "count(*) AS group_size",
        "CAST(sum(tons) - min_by(tons, load_id) AS decimal(20,2)) AS extra_tons",
    )
    joined = lookup(members, group_stats, ["component"], "inner", spread_by="load_id")
    return joined.selectExpr(
        "load_id", "group_id", "group_size", "ticket_number", "tons", "extra_tons"
    )
