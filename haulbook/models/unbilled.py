"""Estimate the cost of unrated loads for month-end accruals.

Log prices per ton are learned from rated loads. Each estimate uses the most specific basis available:
the load's own lane, its spelling-corrected lane, other lanes at its two sites, or the whole network.
Prediction intervals come from the leave-one-out errors of that basis on rated lanes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from haulbook.functions.aggregates import aggregate, exact_sum, stack_expr
from haulbook.functions.labels import first_matching_label
from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.plans.lanes import suggest_lanes
from haulbook.plans.pricing import (
    LANE,
    PriceBook,
    attach_rate,
    round_to_cents,
    compute_amounts,
    match_prices,
    subtotal_for_terms,
)
from haulbook.plans.reports import BY_MONTH
from haulbook.sources.scratch import materialize

PRIOR_LANES = 3
"""Weight of the prior, in lanes, when shrinking site-level prices towards the network mean."""


@dataclass(frozen=True)
class PriceModel:
    """Lookups of mean log prices, and the leave-one-out `errors` for each estimation basis."""

    network: float | None
    evidence: list[Lookup]
    errors: DataFrame

    @classmethod
    def fit(
        cls, loads: DataFrame, rates: DataFrame, coverage: float = 0.8
    ) -> "PriceModel":
        """Fit on the rates in use. `coverage` is the fraction of true prices that prediction intervals should contain."""
        priced = attach_rate(loads, rates).withColumn(
            "subtotal", subtotal_for_terms("terms")
        )
        log_price_sql = "avg(ln(subtotal) - ln(tons)) AS price"
        prices = materialize(
            aggregate(
                priced.where("subtotal > 0 AND tons > 0"),
                [*LANE, "terms.rate_id"],
                log_price_sql,
            )
        )
        lanes = aggregate(
            prices, LANE, "avg(price) AS lane_price", "count(*) AS lane_rates"
        )
        network_mean = lanes.selectExpr("avg(lane_price)").first()[0]
        lookups = [Lookup(lanes, LANE)] + [
            Lookup(
                aggregate(
                    lanes,
                    [site],
                    f"sum(lane_price) AS {site}_sum",
                    f"count(*) AS {site}_lanes",
                ),
                [site],
            )
            for site in LANE
        ]
        errors = _leave_one_out_errors(
            lookup_all(prices, lookups, "rate_id"), network_mean, coverage
        )
        return cls(network_mean, lookups, materialize(errors))

    def predict(self, lanes: DataFrame) -> DataFrame:
        """Add a per-ton `estimated_rate`, its `basis` and prediction interval factors to rows with lane keys."""
        bases = {
            "lane": "lane_rates > 0",
            "sites": "lane_from_lanes > 0 OR lane_to_lanes > 0",
            "network": "true",
        }
        rate_sql = f"try_cast(exp(coalesce(lane_price, {_site_price_sql(self.network)})) AS decimal(10,2)) AS estimated_rate"
        enriched = lookup_all(
            lanes, self.evidence, ", ".join(lanes.columns)
        ).withColumn("basis", first_matching_label(bases))
        intervals = self.errors.select("basis", "low_factor", "high_factor")
        # Safe to broadcast: one row per basis.
        return enriched.selectExpr(*lanes.columns, "basis", rate_sql).join(
            broadcast(intervals), "basis", "left"
        )


def _leave_one_out_errors(
    prices: DataFrame, network_mean: float | None, coverage: float
) -> DataFrame:
    """Compute leave-one-out predictions for every known price and summarize the errors by basis."""
    prediction_exprs = {
        "lane": "try_divide(lane_price * lane_rates - price, lane_rates - 1)",
        "sites": _site_price_sql(network_mean, own_lane_left_out=True),
        "network": _double_literal(network_mean),
    }
    errors_sql = stack_expr(
        ["basis", "error"],
        *(f"'{basis}', price - ({expr})" for basis, expr in prediction_exprs.items()),
    )
    tail = (1 - coverage) / 2
    return aggregate(
        prices.selectExpr(errors_sql).where("error IS NOT NULL"),
        ["basis"],
        "count(*) AS rates_tried",
        "expm1(approx_percentile(abs(error), 0.5)) AS median_relative_error",
        f"exp(least(approx_percentile(error, {tail}D), 0)) AS low_factor",
        f"exp(greatest(approx_percentile(error, {1 - tail}D), 0)) AS high_factor",
    )


def _double_literal(number: float | None) -> str:
    return "double(NULL)" if number is None else f"{number}D"


def _site_price_sql(network_mean: float | None, own_lane_left_out: bool = False) -> str:
    """Build SQL for the mean log price of the lanes at either site, shrunk towards the network mean."""
    prices = [f"coalesce({site}_sum, 0)" for site in LANE] + [
        f"{PRIOR_LANES} * {_double_literal(network_mean)}"
    ]
    weights = [f"coalesce({site}_lanes, 0)" for site in LANE] + [str(PRIOR_LANES)]
    if own_lane_left_out:
        prices.append(f"-{len(LANE)} * lane_price")
        weights.append(f"-{len(LANE)}")
    return f"({' + '.join(prices)}) / ({' + '.join(weights)})"


def estimate_unbilled_loads(
    loads: DataFrame, rates: DataFrame, price_book: PriceBook, model: PriceModel
) -> DataFrame:
    """Return one row per unrated load with its estimated subtotal, prediction interval and payout.

    The payout applies the actual surcharge and fee once, and is null if there is no agreed fee.
    """
    unrated = materialize(
        attach_rate(loads, rates).where("terms IS NULL").selectExpr(*loads.columns)
    )
    raw_lanes = unrated.selectExpr(
        "lower(pick_up) AS pick_up", "lower(drop_off) AS drop_off"
    ).distinct()
    corrected_lanes = lookup(
        raw_lanes, suggest_lanes(unrated, rates), raw_lanes.columns
    ).selectExpr(
        *raw_lanes.columns,
        "distance IS NOT NULL AS respelled",
        "coalesce(suggested_pick_up, pick_up) AS lane_from",
        "coalesce(suggested_drop_off, drop_off) AS lane_to",
    )
    estimates = (
        model.predict(corrected_lanes)
        .drop(*LANE)
        .withColumnsRenamed(dict(zip(raw_lanes.columns, LANE, strict=True)))
    )

    terms = F.expr(
        "struct(estimated_rate AS rate_per_ton, 'per_ton' AS rate_type, true AS apply_fsc)"
    )
    matched = lookup(
        match_prices(unrated, price_book),
        materialize(estimates),
        LANE,
        spread_by="load_id",
    )
    group_cols = [
        "load_id",
        "company_name",
        BY_MONTH,
        "pick_up",
        "drop_off",
        "tons",
        "basis",
        "respelled",
    ]
    low = "max(subtotal * low_factor)"
    high = "max(subtotal * high_factor)"
    return aggregate(
        compute_amounts(
            matched.withColumn("terms", terms), price_book.exempt_companies
        ),
        [*group_cols, "estimated_rate"],
        "max(subtotal) AS estimated_subtotal",
        f"{round_to_cents(f'least({low}, {high})')} AS low_subtotal",
        f"{round_to_cents(f'greatest({low}, {high})')} AS high_subtotal",
        "max(final_total) AS estimated_payout",
    )


def monthly_accruals(estimates: DataFrame) -> DataFrame:
    """Sum the estimates by delivery month. The interval is conservative: it assumes fully correlated errors."""
    amount_cols = (
        "estimated_subtotal",
        "low_subtotal",
        "high_subtotal",
        "estimated_payout",
    )
    return aggregate(
        estimates, ["delivery_month"], "count(*) AS loads", *map(exact_sum, amount_cols)
    )
