"""Dashboard metrics computed from fixed-size sketches to avoid the shuffle that exact aggregation needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, when

from haulbook.functions.aggregates import aggregate

HLL_BITS = 14
"""HyperLogLog precision: a standard error of 0.8%, with sketches of at most 16 kB."""

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1000
"""An estimate's rank error is at most the row count divided by this value."""

HEAVY_HITTER_DIMENSIONS = {
    "company_name": "company_name",
    "driver_name": "driver_name",
    "pick_up": "lower(pick_up)",
    "drop_off": "lower(drop_off)",
    "material": "lower(material)",
}


def active_counts(loads: DataFrame) -> DataFrame:
    """Estimate distinct drivers, trucks and lanes per month, merging the sketches for yearly and overall counts."""
    distinct_keys = {
        "active_drivers": "driver_name",
        "active_trucks": "company_name IS NULL, company_name, truck_number",
        "active_lanes": "lower(pick_up), lower(drop_off)",
    }
    monthly = aggregate(
        loads,
        ["trunc(delivery_date, 'month') AS month"],
        "count(*) AS loads",
        *(
            f"hll_sketch_agg(xxhash64({key_exprs}), {HLL_BITS}) AS {name}"
            for name, key_exprs in distinct_keys.items()
        ),
    )
    periods = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period"
    return aggregate(
        monthly.selectExpr("*", periods),
        ["period"],
        "sum(loads) AS loads",
        *(
            f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
            for name in distinct_keys
        ),
    )


def payout_quantiles(lines: DataFrame) -> DataFrame:
    """Return the exact minimum and maximum and the approximate quantiles of line payouts for each company."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    summary = aggregate(
        lines.where("final_total IS NOT NULL"),
        ["company_name"],
        "count(*) AS line_count",
        "min(final_total) AS least_payout",
        "max(final_total) AS greatest_payout",
        f"approx_percentile(final_total, array({probabilities}), {QUANTILE_ACCURACY}) AS marks",
    )
    return summary.withColumns(
        {name: get("marks", i) for i, name in enumerate(QUANTILES)}
    ).drop("marks")


def heavy_hitters(loads: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the companies, drivers, sites and materials that appear in at least a `min_support` fraction of loads.

    A frequent-items sketch yields at most `2 / min_support` candidates per dimension, with no false
    negatives. A second pass counts only those candidates, so the returned counts are exact.
    """
    values = loads.selectExpr(
        *(f"{expr} AS {name}" for name, expr in HEAVY_HITTER_DIMENSIONS.items())
    )
    candidates = values.freqItems(
        list(HEAVY_HITTER_DIMENSIONS), min_support / 2
    ).first()
    counts = (
        values.withColumns(
            {
                name: when(col(name).isin(items), col(name))
                for name, items in zip(values.columns, candidates)
            }
        )
        .unpivot([], values.columns, "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(F.expr("count(*) AS estimated_loads"))
        .selectExpr(
            "*", "sum(estimated_loads) OVER (PARTITION BY dimension) AS all_loads"
        )
    )
    return counts.where(
        f"dimension_value IS NOT NULL AND estimated_loads >= {min_support} * all_loads"
    ).drop("all_loads")
