"""Rank loads for audit by how anomalous they are relative to the same driver's other loads.

The probability of each feature value is estimated from the driver's other loads and smoothed with a fleet-wide prior
so that new drivers are not penalized. It is then converted to an empirical p-value, the fraction of all loads at least
as unusual in that feature, to put features on a common scale. The score sums the negative logs (Fisher's method).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, datediff, desc

from haulbook.functions.aggregates import aggregate
from haulbook.functions.dates import utc_date
from haulbook.functions.labels import first_matching_label
from haulbook.operators.joins import Lookup, lookup_all
from haulbook.operators.numbering import number_rows
from haulbook.operators.sizing import repartition_if_needed
from haulbook.sources.scratch import materialize

# Reduce a ticket number to its format by collapsing runs of letters (here) and digits (below): `AB-123` becomes `A-9`.
_LETTER_PATTERN = (
    "regexp_replace(regexp_replace(ticket_number, '[A-Z]+', 'A'), '[a-z]+', 'a')"
)

FEATURES = {
    # Weight in log-scale bins about 15% wide.
    "weight": "sign(tons), int(round(ln(abs(tons)) / 0.15))",
    # Days from delivery to entry, in bins that double in width.
    "timing": "sign(delay), ceil(log2(abs(delay) + 1))",
    "lane": "lower(pick_up), lower(drop_off)",
    "number": f"regexp_replace({_LETTER_PATTERN}, '[0-9]+', '9')",
}
FLEET_WEIGHT = 5
"""Weight of the fleet-wide prior, as an equivalent number of the driver's own loads."""


def score_suspicious_tickets(loads: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return each load with per-feature anomaly scores, their sum, the `main_reason` and a 1-based `audit_rank`."""
    with_delay = repartition_if_needed(loads, "load_id").withColumn(
        "delay", datediff(utc_date("created_at"), "delivery_date")
    )
    bin_exprs = [f"xxhash64({expr}) AS {name}" for name, expr in FEATURES.items()]
    binned_loads = materialize(
        with_delay.selectExpr("load_id", "ticket_number", "driver_name", *bin_exprs)
    )
    rarity = materialize(_score_rarity(binned_loads))
    score_cols = [f"{name}_score" for name in FEATURES]
    score_lookups = [
        Lookup(
            rarity.where(f"trait = '{name}'")
            .drop("trait")
            .toDF("driver_name", name, score_col),
            ["driver_name", name],
        )
        for name, score_col in zip(FEATURES, score_cols, strict=True)
    ]
    driver_id_lookup = Lookup(
        aggregate(drivers, ["driver_name"], "min(driver_id) AS driver_id"),
        ["driver_name"],
    )
    main_reason = first_matching_label(
        {name: f"{name}_score = greatest({', '.join(score_cols)})" for name in FEATURES}
    )
    scored_loads = (
        lookup_all(binned_loads, [driver_id_lookup, *score_lookups], "load_id")
        .selectExpr(
            "load_id",
            "ticket_number",
            "driver_id",
            "driver_name",
            *score_cols,
            f"{' + '.join(score_cols)} AS score",
        )
        .withColumn("main_reason", main_reason)
    )
    return number_rows(scored_loads, [], [desc("score"), "load_id"], "audit_rank")


def _score_rarity(binned_loads: DataFrame) -> DataFrame:
    """Compute the rarity `score` for each observed combination of feature, driver and bin."""
    unpivoted = binned_loads.unpivot("driver_name", list(FEATURES), "trait", "class")
    bin_counts = materialize(
        aggregate(unpivoted, ["trait", "driver_name", "class"], "count(*) AS loads")
    )
    driver_totals = aggregate(
        bin_counts, ["trait", "driver_name"], "sum(loads) AS driver_loads"
    )
    fleet_prior = aggregate(
        bin_counts,
        ["trait", "class"],
        f"sum(loads) / {max(binned_loads.count(), 1)} AS fleet_share",
    )

    prob_expr = f"(loads - 1 + {FLEET_WEIGHT} * fleet_share) / (driver_loads - 1 + {FLEET_WEIGHT})"
    lookups = [
        Lookup(driver_totals, ["trait", "driver_name"]),
        Lookup(fleet_prior, ["trait", "class"]),
    ]
    graded = lookup_all(bin_counts, lookups, "driver_name, class").selectExpr(
        "*", f"int(-10 * ln({prob_expr})) AS grade"
    )

    tail_count_expr = "sum(loads) OVER (PARTITION BY trait ORDER BY grade DESC)"
    grade_scores = aggregate(
        graded, ["trait", "grade"], "sum(loads) AS loads"
    ).selectExpr(
        "trait",
        "grade",
        f"ln(sum(loads) OVER (PARTITION BY trait) / {tail_count_expr}) AS score",
    )
    # Safe to broadcast: grades are logarithmic in the load counts, so there are fewer than a thousand per feature.
    return graded.join(broadcast(grade_scores), ["trait", "grade"]).select(
        "trait", "driver_name", "class", "score"
    )
