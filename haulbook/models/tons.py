"""Predict the expected ticket weight of a load.

The model is multiplicative, with one factor each for material, driver, truck and lane. Factors are fitted
sequentially as the median residual of the previous ones (Tukey's median polish). Medians are robust to
mistyped weights in the ledger, and an unseen driver or lane defaults to a factor of 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulbook.functions.aggregates import aggregate
from haulbook.operators.joins import Lookup, lookup_all
from haulbook.operators.sizing import materialize_if_large
from haulbook.plans.pricing import LANE, LANE_KEYS
from haulbook.sources.scratch import materialize

FACTORS = {
    "material_effect": ("cargo",),
    "driver_effect": ("driver_name",),
    "truck_effect": ("driver_name", "truck_number"),
    "lane_effect": (*LANE, "cargo"),
}
MIN_LOADS = 3
"""Minimum group size. With fewer loads, a single mistyped weight could determine the median."""


def _with_keys(loads: DataFrame) -> DataFrame:
    return loads.selectExpr(
        "*", *LANE_KEYS, "coalesce(lower(trim(material)), '') AS cargo"
    )


def _median_sql(log_expr: str) -> str:
    """Build SQL for a median to four decimal places. Rounding limits the distinct values Spark counts per group."""
    return f"median(bigint(rint(10000 * ({log_expr})))) / 10000"


@dataclass(frozen=True)
class TonsModel:
    """A baseline log weight, plus a lookup of additive effects for each factor."""

    base: float
    effects: Sequence[Lookup]

    @classmethod
    def fit(cls, loads: DataFrame, min_loads: int = MIN_LOADS) -> "TonsModel":
        training_loads = _with_keys(loads.where("tons > 0"))
        base = training_loads.selectExpr(
            f"coalesce({_median_sql('ln(tons)')}, 0D)"
        ).first()[0]
        key_cols = [
            "load_id",
            *sorted({key for keys in FACTORS.values() for key in keys}),
        ]
        residuals = training_loads.selectExpr(
            *key_cols, f"ln(tons) - ({base}D) AS unexplained"
        )
        effects = []

        for name, keys in FACTORS.items():
            medians = aggregate(
                residuals,
                keys,
                f"{_median_sql('unexplained')} AS {name}",
                "count(*) AS loads",
            )
            effects.append(
                Lookup(
                    materialize(medians.where(f"loads >= {min_loads}").drop("loads")),
                    keys,
                )
            )
            if len(effects) < len(FACTORS):
                joined = lookup_all(residuals, effects[-1:], "load_id")
                residuals = materialize_if_large(
                    joined.selectExpr(
                        *key_cols, f"unexplained - coalesce({name}, 0D) AS unexplained"
                    )
                )
        return cls(base, effects)

    def predict(self, loads: DataFrame) -> DataFrame:
        """Add `expected_tons`, rounded to two decimal places as on a ticket. The load's actual `tons` is not used."""
        log_tons_sql = " + ".join(
            [f"{self.base}D", *(f"coalesce({name}, 0D)" for name in FACTORS)]
        )
        joined = lookup_all(_with_keys(loads), self.effects, "load_id")
        return joined.selectExpr(
            *loads.columns, f"round(exp({log_tons_sql}), 2) AS expected_tons"
        )


def predict_load_tons(loads: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on deliveries before `cutoff_date`, and return predictions and residuals for those on or after it."""
    is_holdout = col("delivery_date") >= cutoff_date
    predictions = TonsModel.fit(loads.where(~is_holdout)).predict(
        loads.where(is_holdout)
    )
    return predictions.selectExpr(
        "load_id", "tons", "expected_tons", "double(tons) - expected_tons AS residual"
    )


def tons_error(predictions: DataFrame) -> DataFrame:
    """Compute absolute error metrics on held-out loads. The mean is sensitive to mistyped weights; the median is not."""
    return predictions.selectExpr(
        "count(*) AS loads",
        "approx_percentile(abs(residual), 0.5) AS median_absolute_error",
        "avg(abs(residual)) AS mean_absolute_error",
    )
