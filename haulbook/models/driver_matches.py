"""Predict the driver of an `Unknown` load, using the office's manual corrections as labels.

Each load produces blocking keys, such as a word of the entered name combined with the truck number. The driver
registry and booked loads give the most frequent driver for each key, with a confidence score. Those drivers are
the load's candidates, which avoids comparing it with every driver at a company. A logistic regression trained
on past corrections scores the candidates from their blocking key confidences and name similarity.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, get, lit, nullif

from haulbook.functions.aggregates import aggregate, stack_expr
from haulbook.functions.text import jaccard, trigrams, word_set, words
from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.plans.pricing import LANE, LANE_KEYS
from haulbook.plans.review import unmatched_loads
from haulbook.sources.schemas import UNKNOWN
from haulbook.sources.scratch import materialize

BLOCKING_KEYS = {
    "whole_name": ("person",),
    "name_word": ("word",),
    "word_and_firm": ("word", "firm"),
    "word_and_truck": ("word", "truck_number"),
    "firm_and_truck": ("firm", "truck_number"),
    "firm_and_lane": ("firm", *LANE),
    "truck_and_pick_up": ("truck_number", "lane_from"),
}
FEATURES = (*BLOCKING_KEYS, "name_likeness", "same_firm", "same_truck")


def get_driver_labels(corrections: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return each load's `label_driver_id`: the registered driver most recently named in its corrections."""
    driver_ids = drivers.select("driver_name", "driver_id")
    matched_corrections = lookup(
        corrections, driver_ids, ["driver_name"], "inner", spread_by="correction_id"
    )
    return aggregate(
        matched_corrections,
        ["load_id"],
        "max_by(driver_id, correction_id) AS label_driver_id",
    )


def learn_driver_matches(
    loads: DataFrame, drivers: DataFrame, corrections: DataFrame, split_date: date
) -> DataFrame:
    """Train on labelled loads delivered before `split_date`, and predict drivers for unmatched loads from then on.

    Holdout labels are returned alongside the predictions but do not influence them. If the training data lacks
    either positive or negative examples, `learned` is false and all features are weighted equally.
    """
    is_holdout = F.col("delivery_date") >= split_date
    review_queue = lookup(
        unmatched_loads(loads), get_driver_labels(corrections, drivers), ["load_id"]
    )
    queued_loads = _add_normalized_names(
        review_queue.selectExpr("*", *LANE_KEYS), "raw_driver_name", "raw_company_name"
    )
    blocking_cols = "person", "firm", "truck_number", *LANE
    queued_loads = materialize(
        queued_loads.select(
            "load_id", "delivery_date", "label_driver_id", *blocking_cols
        )
    )
    candidates = materialize(_generate_candidates(queued_loads, loads, drivers))

    model_expr = _fit(
        candidates.where(~is_holdout).where("label_driver_id IS NOT NULL")
    )
    fallback_expr = f"({' + '.join(FEATURES)}) / {len(FEATURES)}"
    best_matches = aggregate(
        candidates.where(is_holdout).selectExpr(
            "load_id", "driver_id", f"{model_expr or fallback_expr} AS chance"
        ),
        ["load_id"],
        "max_by(driver_id, struct(chance, -driver_id)) AS predicted_driver_id",
        "round(max(chance) / greatest(sum(chance), 1D), 6) AS confidence",
    )
    holdout_loads = queued_loads.where(is_holdout).select("load_id", "label_driver_id")
    return lookup(holdout_loads, best_matches, ["load_id"]).withColumn(
        "learned", lit(model_expr is not None)
    )


def match_accuracy(predictions: DataFrame) -> DataFrame:
    """Report holdout accuracy and whether a model was trained. Missing predictions count as incorrect."""
    return predictions.selectExpr(
        "bool_or(learned) AS learned",
        "count(*) AS loads",
        "count(label_driver_id) AS labelled",
        "count_if(predicted_driver_id = label_driver_id) AS correct",
    ).selectExpr("*", "try_divide(correct, labelled) AS accuracy")


def _add_normalized_names(
    df: DataFrame, driver_name_col: str, company_name_col: str
) -> DataFrame:
    """Add normalized `person` and `firm` columns. `firm` is only the first word, as drivers often omit the rest."""
    person = nullif(word_set(driver_name_col), lit(""))
    return df.withColumns({"person": person, "firm": get(words(company_name_col), 0)})


def _build_blocking_keys(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per blocking key with no null components, with its type in `kind` and its hash in `clue`."""
    key_exprs = []
    for kind, key_cols in BLOCKING_KEYS.items():
        conditions = [f"{col} IS NOT NULL" for col in key_cols] + (
            [] if "word" in key_cols else ["coalesce(nth, 0) = 0"]
        )
        key_exprs.append(
            f"'{kind}', if({' AND '.join(conditions)}, xxhash64('{kind}', {', '.join(key_cols)}), NULL)"
        )
    exploded = df.selectExpr("*", "posexplode_outer(split(person, ' ')) AS (nth, word)")
    return exploded.selectExpr(
        *passthrough_cols, stack_expr(["kind", "clue"], *key_exprs)
    ).dropna(subset="clue")


def _generate_candidates(
    queued_loads: DataFrame, loads: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Pair each queued load with the top driver for each of its blocking keys, and compute the pairs' `FEATURES`."""
    registry = _add_normalized_names(
        drivers.where(f"driver_name != '{UNKNOWN}'"), "driver_name", "company_name"
    )
    load_counts = aggregate(
        loads, ["driver_name", "truck_number", *LANE_KEYS], "count(*) AS weight"
    )
    driver_names = registry.select("driver_name", "driver_id", "person", "firm")
    observations = lookup(
        load_counts, driver_names, ["driver_name"], "inner", spread_by=", ".join(LANE)
    ).unionByName(
        registry.selectExpr(*driver_names.columns, "truck_number", "1L AS weight"),
        allowMissingColumns=True,
    )
    support = aggregate(
        _build_blocking_keys(observations, "driver_id", "weight"),
        ["clue", "driver_id"],
        "sum(weight) AS weight",
    )
    top_drivers = aggregate(
        support,
        ["clue"],
        "max_by(driver_id, struct(weight, -driver_id)) AS driver_id",
        "max(weight) / (sum(weight) + 0.5D) AS clarity",
    )
    matches = lookup(
        _build_blocking_keys(queued_loads, "load_id"),
        materialize(top_drivers),
        ["clue"],
        "inner",
        spread_by="load_id",
    )
    pairs = aggregate(
        matches,
        ["load_id", "driver_id"],
        *(f"max(if(kind = '{kind}', clarity, 0D)) AS {kind}" for kind in BLOCKING_KEYS),
    )
    driver_attrs = registry.selectExpr(
        "driver_id",
        "person AS own_person",
        "firm AS own_firm",
        "truck_number AS own_truck",
    )
    enriched = lookup_all(
        pairs,
        [Lookup(queued_loads, ["load_id"]), Lookup(driver_attrs, ["driver_id"])],
        "load_id, driver_id",
    )
    return enriched.withColumns(
        {
            "name_likeness": coalesce(
                jaccard(trigrams("person"), trigrams("own_person")), lit(0.0)
            ),
            "same_firm": expr("if(firm = own_firm, 1D, 0D)"),
            "same_truck": expr("if(truck_number = own_truck, 1D, 0D)"),
        }
    ).selectExpr("load_id", "delivery_date", "label_driver_id", "driver_id", *FEATURES)


def _fit(labelled_candidates: DataFrame) -> str | None:
    """Fit the model and return a SQL expression for the match probability, or None if either class is missing."""
    examples = labelled_candidates.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        expr("double(driver_id = label_driver_id) AS label"),
    )
    if not all(
        examples.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    ):
        return None
    model = LogisticRegression(maxIter=20, regParam=0.01, tol=1e-3).fit(examples)
    # Round the coefficients, since their trailing digits depend on the order in which Spark sums the gradients.
    weighted_sum = " + ".join(
        f"{coef:.4f}D * {name}"
        for coef, name in zip(model.coefficients, FEATURES, strict=True)
    )
    return f"1 / (1 + exp(-({model.intercept:.4f}D + {weighted_sum})))"
