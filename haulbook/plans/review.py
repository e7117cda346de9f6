"""Support manual review of loads booked to `Unknown` and of the registry problems that cause them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lower

from haulbook.functions.aggregates import aggregate
from haulbook.functions.text import name_key, word_set
from haulbook.operators.components import connected_components
from haulbook.operators.edit_distance import edit_distance_join
from haulbook.operators.joins import lookup
from haulbook.operators.minhash import find_similar_names_approx
from haulbook.operators.similarity import similar_names
from haulbook.operators.sizing import materialize_if_large
from haulbook.plans.names import resolve_names
from haulbook.plans.pricing import attach_rate, subtotal_for_terms
from haulbook.sources.schemas import UNKNOWN
from haulbook.sources.scratch import materialize

RAW_NAME_COLUMNS = ("raw_driver_name", "raw_company_name")


def unmatched_loads(loads: DataFrame) -> DataFrame:
    """Return the loads that have not been matched to a driver."""
    return loads.where(f"driver_name = '{UNKNOWN}'")


def unknown_queue(loads: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each unmatched load with its subtotal and the number of unmatched loads with the same raw names."""
    queue = unmatched_loads(loads)
    priced = attach_rate(queue, rates).withColumn(
        "subtotal", subtotal_for_terms("terms")
    )
    name_counts = aggregate(queue, RAW_NAME_COLUMNS, "count(*) AS same_names")
    return lookup(
        priced,
        name_counts,
        RAW_NAME_COLUMNS,
        "inner",
        spread_by="load_id",
        null_safe=True,
    ).selectExpr(
        "load_id",
        "ticket_number",
        "delivery_date",
        *RAW_NAME_COLUMNS,
        "ticket_image_url",
        "same_names",
        "subtotal",
    )


def rematch_queue(loads: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rerun name matching on the review queue. A load is `released` if its raw names now match a driver."""
    raw_names = unmatched_loads(loads).selectExpr(
        "load_id",
        "ticket_number",
        "raw_driver_name AS driver_name",
        "raw_company_name AS company_name",
    )
    return resolve_names(raw_names, drivers, row_id="load_id").selectExpr(
        "load_id",
        "ticket_number",
        "company_name",
        "driver_name",
        f"driver_name != '{UNKNOWN}' AS released",
    )


def suggest_matches(
    loads: DataFrame, drivers: DataFrame, threshold: float = 0.5, top_k: int = 3
) -> DataFrame:
    """Return the `top_k` registered names by trigram similarity for each raw driver name in the review queue."""
    named_loads = unmatched_loads(loads).where("raw_driver_name IS NOT NULL")
    raw_names = materialize_if_large(
        aggregate(named_loads, ["raw_driver_name"], "count(*) AS loads")
    )
    raw_names = raw_names.withColumn("words", word_set("raw_driver_name"))
    # Drivers with the same word set tie for every raw name, so only the first `top_k` of them can be suggested.
    registry = (
        drivers.where(f"driver_name != '{UNKNOWN}'")
        .select("driver_id", "driver_name", word_set("driver_name").alias("words"))
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY words ORDER BY driver_id) AS place"
        )
        .where(f"place <= {top_k}")
    )
    pairs = materialize(similar_names(raw_names, registry, threshold))
    candidates = lookup(
        pairs,
        registry.withColumnRenamed("words", "right_words"),
        ["right_words"],
        "inner",
        spread_by="left_words",
    )
    rank = "row_number() OVER (PARTITION BY left_words ORDER BY similarity DESC, driver_id)"
    top_matches = candidates.selectExpr(
        "left_words AS words",
        f"{rank} AS suggestion_rank",
        "driver_id",
        "driver_name",
        "similarity",
    ).where(f"suggestion_rank <= {top_k}")
    return lookup(
        raw_names,
        top_matches,
        ["words"],
        "inner",
        spread_by="raw_driver_name",
        growth=top_k,
    ).selectExpr(
        "raw_driver_name",
        "suggestion_rank",
        "driver_id",
        "driver_name",
        "similarity",
        "loads",
    )


def similar_drivers(
    drivers: DataFrame, threshold: float = 0.7, exact: bool = True
) -> DataFrame:
    """Find pairs of registry entries that may be duplicates, based on name similarity.

    With `exact=False`, MinHash scales almost linearly with the registry but may rarely miss a pair near the threshold.
    """
    registry = drivers.select(
        "driver_id", "company_name", word_set("driver_name").alias("words")
    ).where("words != ''")
    duplicate_names = aggregate(registry, ["words"], "count(*) AS entries").where(
        "entries > 1"
    )
    pairs = (
        similar_names(registry, None, threshold)
        if exact
        else find_similar_names_approx(registry, threshold)
    )
    all_pairs = pairs.union(duplicate_names.selectExpr("words", "words", "1D"))

    def alias_registry(side: str) -> DataFrame:
        return registry.toDF(f"{side}_id", f"{side}_company", f"{side}_words")

    left_matches = lookup(
        alias_registry("left"),
        materialize(all_pairs),
        ["left_words"],
        "inner",
        spread_by="left_id",
    )
    dedup_condition = "left_words != right_words OR left_id < right_id"
    return lookup(
        left_matches,
        alias_registry("right"),
        ["right_words"],
        "inner",
        spread_by="left_id",
        where=dedup_condition,
    ).selectExpr(
        "least(left_id, right_id) AS first_id",
        "greatest(left_id, right_id) AS second_id",
        "similarity",
        "left_company = right_company AS same_company",
    )


def unknown_name_groups(loads: DataFrame) -> DataFrame:
    """Cluster unmatched names into connected components at edit distance 1, keyed by the most frequent spelling."""
    name_keys = unmatched_loads(loads).select(
        lower(name_key("raw_driver_name", fold=True)).alias("name_key")
    )
    spellings = materialize(
        aggregate(name_keys.where("name_key != ''"), ["name_key"], "count(*) AS loads")
    )
    texts = spellings.selectExpr("name_key AS text")
    components = connected_components(
        edit_distance_join(texts, texts, 1).drop("distance")
    ).toDF("name_key", "component")

    members = lookup(spellings, components, ["name_key"]).withColumn(
        "component", coalesce("component", "name_key")
    )
    groups = aggregate(
        members,
        ["component"],
        "min(struct(-loads, name_key)).name_key AS group_key",
        "count(*) AS group_spellings",
        "sum(loads) AS group_loads",
    )
    return lookup(members, groups, ["component"], "inner", spread_by="name_key").drop(
        "component"
    )
