"""Mix sources to target weights using systematic sampling.

A source's target word count sets the expected number of copies of each of its documents. A running total of these
is computed per source from a random offset, and a document is emitted once for each integer the total crosses.
Each document therefore gets its expected count rounded down or up. Documents are sorted by size, which keeps a
source's sampled word count within one document of its target.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from haulbook.llm.columns import (
    WORD_PATTERN,
    row_hash,
    text_or_empty,
    unique_column_name,
)
from haulbook.operators.joins import lookup
from haulbook.operators.numbering import number_rows, running_totals
from haulbook.sources.scratch import materialize

_COPIES_TYPE = "decimal(22,14)"
"""Expected copy counts are fixed-point so that their sums do not depend on how the rows are partitioned."""


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source`, `row_hash` and `size` in words (0 for a null text)."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return materialize(
        documents.select(
            "doc_id",
            "source",
            row_hash(documents).alias("row_hash"),
            size.alias("size"),
        )
    )


def cyclic_weights(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order, nulls last."""
    ranked = number_rows(
        doc_sizes.select("source").distinct(), [], [asc_nulls_last("source")], "rank"
    )
    return ranked.select(
        "source",
        lit(list(weights))[((col("rank") - 1) % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Return each source's `source_size` and `target`, both in words.

    A budget of `total_share` times the total word count is allocated by `weights` (source, weight). Each target is
    capped at `max_epochs` times its source's size, and the excess is redistributed until no target exceeds its cap.
    Any budget left over is dropped. Weights are summed per source; a source without a positive weight gets nothing.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        lookup(source_sizes, weights, ["source"], null_safe=True).selectExpr(
            "source",
            "source_size",
            "greatest(weight, 0D) AS weight",
            f"source_size * double({max_epochs}) AS cap",
        )
    )

    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= col("cap")
        remaining_budget, uncapped_weight = sources.agg(
            F.sum(
                total_share * col("source_size")
                - when(is_capped, col("cap")).otherwise(0)
            ),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight * (1 + 1e-12)
        ):
            break
        words_per_weight = remaining_budget / uncapped_weight
    return sources.select(
        "source",
        "source_size",
        least("cap", col("weight") * words_per_weight).alias("target"),
    )


def plan_copies(doc_sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add the source's `source_size` and `target`, and the number of `copies`, to each row of `doc_sizes`.

    The plan is deterministic for the same rows and seed, regardless of partitioning. Null is treated as its own source.
    Duplicate rows and rows with a null id each count as a document. Documents without words get no copies, and
    long ones are never truncated. Ties in size are broken by hash. Empty input gives an empty plan.
    """
    expected_expr = (
        f"CAST(if(size > 0, target / source_size, 0) AS {_COPIES_TYPE}) AS expected"
    )
    with_expected = lookup(
        doc_sizes, targets, ["source"], "inner", spread_by="row_hash", null_safe=True
    ).selectExpr("*", expected_expr)
    sort_keys = ["size", xxhash64(lit(seed), "doc_id"), "row_hash"]
    with_totals = running_totals(
        with_expected, ["source"], sort_keys, {"passed": "expected"}
    )
    offset_expr = f"CAST(pmod(xxhash64({seed}, source), 1000000000) * 0.000000001 AS {_COPIES_TYPE})"
    copies_expr = f"bigint(floor(passed + {offset_expr}) - floor(passed - expected + {offset_expr})) AS copies"
    return with_totals.selectExpr(
        *doc_sizes.columns, "source_size", "target", copies_expr
    )


def replicate_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `documents` according to `plan`, and add or replace the 1-based index column `copy`.

    Exact duplicate rows share one `copy` sequence. Other columns pass through. The texts are shuffled once.
    """
    id_key, row_key, copies_col = (
        unique_column_name(documents, name)
        for name in ("id_key", "row_key", "planned_copies")
    )
    plan_by_key = plan.where("copies > 0").groupBy(
        xxhash64("doc_id").alias(id_key), col("row_hash").alias(row_key)
    )
    keyed = documents.withColumns(
        {id_key: xxhash64("doc_id"), row_key: row_hash(documents)}
    )
    deduplicated = keyed.dropDuplicates([id_key, row_key])
    joined = deduplicated.join(
        plan_by_key.agg(F.sum("copies").alias(copies_col)).hint("merge"),
        [id_key, row_key],
    )
    return joined.withColumn("copy", explode(sequence(lit(1), copies_col))).drop(
        id_key, row_key, copies_col
    )
