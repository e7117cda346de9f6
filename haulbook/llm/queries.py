"""Queries that run the corpus operators on a directory of Parquet tables and return a result for every input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from haulbook.llm import mixing, quality_rules
from haulbook.llm.additive_model import AdditiveModel
from haulbook.llm.columns import is_held_out
from haulbook.llm.decontamination import find_contamination
from haulbook.llm.importance_resampling import ImportanceResampler
from haulbook.llm.jaccard_join import JaccardJoin
from haulbook.llm.kneser_ney import score_texts, train_ngram_model
from haulbook.llm.language_id import identify_languages, train_tagger
from haulbook.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    quality_score,
    train_quality_model,
)
from haulbook.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from haulbook.llm.suffix_dedup import remove_duplicate_spans
from haulbook.llm.warc import read_warc, write_warc
from haulbook.operators.sizing import repartition_if_needed
from haulbook.sources.scratch import scratch_folder

MIX_WEIGHTS = (3, 1, 2)
MIX_TOTAL_SHARE = 1.5
MIX_MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it across the available cores if it is a single small file."""
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_quality_model(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    score = quality_score(quality_model(spark, data_dir)).alias("score")
    scored = read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark word overlap, a count and digest of matched items, and a contamination flag."""
    overlap = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant language, the fraction of words in it, and the number of language switches."""
    documents = read_documents(spark, data_dir)
    return identify_languages(
        documents, train_tagger(documents.where(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        greatest(size("language.spans") - 1, lit(0)).cast("long").alias("n_switches"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rule and its (language, source) thresholds."""
    results = quality_rules.evaluate_documents(read_documents(spark, data_dir))
    violations = array_join("broken_rules", ",").alias("broken_rules")
    return results.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", violations
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate bytes and spans removed from each document, and a digest of the remaining text."""
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_duplicate_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mix_plan(documents: DataFrame) -> DataFrame:
    """Compute each document's copy count for a mix 1.5 times the corpus size, cycling source weights 3, 1, 2."""
    sizes = mixing.compute_document_sizes(documents)
    targets = mixing.source_targets(
        sizes,
        mixing.cyclic_weights(sizes, MIX_WEIGHTS),
        MIX_TOTAL_SHARE,
        MIX_MAX_EPOCHS,
    )
    return mixing.plan_copies(sizes, targets)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = mix_plan(read_documents(spark, data_dir))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and the minimum id in its near-duplicate group."""
    return JaccardJoin().label(read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `pages` as WARC to a scratch directory, then read back each page's record metadata."""
    warc_dir = scratch_folder(spark)
    write_warc(
        repartition_if_needed(read_table(spark, data_dir, "pages"), "page_id"), warc_dir
    )
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of those spans, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model fit on the 80% training split."""
    documents = read_documents(spark, data_dir)
    held_out = is_held_out(folds=5, fold=1)
    model = train_ngram_model(documents.where(~held_out), scratch_folder(spark))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "likelihood.n_tokens",
        "likelihood.n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "likelihood.base_score",
        "likelihood.score",
        "likelihood.perplexity",
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight with the benchmark as the target, and its rank in a 5% sample."""
    resampled = ImportanceResampler().draw(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
