"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, secret masking, mixing.

    spark-submit corpus_pipeline.py TABLES OUTPUT

`TABLES` is a directory containing `documents.parquet`, `labels.parquet` and `benchmark.parquet`.

Every stage processes the full text, treats null text as empty, and returns empty output for empty input. Extra columns
pass through unchanged, except `n_chars` and `copy`, which are overwritten. Duplicate rows and ids are treated alike
in every stage except near-duplicate removal, which keeps one of them. A null source is treated as a separate source.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from haulbook.llm.decontamination import drop_contaminated
from haulbook.llm.jaccard_join import JaccardJoin
from haulbook.llm.mixing import replicate_documents
from haulbook.llm.quality_classifier import filter_by_quality_score
from haulbook.llm.queries import mix_plan, quality_model, read_documents, read_table
from haulbook.llm.secret_scan import redact_secrets
from haulbook.session import build_session
from haulbook.sources.scratch import materialize, scratch_folder, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the labelled documents in `sf_dir`."""
    return filter_by_quality_score(docs, quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, and deduplicate identical rows."""
    return JaccardJoin().keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every document and recompute `n_chars`, which is null for null text."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit up to two copies of each document according to its source weight, numbered in the `copy` column."""
    return replicate_documents(docs, mix_plan(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the checkpoint directory for the next stage.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_output_dir = scratch_folder(spark)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), stage_output_dir)
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
