from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql.functions import lit

import corpus_pipeline
from haulbook.llm import queries
from haulbook.sources.scratch import materialize, scratch_folder
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    read_sample_table,
    to_tuples,
)


def test_each_stage_handles_its_target_cases_and_preserves_clean_documents(
    spark, data_dir
):
    quality = dict(
        to_tuples(read_sample_table(data_dir, "labels"), "doc_id", "quality")
    )
    texts = dict(to_tuples(read_sample_table(data_dir, "documents"), "doc_id", "text"))
    low_quality_text = next(
        text for doc_id, text in texts.items() if quality.get(doc_id) == 0
    )
    # Swap two letters so the high-quality samples still look like prose but do not overlap the benchmark.
    high_quality_texts = sorted(
        {
            text
            for doc_id, text in texts.items()
            if quality.get(doc_id) == 1 and "=" not in text
        },
        key=len,
    )
    clean_texts = [
        text.translate(str.maketrans("ea", "ae"))
        for text in high_quality_texts[len(high_quality_texts) // 2 :: 10][:8]
    ]
    benchmark_text = max(
        read_sample_table(data_dir, "benchmark")["text"].to_pylist(), key=len
    )
    # The password is made up for the test.
    injected_docs = {
        10: low_quality_text,
        11: clean_texts[0],
        12: clean_texts[1] + " And more.",
        13: f"{clean_texts[6]} {benchmark_text}",
    }
    injected_docs[14] = clean_texts[7] + " Use password=made-up-1234 here."
    docs_df = make_documents_df(
        spark,
        [*enumerate(clean_texts[:6]), *injected_docs.items(), *make_edge_case_rows()],
    ).withColumn("n_chars", lit(0))

    dropped_by_stage, columns = [], docs_df.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        dropped_ids = set(to_tuples(input_df.where("doc_id < 100"), "doc_id")) - set(
            to_tuples(docs_df, "doc_id")
        )
        dropped_by_stage.append(sorted(doc_id for (doc_id,) in dropped_ids))
    assert dropped_by_stage == [[10], [11, 12], [13], []]
    redacted_text = clean_texts[7] + " Use password=[SECRET] here."
    assert to_tuples(docs_df.where("doc_id = 14"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    assert (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .where("doc_id < 100")
        .count()
        >= 7
    )


def test_pipeline_runs_end_to_end_on_sample_corpus(spark, data_dir):
    scratch_root = Path(urlsplit(scratch_folder(spark)).path).parent
    existing_paths = set(scratch_root.iterdir())
    mixed_rows = to_tuples(corpus_pipeline.run(spark, data_dir), "doc_id", "text")
    assert len(set(scratch_root.iterdir()) - existing_paths) == len(
        corpus_pipeline.STAGES
    )
    copy_counts = Counter(doc_id for doc_id, _ in mixed_rows)
    assert set(copy_counts.values()) == {1, 2} and len(
        {text for _, text in mixed_rows}
    ) == len(copy_counts)
    assert len(copy_counts) > 0.6 * queries.read_documents(spark, data_dir).count()


def test_every_stage_handles_unfiltered_edge_cases(spark, data_dir):
    rows = make_edge_case_rows()
    docs_df = materialize(
        make_documents_df(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    )
    results = {
        name: to_tuples(stage(spark, docs_df, data_dir), "doc_id", "text")
        for name, stage in corpus_pipeline.STAGES
    }

    assert set(results["quality_classifier"]) <= set(rows)
    assert set(results["near_duplicates"]) <= set(rows)
    assert_same_rows(
        [row[:1] for row in results["near_duplicates"]], {row[:1] for row in rows}
    )
    assert_same_rows(results["decontamination"], rows)
    assert_same_rows(results["secret_scan"], rows)
    assert set(results["source_mix"]) == {
        (doc_id, text) for doc_id, text in rows if (text or "").split()
    }


def test_every_stage_handles_empty_table(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), data_dir).collect() == []
