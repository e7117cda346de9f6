import random
import re
from collections import Counter, defaultdict
from math import ceil, log

import numpy as np
import pytest

from haulbook.llm import quantile_sketch, queries
from haulbook.llm.quality_rules import (
    COUNT_COLUMNS,
    Rule,
    apply_thresholds,
    evaluate_documents,
    filter_passing_documents,
    measure_documents,
)
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    to_tuples,
)


def compute_expected_signals(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def compute_expected_retained_rows(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, kept) pairs using IQR thresholds, with exact quartiles rounded to match the sketch's buckets."""
    gamma = (1 + quantile_sketch.ACCURACY) / (1 - quantile_sketch.ACCURACY)
    signals, signals_by_group = {}, defaultdict(list)
    for doc_id, text, lang, source in rows:
        n_words, n_chars, n_symbols, n_duplicate_lines, n_repeat_words, base_failed = (
            compute_expected_signals(text)
        )
        if not base_failed:
            n_lines = sum(bool(line.encode().split()) for line in text.split("\n"))
            signals[doc_id] = (
                n_chars / n_words,
                n_symbols / n_words,
                n_duplicate_lines / n_lines,
                n_repeat_words / n_words,
            )
            signals_by_group[lang].append(signals[doc_id])
            signals_by_group[lang, source].append(signals[doc_id])

    @np.vectorize
    def round_to_bucket(value: float) -> float:
        return 2 * gamma ** ceil(log(value, gamma)) / (gamma + 1) if value else 0.0

    def is_within_thresholds(doc_signals: tuple, group_signals: list[tuple]) -> bool:
        q1, q3 = round_to_bucket(
            np.quantile(group_signals, [0.25, 0.75], axis=0, method="inverted_cdf")
        )
        margin = 3 * np.maximum(q3 - q1, [0.5, 0.03, 0.1, 0.1])
        return bool(
            doc_signals[0] >= (q1 - margin)[0] and all(doc_signals <= q3 + margin)
        )

    def get_group_signals(lang: str, source: str) -> list[tuple]:
        return (
            signals_by_group[lang, source]
            if len(signals_by_group[lang, source]) >= 30
            else signals_by_group[lang]
        )

    return [
        (
            n,
            n in signals
            and is_within_thresholds(signals[n], get_group_signals(*group_key)),
        )
        for n, _, *group_key in rows
    ]


def test_thresholds_are_inclusive(spark):
    signals_df = measure_documents(
        make_documents_df(
            spark,
            [
                (n_words, generate_prose(n_words, n_words))
                for n_words in (59, 60, 70, 71)
            ],
        )
    )
    thresholds_df = spark.sql(
        "SELECT string(NULL) lang, string(NULL) source, named_struct('low', 60D, 'high', 70D) length"
    )
    results_df = apply_thresholds(
        signals_df, thresholds_df, [Rule("length", "n_words", 1, two_sided=True)]
    )
    assert sorted(to_tuples(results_df.where("kept"), "doc_id")) == [(60,), (70,)]


def test_query_matches_reference_and_agrees_with_quality_labels(spark, data_dir):
    results = queries.rule_verdicts(spark, data_dir).toArrow()
    texts = to_tuples(read_sample_table(data_dir, "documents"), "doc_id", "text")
    assert_same_rows(
        to_tuples(results, "doc_id", *COUNT_COLUMNS, "base_failed"),
        [(n, *compute_expected_signals(text)) for n, text in texts],
    )
    rows = to_tuples(
        read_sample_table(data_dir, "documents"), "doc_id", "text", "lang", "source"
    )
    assert_same_rows(
        to_tuples(results, "doc_id", "kept"), compute_expected_retained_rows(rows)
    )

    labels = dict(to_tuples(read_sample_table(data_dir, "labels"), "doc_id", "quality"))
    outcomes = to_tuples(results, "doc_id", "base_failed", "kept")
    assert not any(is_kept for _, base_failed, is_kept in outcomes if base_failed)
    assert (
        np.mean(
            [
                is_kept == labels[n]
                for n, base_failed, is_kept in outcomes
                if n in labels and not base_failed
            ]
        )
        >= 0.98
    )


def test_edge_case_signals_match_reference(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("aé😀# \n\r\u00a0", k=n * 4))) for n in range(60)
    ] + make_edge_case_rows()
    rows += [(100, "a a a a"), (101, "a b c"), (102, "a\n\na\n \n \na\r\na")]
    results_df = evaluate_documents(make_documents_df(spark, rows))
    assert_same_rows(
        to_tuples(results_df, "doc_id", *COUNT_COLUMNS, "base_failed"),
        [(n, *compute_expected_signals(text)) for n, text in rows],
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(
    spark, either_scale
):
    def generate_markup(seed: int) -> str:
        return generate_prose(seed, 100).replace(" ", "> ")

    rows = [(n, generate_prose(n, 100), None, "books") for n in range(150)]
    rows += [(n, generate_markup(n), None, None) for n in range(200, 240)]
    rows += [
        (300, generate_markup(300), None, "books"),
        (301, generate_markup(301), None, "tiny"),
        (302, generate_markup(302), "xx", "tiny"),
    ]
    corpus = make_documents_df(spark, rows)
    results_df = evaluate_documents(corpus)
    rejected = sorted(to_tuples(results_df.where("NOT kept"), "doc_id", "broken_rules"))
    assert rejected == [(n, ["symbols"]) for n in (300, 301)]
    filtered_df = filter_passing_documents(corpus, results_df)
    assert (
        filtered_df.columns == corpus.columns and filtered_df.count() == len(rows) - 2
    )


def test_merged_sketches_approximate_quantiles_of_all_values(spark):
    values_df = spark.range(10_000).selectExpr(
        "'all' AS key", "if(id < 2000, 0, id * id) AS value", "id % 2 AS half"
    )
    first_sketch, second_sketch = (
        quantile_sketch.build_sketches(values_df.where(f"half = {n}"), ["key"], "value")
        for n in (0, 1)
    )
    merged_sketch = quantile_sketch.merge(first_sketch.union(second_sketch), ["key"])
    actual = quantile_sketch.quantiles(
        merged_sketch, ["key"], {"low": 10, "middle": 50, "high": 99}
    ).first()
    assert actual[1:] == pytest.approx(
        (10_000, 0, 4999**2, 9899**2), rel=quantile_sketch.ACCURACY
    )


def test_measure_documents_uses_no_python_udf_or_shuffle(spark, data_dir, capsys):
    measure_documents(queries.read_table(spark, data_dir, "documents")).where(
        "n_repeat_words > 0"
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Exchange", plan) and plan.count("sort_array") == 1


def test_empty_table(spark):
    assert evaluate_documents(make_documents_df(spark, [])).collect() == []
