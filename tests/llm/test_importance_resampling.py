import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import pytest

from haulbook.llm import queries, selection
from haulbook.llm.importance_resampling import ImportanceResampler
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    to_tuples,
)
from tests.support import make_df

REPORT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def compute_expected_report(
    rows: list[tuple], target: list[str | None], sampler: ImportanceResampler
) -> list[tuple]:
    def tokenize_words(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize_words(text)
        widths = range(1, sampler.longest_run + 1)
        ngrams = (
            b" ".join(words[i : i + width])
            for width in widths
            for i in range(len(words) - width + 1)
        )
        return [zlib.crc32(ngram) % sampler.buckets for ngram in ngrams]

    def add_gumbel_noise(doc_id: int, weight: int) -> int:
        uniform = (
            int(hashlib.sha256(f"{sampler.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
            + 0.5
        ) / 2**32
        return weight + math.floor(-1000 * math.log(-math.log(uniform)))

    features = [hash_ngrams(text) for _, text in rows]
    raw_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + sampler.buckets
    target_total = target_counts.total() + sampler.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }

    report, candidates = [], []
    for (doc_id, text), buckets in zip(rows, features, strict=True):
        weight = sum(map(log_ratios.get, buckets))
        report.append(
            [
                doc_id,
                len(buckets),
                weight,
                None if doc_id is None else add_gumbel_noise(doc_id, weight),
                None,
            ]
        )
        if doc_id is not None and len(tokenize_words(text)) >= sampler.min_words:
            candidates.append(report[-1])
    candidates.sort(key=lambda row: (-row[3], row[0], row[1]))
    for rank, row in enumerate(
        candidates[: math.floor(sampler.share * len(candidates))], 1
    ):
        row[4] = rank
    return list(map(tuple, report))


def test_query_matches_brute_force(spark, data_dir):
    rows = to_tuples(read_sample_table(data_dir, "documents"), "doc_id", "text")
    expected = compute_expected_report(
        rows,
        read_sample_table(data_dir, "benchmark")["text"].to_pylist(),
        ImportanceResampler(),
    )
    assert_same_rows(
        to_tuples(queries.benchmark_like_documents(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("sampler", "target"),
    [
        (
            ImportanceResampler(Fraction(1, 3)),
            [generate_prose("target", 500, ("ka", "lo")), None, ""],
        ),
        (
            ImportanceResampler(
                Fraction(1), min_words=0, longest_run=5, buckets=97, seed=1
            ),
            [],
        ),
    ],
)
def test_edge_cases_match_brute_force(spark, sampler, target):
    rows = [
        (n, generate_prose(n, n % 40)) for n in range(-5, 60)
    ] + make_edge_case_rows()
    rows += [
        (100 + size, f"A {'Ü' * size} b_{'z' * size}\x7fc")
        for size in (12, 23, 24, 25, 32, 63, 64, 2048, 4096)
    ]
    report_df = sampler.draw(
        make_documents_df(spark, rows),
        make_documents_df(spark, list(enumerate(target))),
    )
    assert_same_rows(
        to_tuples(report_df, *REPORT_COLUMNS),
        compute_expected_report(rows, target, sampler),
    )


def test_duplicates_at_cutoff_do_not_exceed_sample_size(spark):
    corpus = make_documents_df(spark, [(7, "one two")] * 5)
    report_df = ImportanceResampler(Fraction(2, 5), min_words=1).draw(corpus, corpus)
    assert_same_rows(
        to_tuples(report_df, "rank"), [(1,), (2,), (None,), (None,), (None,)]
    )


def test_samples_documents_similar_to_target_and_preserves_columns(spark):
    corpus = make_documents_df(
        spark,
        [
            (n, generate_prose(n, 60, ("zu", "vo") if n % 10 else ("ka", "lo")))
            for n in range(50)
        ],
    )
    target_df = make_documents_df(
        spark, [(1, generate_prose("target", 3000, ("ka", "lo")))]
    )
    sampled_df = ImportanceResampler(Fraction(1, 10)).keep_drawn(corpus, target_df)
    assert sampled_df.columns == corpus.columns
    assert sorted(to_tuples(sampled_df, "doc_id")) == [(0,), (10,), (20,), (30,), (40,)]


def test_empty_tables(spark):
    assert (
        ImportanceResampler()
        .draw(make_documents_df(spark, []), make_documents_df(spark, []))
        .collect()
        == []
    )


@pytest.mark.parametrize("k", [1, 333, 600])
def test_selection_breaks_ties_and_prunes_at_least_a_quarter_per_pass(spark, k):
    rng = random.Random(k)
    keys = sorted(
        (rng.choice([-(2**63), 0, 0, 5, 2**63 - 1]), rng.randint(-200, 200))
        for _ in range(600)
    )
    skewed_dfs = [
        make_df(spark, "a bigint, b bigint", partition).coalesce(1)
        for partition in (keys[:7], keys[7:20], keys[20:])
    ]
    with patch.object(
        selection, "_weighted_median", wraps=selection._weighted_median
    ) as median_spy:
        assert (
            selection.kth_least(
                skewed_dfs[0].union(skewed_dfs[1]).union(skewed_dfs[2]), k
            )
            == keys[k - 1]
        )
    remaining_counts = [
        sum(candidate.size for candidate in call.args[0])
        for call in median_spy.call_args_list
    ]
    assert all(
        4 * after <= 3 * before
        for before, after in zip(remaining_counts, remaining_counts[1:])
    )
