from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import pytest

from haulbook.llm import mixing, queries
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    to_tuples,
)
from tests.support import LARGE_DATA_CONF, make_df, settings


def test_every_source_is_within_one_document_of_target_size(spark, data_dir):
    by_source = defaultdict(list)
    for _, size, source_size, target, sampled_size, copies in to_tuples(
        queries.source_mix(spark, data_dir)
    ):
        assert (
            sampled_size == copies * size
            and abs(copies - target / source_size) < 1
            and copies <= 2
        )
        by_source[source_size, target].append((size, sampled_size))
    assert sum(target for _, target in by_source) == pytest.approx(
        1.5 * sum(size for size, _ in by_source)
    )
    for (source_size, target), rows in by_source.items():
        sizes, sampled_sizes = zip(*rows, strict=True)
        assert sum(sizes) == source_size and abs(sum(sampled_sizes) - target) <= max(
            sizes
        )


def test_copy_counts_match_systematic_sampling_per_source(spark):
    corpus = make_documents_df(
        spark, [(n, "w " * (n % 9), None, "abc"[n % 7 % 3]) for n in range(200)]
    )
    hash_exprs = "xxhash64(0, doc_id)", "pmod(xxhash64(0, source), 1000000000)"
    plan_rows = sorted(
        to_tuples(
            queries.mix_plan(corpus),
            "source",
            "size",
            *hash_exprs,
            "target / source_size",
            "copies"
        )
    )
    running_totals = {}
    for source, size, _, offset, rate, copies in plan_rows:
        previous_total = running_totals.get(source, Fraction(offset, 10**9))
        running_totals[source] = previous_total + Fraction(rate) * (size > 0)
        assert copies == floor(running_totals[source]) - floor(previous_total)


def test_redistributes_excess_from_capped_sources(spark):
    # Weights 3, 1, 2, 3 split a 1,500-word budget. "B" is capped first, and null only after B's excess is redistributed.
    sizes = {"B": 20, "a": 400, "é": 300, None: 280}
    corpus = make_documents_df(
        spark,
        [
            (n, "w " * size, None, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    targets = dict(to_tuples(queries.mix_plan(corpus), "source", "target"))
    assert targets == pytest.approx({"B": 40, "a": 300, "é": 600, None: 560})


def test_edge_case_plan_is_independent_of_partitioning_and_matches_output(spark):
    rows = [
        (n, "word " * (n % 7), None, "hot" if n % 3 else "cold") for n in range(300)
    ] + make_edge_case_rows()
    corpus = make_documents_df(
        spark, rows + rows[:30] + [(500, "unweighted", None, "other")]
    )
    weights_df = make_df(
        spark, "source string, weight bigint", [("hot", 1), ("cold", 1), (None, 200)]
    )

    def build_plan(df):
        sizes_df = mixing.compute_document_sizes(df)
        return mixing.plan_copies(
            sizes_df, mixing.source_targets(sizes_df, weights_df, 1.5, 2), seed=5
        )

    plan_df = build_plan(corpus)
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "5"}):
        assert_same_rows(
            to_tuples(build_plan(corpus.repartition(3))), to_tuples(plan_df)
        )

    expected = Counter()
    for doc_id, size, copies in to_tuples(plan_df, "doc_id", "size", "copies"):
        assert copies == 0 or (size > 0 and doc_id != 500)
        expected[doc_id] += copies
    replicated_df = mixing.replicate_documents(corpus, plan_df)
    assert replicated_df.columns == corpus.columns
    copies = to_tuples(replicated_df, "doc_id", "hash(text)", "copy")
    assert Counter(doc_id for doc_id, *_ in copies) == +expected and len(
        set(copies)
    ) == len(copies)


def test_replication_shuffles_texts_once(spark, data_dir, capsys):
    corpus = queries.read_table(spark, data_dir, "documents")
    mixing.replicate_documents(
        corpus,
        mixing.compute_document_sizes(corpus).selectExpr("*", "size % 3 AS copies"),
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        mixing.replicate_documents(empty_df, queries.mix_plan(empty_df)).collect() == []
    )
