import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulbook.llm import queries
from haulbook.llm.jaccard_join import JaccardJoin
from haulbook.llm.parity_sketch import (
    block_keys,
    max_symmetric_difference,
    shingle_sets,
    meets_exact_jaccard,
    spanning_links,
    spare_key_count,
)
from haulbook.llm.sql_definitions import NEAR_DUPLICATE_GROUPS
from haulbook.llm.texts import Texts
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    to_tuples,
)
from tests.support import assert_same_table, connect_duckdb


def compute_expected_clusters(rows: list[tuple], join: JaccardJoin) -> list[tuple]:
    def extract_shingles(text: str | None) -> frozenset:
        words = (text or "").encode().lower().split()
        width = join.shingle_words
        return frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        )

    doc_shingles = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, a), (right_id, b) in combinations(
        [entry for entry in doc_shingles if entry[0] is not None and entry[1]], 2
    ):
        if labels[left_id] != labels[right_id] and (
            overlap := len(a & b)
        ) >= join.threshold * (len(a) + len(b) - overlap):
            new_label, old_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: new_label if label == old_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in doc_shingles
    ]


def generate_near_duplicates(count: int) -> list[tuple]:
    """Generate documents by applying random word edits to earlier ones, so that many pairs are near the threshold."""
    rng = random.Random(count)
    texts = [
        generate_prose(n, word_count).split()
        for n, word_count in enumerate([1, 3, 8, 12, 20, 36, 68, 68, 130])
    ]
    for n in range(count):
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 1)] = [
                f"W{n % 40}"
            ] * rng.randint(0, 1)
        texts.append(words)
    return [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(-999, 999), len(texts)), texts)
    ]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_shared_blocking_keys_exceed_spare_key_count_at_threshold(threshold):
    rng = np.random.default_rng(0)
    for overlap in [*range(1, 140), 1000, 1024, 1025]:
        max_difference = max_symmetric_difference(overlap, threshold)
        hashes = rng.integers(0, 2**64, overlap + max_difference, np.uint64)
        for exclusive_count in {0, max_difference // 2}:
            smaller = np.sort(hashes[: overlap + exclusive_count])
            larger = np.sort(hashes[exclusive_count:])
            band, keys = list(block_keys(smaller, threshold))[-1]
            assert len(
                set(keys) & set(dict(block_keys(larger, threshold))[band])
            ) > spare_key_count(band, threshold)


def test_byte_and_length_differences_do_not_cancel_in_shingle_hash():
    words = [bytes.fromhex("777d6c7f217b61"), bytes.fromhex("6201220068012a62")]
    left, right = shingle_sets(Texts.of(pa.array(words)), 5)
    assert left.tolist() != right.tolist()


def test_hash_collisions_do_not_link_different_texts():
    colliding_hashes = [np.array([7], np.uint64)] * 3
    assert spanning_links(
        colliding_hashes, [b"one", b"other", b" ONE"], [1, 2, 3], 5, Fraction(4, 5)
    ) == {(3, 1)}


@given(
    *[st.text("aAé\x1c  \n\x0b").map("{}a".format)] * 2,
    st.integers(1, 3),
    st.fractions(Fraction(1, 9), 1),
)
def test_exact_jaccard_check_matches_brute_force(left, right, width, threshold):
    is_linked = (
        compute_expected_clusters(
            [(1, left), (2, right)], JaccardJoin(threshold, width)
        )[1][2]
        == 1
    )
    assert (
        meets_exact_jaccard(left.encode(), right.encode(), width, threshold)
        == is_linked
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_table(
        queries.near_duplicate_groups(spark, data_dir).toArrow(), expected
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(tile_bytes=12_000),
        JaccardJoin(Fraction(3, 5), 2, tile_bytes=30_000),
    ],
)
def test_edge_cases_match_brute_force_across_tile_sizes(spark, join):
    rows = (
        generate_near_duplicates(500)
        + make_edge_case_rows()
        + [
            (9100, generate_prose("same id", 70).upper()),
            (None, generate_prose("twice", 80)),
        ]
    )
    assert_same_rows(
        to_tuples(join.label(make_documents_df(spark, rows))),
        compute_expected_clusters(rows, join),
    )


def test_deduplicates_large_cluster_and_keeps_documents_sharing_a_passage(
    spark, at_scale
):
    original = generate_prose("original", 100)
    passage = generate_prose("passage", 70)
    duplicate_rows = [(n, f"{original} v{n % 500}") for n in range(1500)]
    shared_passage_rows = [
        (n, f"{passage} {generate_prose(n, 12)} #{n}") for n in range(2000, 3500)
    ]
    corpus = make_documents_df(
        spark, duplicate_rows + shared_passage_rows + make_edge_case_rows()
    )
    deduplicated_df = JaccardJoin().keep_one_per_group(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert_same_rows(
        to_tuples(deduplicated_df, "doc_id"),
        [(n,) for n in (0, *range(2000, 3500), *range(9000, 9009), None)],
    )


def test_revision_chain_forms_one_cluster_with_low_text_replication(spark):
    rng = random.Random(0)
    words = generate_prose("draft", 2000).split()
    rows = []
    for n in range(300):
        for position in rng.sample(range(2000), 3):
            words[position] = f"r{n}"
        rows.append((n, " ".join(words)))
    corpus = make_documents_df(spark, rows)
    original_method = JaccardJoin.neighbourhoods
    captured_dfs = []

    def capture_neighbourhoods(join: JaccardJoin, texts):
        captured_dfs.append(original_method(join, texts))
        return captured_dfs[-1]

    with patch.object(JaccardJoin, "neighbourhoods", capture_neighbourhoods):
        assert sorted(to_tuples(JaccardJoin().groups(corpus))) == [
            (n, 0) for n in range(300)
        ]
    assert to_tuples(captured_dfs[0], "avg(size(leaders))") < [(4,)]


def test_empty_table(spark):
    assert JaccardJoin().label(make_documents_df(spark, [])).collect() == []
