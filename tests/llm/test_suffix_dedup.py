import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulbook.llm import queries, suffix_dedup
from haulbook.llm.loser_tree import merge_runs
from haulbook.llm.suffix_dedup import remove_duplicate_spans
from haulbook.llm.suffix_runs import SortKeyLayout
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    to_tuples,
)


def compute_expected_dedup(rows: list[tuple], width: int = 100) -> list[tuple]:
    """Deduplicate by brute force, returning the document ID, removed spans and retained bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if (window := data[offset : offset + width]) in seen:
                removal_mask[offset : offset + width] = b"\x01" * width
            seen.add(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\x01+", removal_mask)
        ]
        results[doc_id, text] = spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
    return [(row[0], *results[row]) for row in rows]


def generate_overlapping_texts(count: int, width: int) -> list[tuple]:
    """Generate documents from fragments of earlier ones, with fragment lengths near the minimum duplicate length."""
    rng = random.Random(width)
    texts = [generate_prose(0, 200), "ab" * 400, "\x00" * 300, "abc" * 50 + "é" * 200]
    for n in range(count):
        suffixes = [text[rng.randrange(len(text)) :] for text in rng.sample(texts, 4)]
        fragments = [suffix[: rng.randint(width - 9, 2 * width)] for suffix in suffixes]
        texts.append(rng.choice(["", "x", generate_prose(n, 3)]).join(fragments))
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@given(
    st.lists(
        st.lists(st.text("\x00ab", min_size=4, max_size=4).map(str.encode)).map(sorted),
        max_size=9,
    )
)
def test_loser_tree_merges_runs_and_reports_common_prefix_lengths(runs):
    def to_lcp_entries(strings: list[bytes]) -> list[tuple]:
        return [
            (len(commonprefix([prev, curr])), curr, 0)
            for prev, curr in pairwise([b"", *strings])
        ]

    assert list(
        merge_runs([iter(to_lcp_entries(run)) for run in runs])
    ) == to_lcp_entries(sorted(sum(runs, [])))


def test_query_matches_brute_force(spark, data_dir):
    rows = to_tuples(read_sample_table(data_dir, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, compute_expected_dedup(rows), strict=True
        )
    ]
    assert_same_rows(to_tuples(queries.repeated_passages(spark, data_dir)), expected)


@pytest.mark.parametrize(
    ("width", "plan"), [(100, {}), (33, {"bucket_bytes": 40_000, "fan_out": 3})]
)
def test_edge_cases_match_brute_force_with_single_or_multiple_shuffles(
    spark, width, plan
):
    rows = generate_overlapping_texts(300, width) + make_edge_case_rows()
    deduped_df = remove_duplicate_spans(
        make_documents_df(spark, rows).repartition(3), width, **plan
    )
    assert_same_rows(
        to_tuples(deduped_df, "doc_id", "removed", "kept"),
        compute_expected_dedup(rows, width),
    )


def test_doc_id_tie_keeps_passage_in_text_with_lower_hash(spark):
    documents_df = make_documents_df(
        spark,
        [(n, f"{prefix}{generate_prose(n, 40)}") for n in range(8) for prefix in "ab"],
    )
    sorted_rows = sorted(
        to_tuples(
            remove_duplicate_spans(documents_df),
            "doc_id",
            "xxhash64(text)",
            "size(removed)",
        )
    )
    assert [span_count for *_, span_count in sorted_rows] == [0, 1] * 8


def test_skewed_passage_with_many_continuations_is_partitioned_by_window(spark):
    passage = generate_prose("shared", 30)
    rows = [
        (n, f"{generate_prose(n, 6)} {passage} {generate_prose(-n, 6)}")
        for n in range(3000)
    ]
    hot_key_results = []
    find_hot_keys = suffix_dedup._crowded_cores
    with patch.object(
        suffix_dedup,
        "_crowded_cores",
        lambda *args: hot_key_results.append(find_hot_keys(*args))
        or hot_key_results[0],
    ):
        deduped_df = remove_duplicate_spans(
            make_documents_df(spark, rows), bucket_bytes=30_000, fan_out=6
        )
    assert len(hot_key_results[0]) > 0
    assert_same_rows(
        to_tuples(deduped_df, "doc_id", "removed", "kept"), compute_expected_dedup(rows)
    )


@pytest.mark.parametrize(
    ("gigabytes", "waves"), [(1, 1), (30, 2), (3_000, 2), (100_000, 3)]
)
def test_sort_plan_allocates_enough_buckets_for_input_size(spark, gigabytes, waves):
    total_bytes = gigabytes * 10**9
    bucket_bytes = suffix_dedup.BUCKET_BYTES
    with patch.object(suffix_dedup, "_crowded_cores"):
        sort_plan = suffix_dedup._SuffixSort.plan(
            make_documents_df(spark, []),
            SortKeyLayout(100),
            total_bytes,
            bucket_bytes,
            suffix_dedup.FAN_OUT,
        )
    assert sort_plan.exchanges == waves
    assert sort_plan.fan <= suffix_dedup.FAN_OUT
    assert (
        total_bytes <= waves * sort_plan.fan**waves * bucket_bytes < 1.1 * total_bytes
    )


def test_empty_table(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []
