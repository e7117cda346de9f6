import random
import re

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import queries
from haulbook.llm.decontamination import drop_contaminated, find_contamination
from haulbook.llm.sql_definitions import BENCHMARK_OVERLAP
from haulbook.llm.texts import NOT_WHITESPACE, Texts
from haulbook.llm.window_screen import Screen
from haulbook.llm.wu_manber import WordString
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    to_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_table, connect_duckdb, make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
FORCE_JOIN_OPTIONS = {"index_bytes": 0}


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    item_ids_by_ngram = {}
    for item_id, item in items:
        item = tokenize_words(item)
        for start in range(max(len(item) - 12, 1) if item else 0):
            item_ids_by_ngram.setdefault(item[start : start + 13], set()).add(item_id)
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for width in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - width + 1):
            if item_ids := item_ids_by_ngram.get(words[start : start + width]):
                matched_positions.update(range(start, start + width))
                matched_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(BENCHMARK_OVERLAP).to_arrow_table()
    assert_same_table(queries.benchmark_overlap(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "limits",
    [{}, FORCE_JOIN_OPTIONS, FORCE_JOIN_OPTIONS | {"screen_bytes": 4}],
    ids=["broadcast", "joined", "saturated"],
)
def test_matches_brute_force_on_edge_cases(spark, limits):
    rng = random.Random(1)
    shared_prefix = generate_prose("template", 15)
    items = [
        (n, f"{shared_prefix} {generate_prose(n, rng.randint(1, 30))}")
        for n in range(8, 20)
    ]
    items += [
        (1, "Kalo"),
        (2, "MI ten"),
        (2, "ur ur ur"),
        (None, "bra bra"),
        (3, None),
        (4, "?!"),
        (5, "a " * 20),
    ]
    rows = make_edge_case_rows() + [
        (100, "a " * 12),
        (101, "A, " * 500),
        (102, "ur ur"),
        (103, "ur"),
    ]
    for n in range(60):
        excerpt = rng.choice(items[:12])[1].split()[rng.randint(0, 20) :][
            : rng.randint(10, 30)
        ]
        rows.append(
            (
                n,
                " ".join(
                    [generate_prose(-n, rng.randint(1, 400))] * (n % 3) + excerpt
                ).replace("k", "K"),
            )
        )

    benchmark_df = with_conflicting_columns(make_df(spark, BENCHMARK_SCHEMA, items))
    result_df = find_contamination(
        make_documents_df(spark, rows), benchmark_df, **limits
    )
    actual = to_tuples(result_df.select("doc_id", "contamination.*").drop("spans"))
    assert_same_rows(
        actual,
        [
            (doc_id, *compute_expected_contamination(text, items))
            for doc_id, text in rows
        ],
    )


def test_join_path_matches_default_and_scans_corpus_twice(spark, data_dir, at_scale):
    corpus_df, benchmark_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    joined_df = find_contamination(
        corpus_df.mapInArrow(count_rows, corpus_df.schema),
        benchmark_df,
        **FORCE_JOIN_OPTIONS,
    )
    expected = to_tuples(
        find_contamination(corpus_df, benchmark_df), "doc_id", "contamination"
    )
    assert_same_rows(to_tuples(joined_df, "doc_id", "contamination"), expected)
    assert any(report["spans"] for _, report in expected)
    assert rows_read.value == 2 * len(expected)


@pytest.mark.parametrize("width", [1, 13, 300])
def test_screen_has_no_false_negatives_and_few_false_positives(width):
    def make_numbered_words(start: int) -> WordString:
        texts = Texts.of(pa.array([" ".join(map(str, range(start, start + 5000)))]))
        return WordString(texts.data, texts.runs(NOT_WHITESPACE))

    screen = Screen.empty(8 * 5000)
    pattern_starts = np.arange(0, 5000 - width, 7)
    screen.add(make_numbered_words(0), pattern_starts, width)
    assert set(pattern_starts) <= set(screen.passing(make_numbered_words(0), width))
    assert len(screen.passing(make_numbered_words(5000), width)) <= 5


def test_span_offsets_are_relative_to_document(spark):
    corpus_df = make_documents_df(
        spark, [(1, "nothing here at all"), (2, "Été: the Answer, again")]
    ).coalesce(1)
    result_df = find_contamination(
        corpus_df, make_df(spark, BENCHMARK_SCHEMA, [(7, "the answer")])
    ).where("doc_id = 2")
    assert to_tuples(result_df, "inline(contamination.spans)") == [(1, 3, 7, 17)]


def test_drops_documents_at_five_percent_word_overlap(spark):
    corpus_df = make_documents_df(
        spark, [(1, "secret " + "x " * 19), (2, "secret " + "x " * 20), (3, None)]
    )
    clean_df = drop_contaminated(
        corpus_df, make_df(spark, BENCHMARK_SCHEMA, [(1, "secret")])
    )
    assert clean_df.columns == corpus_df.columns and sorted(
        to_tuples(clean_df, "doc_id")
    ) == [(2,), (3,)]


@pytest.mark.parametrize(
    "limits", [{}, FORCE_JOIN_OPTIONS], ids=["broadcast", "joined"]
)
def test_empty_tables(spark, limits):
    for items in ([], [(1, "?!")]):
        assert (
            drop_contaminated(
                make_documents_df(spark, [(1, "text")]),
                make_df(spark, BENCHMARK_SCHEMA, items),
                **limits,
            ).count()
            == 1
        )
    assert (
        drop_contaminated(
            make_documents_df(spark, []),
            make_df(spark, BENCHMARK_SCHEMA, [(1, "text")]),
            **limits,
        ).count()
        == 0
    )
