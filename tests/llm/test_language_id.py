import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haulbook.llm import queries
from haulbook.llm.chain_crf import forward_backward
from haulbook.llm.language_id import identify_languages, train_tagger
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    to_tuples,
)

# Synthetic languages. The first two share the word "no".
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "no"),
    "bb": ("tür", "sch", "ein", "no"),
    "cc": ("да", "нет", "про", "ско"),
}


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((5, 3))
    transition_counts = np.zeros((3, 3))
    for path in product(range(3), repeat=5):
        weight = np.exp(
            scores[range(5), path].sum()
            + sum(transitions[step] for step in pairwise(path))
        )
        marginals[range(5), path] += weight
        np.add.at(transition_counts, (path[:-1], path[1:]), weight)

    posterior = forward_backward(
        np.tile(scores, (50, 1)), transitions, np.arange(250) % 5 == 0
    )
    assert posterior.marginals() == pytest.approx(
        np.tile(marginals / marginals[0].sum(), (50, 1)), abs=1e-5
    )
    assert posterior.expected_transitions() == pytest.approx(
        50 * transition_counts / marginals[0].sum(), rel=1e-4
    )


def test_evidence_propagates_across_sequence_chunks():
    scores = np.zeros((1000, 2))
    scores[0, 0] = 30
    marginals = forward_backward(
        scores, np.log([[0.999, 0.001], [0.001, 0.999]]), np.arange(1000) == 0
    ).marginals()
    assert marginals[:, 0] == pytest.approx(
        0.5 + 0.5 * 0.998 ** np.arange(1000), abs=1e-4
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    expected_langs = dict(
        to_tuples(read_sample_table(data_dir, "documents"), "doc_id", "lang")
    )
    predictions = to_tuples(
        queries.document_languages(spark, data_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(expected_langs) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert (
        np.mean(
            [
                lang == expected_langs[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )


def test_code_switched_and_edge_case_texts(spark):
    examples = [
        (n, generate_prose(n, 100, syllables), lang)
        for n in range(10)
        for lang, syllables in SYLLABLES.items()
    ]
    model = train_tagger(
        make_documents_df(
            spark,
            [*examples, *make_edge_case_rows(), (50, "123", "zz"), (51, None, "zz")],
        )
    )
    assert model.languages == ("aa", "bb", "cc")

    segments = [
        "kalo mika no lomi mimi",
        "türsch no einsch schtür",
        "ДАНЕТ проско скода нетпро дада пропро",
    ]
    long_mixed_text = (
        generate_prose(1, 5_000, SYLLABLES["aa"])
        + " "
        + generate_prose(2, 30_000, SYLLABLES["bb"])
    )
    rows = [(1, " ".join(segments)), (2, long_mixed_text), *make_edge_case_rows()]
    predictions = to_tuples(
        identify_languages(make_documents_df(spark, rows), model), "doc_id", "language"
    )
    assert len(predictions) == len(rows)

    by_id = dict(predictions)
    spans = [
        (span["lang"], rows[0][1][span["start"] : span["end"]])
        for span in by_id[1]["spans"]
    ]
    assert spans == list(zip(SYLLABLES, segments, strict=True))
    assert (by_id[1]["lang"], by_id[1]["score"]) == (
        "cc",
        pytest.approx(6 / 15, abs=0.02),
    )
    assert by_id[2]["lang"] == "bb"
    assert [by_id[n] for n in range(9000, 9006)] == [
        {"lang": "und", "score": 0, "spans": []}
    ] * 6
    assert by_id[9006]["lang"] in model.languages


def test_learns_language_from_few_distinct_texts_with_long_numeric_padding(spark):
    padding = "12 345 " * 2000
    duplicate_rows = [
        (n, f"{padding}{generate_prose(n % 2, 30, SYLLABLES['cc'])} {padding}", "cc")
        for n in range(600)
    ]
    distinct_rows = [
        (n, generate_prose(n, 40, SYLLABLES["aa"]), "aa") for n in range(600, 640)
    ]
    model = train_tagger(
        make_documents_df(spark, duplicate_rows + distinct_rows),
        examples_per_language=5,
    )
    unseen_rows = [
        (1, generate_prose("new", 20, SYLLABLES["cc"])),
        (2, generate_prose("new", 20, SYLLABLES["aa"])),
    ]
    assert to_tuples(
        identify_languages(make_documents_df(spark, unseen_rows), model),
        "language.lang",
    ) == [("cc",), ("aa",)]


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(40)]
    langs = ["aa", "bb"] * 20
    columns = {
        "doc_id": range(40),
        "text": [
            generate_prose(n, 30, SYLLABLES[lang]) for n, lang in enumerate(langs)
        ],
    }

    def train_and_predict(dir_name: str, labels: list[str]) -> list[tuple]:
        (tmp_path / dir_name).mkdir()
        pq.write_table(
            pa.table(columns | {"lang": labels}),
            tmp_path / dir_name / "documents.parquet",
        )
        return sorted(
            to_tuples(queries.document_languages(spark, str(tmp_path / dir_name)))
        )

    baseline = train_and_predict("honest", langs)
    assert [row[1:3] for row in baseline] == list(zip(held_out, langs, strict=True))
    assert (
        train_and_predict(
            "mislabelled",
            [
                "zz" if is_held_out else lang
                for is_held_out, lang in zip(held_out, langs)
            ],
        )
        == baseline
    )


def test_breaks_language_ties_alphabetically(spark):
    untrained_model = train_tagger(
        make_documents_df(spark, [(1, "one", "bb"), (2, "two", "aa")]), steps=0
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "three words here")]), untrained_model
    )
    assert to_tuples(predictions_df, "language.lang", "language.score") == [("aa", 0.5)]


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    model = train_tagger(make_documents_df(spark, []))
    assert to_tuples(
        identify_languages(make_documents_df(spark, [(1, "words")]), model),
        "language.lang",
    ) == [("und",)]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
