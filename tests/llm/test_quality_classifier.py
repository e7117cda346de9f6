import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from haulbook.llm import queries
from haulbook.llm.additive_model import BoostingParams, fit_additive_model
from haulbook.llm.quality_classifier import (
    filter_by_quality_score,
    quality_score,
    train_quality_model,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    to_tuples,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, quality bigint"


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic prose corrupted with uppercase letters and exclamation marks."""
    return generate_prose(seed, 80).upper().replace(" ", "!! ")


def test_classifies_held_out_documents_accurately(spark, data_dir):
    labels = dict(to_tuples(read_sample_table(data_dir, "labels"), "doc_id", "quality"))
    scored_rows = to_tuples(queries.quality_scores(spark, data_dir))
    assert len(scored_rows) == read_sample_table(data_dir, "documents").num_rows
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in scored_rows
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(60)]
    corpus = pa.table(
        {
            "doc_id": range(60),
            "text": [
                generate_corrupted_text(n) if n % 2 else generate_prose(n, 80)
                for n in range(60)
            ],
        }
    )

    def train_and_score(dir_name: str, labels: list[int]) -> list[tuple]:
        (tmp_path / dir_name).mkdir()
        pq.write_table(corpus, tmp_path / dir_name / "documents.parquet")
        pq.write_table(
            pa.table({"doc_id": range(60), "quality": labels}),
            tmp_path / dir_name / "labels.parquet",
        )
        return sorted(
            to_tuples(queries.quality_scores(spark, str(tmp_path / dir_name)))
        )

    baseline = train_and_score("honest", [n % 2 for n in range(60)])
    assert [(row[1], row[3]) for row in baseline] == [
        (held_out[n], n % 2) for n in range(60)
    ]
    assert (
        train_and_score("flipped", [n % 2 ^ held_out[n] for n in range(60)]) == baseline
    )


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0.3) ^ (features[:, 3] > -0.2)).astype(float)

    def compute_accuracy(params: BoostingParams) -> float:
        model = fit_additive_model(features[:3000], labels[:3000], params)
        assert [term.features for term in model.terms[4:]] == [(1, 3)] * params.pairs
        return np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:])

    assert (
        compute_accuracy(BoostingParams(pairs=0)) < 0.7
        and compute_accuracy(BoostingParams(pairs=1)) > 0.9
    )


def test_learns_quality_from_labels_and_scores_edge_cases(spark):
    rows = [
        (n, generate_corrupted_text(n) if n % 2 else generate_prose(n, 80))
        for n in range(80)
    ]
    corpus = make_documents_df(spark, rows + make_edge_case_rows())
    edge_case_labels = [(None, 1), (3, None), (5, 1), (777, 0)]
    model = train_quality_model(
        corpus,
        make_df(
            spark, LABEL_SCHEMA, [(n, n % 2) for n in range(60)] + edge_case_labels
        ),
        40,
    )

    scores = to_tuples(corpus.select("doc_id", quality_score(model)))
    assert len(scores) == len(rows + make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9000] == dict(scores)[9001]
    filtered_df = filter_by_quality_score(corpus, model)
    assert filtered_df.columns == corpus.columns
    assert sorted(to_tuples(filtered_df.where("doc_id < 80"), "doc_id")) == [
        (n,) for n in range(1, 80, 2)
    ]


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(
        make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert to_tuples(
        make_documents_df(spark, [(1, "text")]).select(quality_score(model))
    ) == [(0.5,)]
    assert (
        filter_by_quality_score(
            make_documents_df(spark, [(1, "text")]), model, pass_mark=0.5
        ).count()
        == 1
    )
    assert filter_by_quality_score(make_documents_df(spark, []), model).count() == 0
