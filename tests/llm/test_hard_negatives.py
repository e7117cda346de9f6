import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from haulbook.llm.hard_negatives import NegativeMiner
from haulbook.llm.residue_products import PRIMES, Residues, select_primes
from tests.llm.corpus import (
    assert_same_rows,
    read_sample_table,
    to_tuples,
    with_conflicting_columns,
)

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return with_conflicting_columns(df).withColumns(
        dict.fromkeys(("id", "vector", "row", "tile"), lit("theirs"))
    )


def compute_expected_triplets(
    rows: list[tuple], miner: NegativeMiner, anchor_stride: int
) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = label, [math.floor(miner.scale * x) for x in vector]
            valid_rows[vec_id] = min(valid_rows.get(vec_id, row), row)

    triplets = []
    for anchor, (label, vector) in valid_rows.items():
        if anchor % anchor_stride:
            continue
        scores = {
            candidate: sum(x * y for x, y in zip(vector, row[1]))
            for candidate, row in valid_rows.items()
            if candidate != anchor
        }
        ranked = sorted(scores, key=lambda candidate: (-scores[candidate], candidate))
        for positive in [
            candidate for candidate in ranked if valid_rows[candidate][0] == label
        ][: miner.positives]:
            min_score, max_score = (
                miner.floor * scores[positive],
                miner.ceiling * scores[positive],
            )
            hard_negatives = [
                candidate
                for candidate in ranked
                if valid_rows[candidate][0] != label
                and min_score <= scores[candidate] <= max_score
            ]
            for rank, negative in enumerate(hard_negatives[: miner.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triplets


@pytest.mark.parametrize(
    ("largest", "width"),
    [(0, 3), (5, 0), (11, 1), (256, 64), (125, 3000), (2**27, 200)],
)
def test_inner_products_are_exact_across_magnitudes_and_dimensions(largest, width):
    rng = np.random.default_rng(width)
    extremes = np.full((2, width), largest) * [[1], [-1]]
    left, right = (
        np.vstack([extremes, rng.integers(-largest, largest + 1, (count, width))])
        for count in (20, 300)
    )
    primes = select_primes(left, right)
    assert (
        Residues.of(left, primes).inner_products(Residues.of(right, primes))
        == left @ right.T
    ).all()


def test_reconstructs_every_product_within_modulus_range():
    half_modulus = math.prod(PRIMES[:2]) // 2
    values = np.arange(-half_modulus, half_modulus + 1)[:, None]
    identity = Residues.of(np.ones((1, 1), np.int64), PRIMES[:2])
    assert (Residues.of(values, PRIMES[:2]).inner_products(identity) == values).all()


def test_rejects_scores_that_overflow_int64():
    with pytest.raises(OverflowError, match="scale"):
        select_primes(np.array([[2**32]]), np.array([[2**32]]))


def test_matches_brute_force_on_sample_table(spark, data_dir):
    rows = to_tuples(read_sample_table(data_dir, "embeddings"), *SCHEMA.names)
    triplets_df = NegativeMiner().mine(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), col("vec_id") % 50 == 0
    )
    assert [dtype for _, dtype in triplets_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        to_tuples(triplets_df), compute_expected_triplets(rows, NegativeMiner(), 50)
    )


@pytest.mark.parametrize(
    "miner",
    [
        NegativeMiner(),
        NegativeMiner(2, 4, Fraction(1, 3), Fraction(1), scale=2, block_bytes=2000),
    ],
)
def test_matches_brute_force_on_ties_and_edge_cases_regardless_of_tiling(spark, miner):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-3, 3) / 2 for _ in range(4)], rng.choice([0, 0, 1, 2]))
        for n in range(-60, 90)
    ]
    rows += [(n, [1.0, 0.5, 0.0, -1.0], n % 3) for n in range(100, 160)]
    rows += [
        (201, None, 1),
        (204, [1.0] * 4, None),
        (207, [1.0, None], 1),
        (None, [1.0] * 4, 1),
    ]
    rows += [
        (210, [math.nan, 1.0], 1),
        (213, [math.inf], 1),
        (216, [-math.inf], 0),
        (219, [], 2),
        (222, [1.5], 2),
    ]
    rows += [
        (225, [0.0] * 4, 1),
        (228, [1.0] * 4, 77),
        (231, [-0.001] * 5, 0),
        rows[0],
        (3, [9.0] * 4, 2),
    ]
    rows += [(234, [1.0] * 4, 88), (235, [-1.0] * 4, 88)]
    expected = compute_expected_triplets(rows, miner, 3)
    assert len(expected) > 300
    assert_same_rows(
        to_tuples(miner.mine(make_embeddings_df(spark, rows), col("vec_id") % 3 == 0)),
        expected,
    )


def test_score_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], 0),
        (1, [100.0], 0),
        *((score, [float(score)], 1) for score in (49, 50, 95, 96)),
    ]
    triplets_df = NegativeMiner(scale=1).mine(
        make_embeddings_df(spark, rows), col("vec_id") == 0
    )
    assert_same_rows(
        to_tuples(triplets_df), [(0, 1, 1, 95, 100, 95), (0, 1, 2, 50, 100, 50)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 1)]])
def test_returns_no_triplets_without_rows_or_anchors(spark, rows):
    assert (
        NegativeMiner()
        .mine(make_embeddings_df(spark, rows), col("vec_id") == 0)
        .collect()
        == []
    )
