"""Mine (anchor, positive, hard negative) training triplets for retrieval models.

Anchors and candidate rows are partitioned into blocks. Each task computes exact scores (see `residue_products`) for
one tile, a pair of blocks, and emits only the top k per anchor, so the score matrix is never shuffled. The first pass
over the tiles finds the positives, whose scores define the ranges in which the second pass searches for negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
)

from haulbook.llm.residue_products import Residues, select_primes
from haulbook.operators.joins import lookup
from haulbook.sources.scratch import materialize

_NO_SCORE = np.iinfo(np.int64).min
_SCORES_PER_BATCH = 1 << 17
_MIN_ANCHORS_PER_BATCH = 16
_MIN_SCORES_PER_TASK = 1 << 18

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_TRIPLET_COLUMNS = (
    "anchor_id",
    "positive_id",
    "negative_id",
    "positive_score",
    "negative_score",
)

MatchBatches = Iterator[tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class NegativeMiner:
    """Mines hard negatives from `embeddings` (vec_id, embedding, label), quantizing components as floor(x * `scale`).

    Rows are ranked by descending inner product with the anchor, with ties broken by ascending id. An anchor's
    positives are the top `positives` other rows with the same label. For each positive, the negatives are the top
    `negatives` rows with a different label that score between `floor` and `ceiling` times its score, inclusive.
    Rows above the ceiling are likely mislabeled positives. A positive that scores below 0 has no negatives.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated
    by id, keeping the smallest (label, vector). Shorter vectors, including empty ones, are zero-padded.
    Other columns are ignored, and empty input returns no triplets. Scores that overflow 64 bits raise an error.

    Each block holds about `block_bytes` of vector data.
    """

    positives: int = 5
    negatives: int = 3
    floor: Fraction = Fraction(50, 100)
    ceiling: Fraction = Fraction(95, 100)
    scale: int = 256
    block_bytes: int = 32 << 20

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Return triplets: `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id` and both scores."""
        rows = materialize(self._quantized(embeddings, is_anchor))
        anchors = rows.where("is_anchor")
        grid = _Grid.over(rows, self.block_bytes)

        candidates = grid.search(anchors, rows, self._best_positives, _POSITIVE_COLUMNS)
        by_anchor = _top_k_per_group(
            candidates, ["anchor_id"], "positive", self.positives
        ).groupBy(col("anchor_id").alias("id"))
        positive_lists = by_anchor.agg(
            collect_list(struct("positive_id", "positive_score")).alias("positives")
        )
        anchors_with_positives = materialize(
            lookup(anchors, materialize(positive_lists), ["id"], "inner")
        )

        triplets = grid.search(
            anchors_with_positives, rows, self._best_negatives, _TRIPLET_COLUMNS
        )
        ranked = _top_k_per_group(
            triplets, ["anchor_id", "positive_id"], "negative", self.negatives
        )
        return ranked.select(*_TRIPLET_COLUMNS[:2], "rank", *_TRIPLET_COLUMNS[2:])

    def _quantized(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        is_finite = forall(
            "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
        )
        valid_rows = embeddings.where(
            col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
        )
        vector = transform(
            "embedding", lambda x: F.floor(x.cast("double") * self.scale)
        )
        row = struct("label", vector.alias("vector"), is_anchor.alias("is_anchor"))
        deduplicated = valid_rows.groupBy(col("vec_id").cast("long").alias("id")).agg(
            F.min(row).alias("row")
        )
        return deduplicated.select("id", "row.*")

    def _best_positives(self, tile: "_Tile") -> MatchBatches:
        for batch in tile.anchor_slices():
            labels = tile.anchor_labels[batch]
            ids = tile.anchor_ids[batch]
            row_idx = np.flatnonzero(
                (labels[0] <= tile.row_labels) & (tile.row_labels <= labels[-1])
            )
            scores = tile.anchor_vectors[batch].inner_products(
                tile.row_vectors[row_idx]
            )
            scores[
                (labels[:, None] != tile.row_labels[row_idx])
                | (ids[:, None] == tile.row_ids[row_idx])
            ] = _NO_SCORE
            for anchor_idx, top_idx, top_scores in _pop_top_k(
                scores, self.positives, _NO_SCORE + 1
            ):
                yield ids[anchor_idx], tile.row_ids[row_idx[top_idx]], top_scores

    def _best_negatives(self, tile: "_Tile") -> MatchBatches:
        positive_lists = tile.anchors["positives"].combine_chunks()
        counts = positive_lists.value_lengths().to_numpy()
        # Pad missing positives with a score of -1, which gives them an empty score range.
        positive_ids, positive_scores = (
            _pad_to_matrix(field.to_numpy(), counts, self.positives, -1)
            for field in positive_lists.flatten().flatten()
        )
        min_scores = -_scale_and_floor(-positive_scores, self.floor)
        max_scores = _scale_and_floor(positive_scores, self.ceiling)
        for batch in tile.anchor_slices():
            scores = tile.anchor_vectors[batch].inner_products(tile.row_vectors)
            scores[tile.anchor_labels[batch, None] == tile.row_labels] = _NO_SCORE
            for i in range(self.positives):
                masked_scores = np.where(
                    scores <= max_scores[batch, i, None], scores, _NO_SCORE
                )
                for anchor_idx, top_idx, top_scores in _pop_top_k(
                    masked_scores, self.negatives, min_scores[batch, i]
                ):
                    idx = batch.start + anchor_idx, i
                    yield tile.anchor_ids[idx[0]], positive_ids[idx], tile.row_ids[
                        top_idx
                    ], positive_scores[idx], top_scores


@dataclass(frozen=True)
class _Grid:
    """Grid of anchor and row blocks, hash-partitioned by id to stay balanced regardless of label or vector skew."""

    anchor_blocks: int
    row_blocks: int

    @classmethod
    def over(cls, rows: DataFrame, block_bytes: int) -> "_Grid":
        n_rows, n_anchors, max_dim = rows.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(vector))"
        ).first()
        rows_per_block = max(block_bytes // (8 * (max_dim or 1)), 1)
        anchor_blocks = max(ceil(n_anchors / rows_per_block), 1)
        n_tasks = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            n_rows * n_anchors // _MIN_SCORES_PER_TASK,
        )
        return cls(
            anchor_blocks,
            max(ceil(n_rows / rows_per_block), ceil(n_tasks / anchor_blocks), 1),
        )

    def search(
        self,
        anchors: DataFrame,
        rows: DataFrame,
        match_fn: Callable[["_Tile"], MatchBatches],
        columns: tuple[str, ...],
    ) -> DataFrame:
        """Apply `match_fn` to every (anchor block, row block) pair and return the combined results."""
        schema = pa.schema(dict.fromkeys(columns, pa.int64()))

        def search_tile(table: pa.Table) -> pa.Table:
            tile = _Tile(
                table.filter(pc.field("asks")), table.filter(~pc.field("asks"))
            )
            return pa.Table.from_batches(
                (pa.record_batch(list(arrays), schema) for arrays in match_fn(tile)),
                schema,
            )

        def assign_tiles(df: DataFrame, is_anchor: bool) -> DataFrame:
            names = (
                ("anchor_block", "row_block")
                if is_anchor
                else ("row_block", "anchor_block")
            )
            n_blocks, n_replicas = (
                (self.anchor_blocks, self.row_blocks)
                if is_anchor
                else (self.row_blocks, self.anchor_blocks)
            )
            block_ids = pmod(F.hash("id"), n_blocks), explode(
                sequence(lit(0), lit(n_replicas - 1))
            )
            return df.withColumns(
                {"asks": lit(is_anchor), **dict(zip(names, block_ids, strict=True))}
            )

        combined = assign_tiles(anchors, True).unionByName(
            assign_tiles(rows, False), allowMissingColumns=True
        )
        tiled = combined.withColumn(
            "tile", col("anchor_block") * self.row_blocks + col("row_block")
        )
        tiles = tiled.repartitionById(
            self.anchor_blocks * self.row_blocks, "tile"
        ).groupBy("tile")
        ddl = ", ".join(f"{name} bigint" for name in columns)
        return tiles.applyInArrow(lambda tile: search_tile(tile).combine_chunks(), ddl)


class _Tile:
    """Anchors sorted by label and rows sorted by id, with labels encoded as integers and vectors as residues."""

    def __init__(self, anchors: pa.Table, rows: pa.Table):
        self.anchors = anchors.sort_by("label")
        rows = rows.sort_by("id")
        self.anchor_ids = self.anchors["id"].to_numpy()
        self.row_ids = rows["id"].to_numpy()

        combined = pa.concat_tables([self.anchors, rows])
        labels = pc.rank(combined["label"], tiebreaker="dense").to_numpy()
        self.anchor_labels, self.row_labels = np.split(labels, [len(anchors)])

        vector_lists = combined["vector"].combine_chunks()
        lengths = vector_lists.value_lengths().to_numpy()
        vectors = np.split(
            _pad_to_matrix(
                vector_lists.flatten().to_numpy(), lengths, lengths.max(), 0
            ),
            [len(anchors)],
        )
        primes = select_primes(*vectors)
        self.anchor_vectors, self.row_vectors = (
            Residues.of(matrix, primes) for matrix in vectors
        )

    def anchor_slices(self) -> Iterator[slice]:
        batch_size = max(
            _SCORES_PER_BATCH // max(len(self.row_ids), 1), _MIN_ANCHORS_PER_BATCH
        )
        return (
            slice(start, start + batch_size)
            for start in range(0, len(self.anchor_ids), batch_size)
        )


def _pop_top_k(scores: np.ndarray, k: int, min_score: np.ndarray | int) -> MatchBatches:
    """Pop each row's top `k` scores in place, leftmost first on ties. Yield (rows, columns, values) >= `min_score`."""
    row_idx = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        col_idx = scores.argmax(axis=1)
        top_scores = scores[row_idx, col_idx]
        scores[row_idx, col_idx] = _NO_SCORE
        meets_threshold = top_scores >= min_score
        yield row_idx[meets_threshold], col_idx[meets_threshold], top_scores[
            meets_threshold
        ]


def _top_k_per_group(
    df: DataFrame, group_cols: list[str], prefix: str, k: int
) -> DataFrame:
    window_spec = Window.partitionBy(*group_cols).orderBy(
        desc(f"{prefix}_score"), f"{prefix}_id"
    )
    return df.withColumn("rank", row_number().over(window_spec)).where(col("rank") <= k)


def _pad_to_matrix(
    values: np.ndarray, lengths: np.ndarray, width: int, fill_value: int
) -> np.ndarray:
    matrix = np.full((len(lengths), width), fill_value, np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _scale_and_floor(scores: np.ndarray, factor: Fraction) -> np.ndarray:
    return (scores.astype(object) * factor.numerator // factor.denominator).astype(
        np.int64
    )
