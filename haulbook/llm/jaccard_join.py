"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Documents are bucketed by size band and by blocks of their parity sketches; similar documents must share a block
   (see `parity_sketch`). Buckets with the same minimum id form a *neighbourhood*, so every similar pair falls in at
   least one neighbourhood. Heavily overlapping neighbourhoods are merged. Candidate pairs are never materialized.
2. Neighbourhoods are split into tiles of bounded size. A task verifies a tile and returns only a spanning forest.
3. Single-tile neighbourhoods need no more work. In larger ones, a few members are replicated to every tile, which
   connects a large group of duplicates. Documents outside that group that share enough shingles with other groups
   to reach the threshold are then verified against the whole neighbourhood, tile by tile, in a second pass.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from haulbook.llm.columns import row_hash, unique_column_name
from haulbook.llm.parity_sketch import (
    block_keys,
    shingle_sets,
    spanning_links,
    spare_key_count,
)
from haulbook.llm.row_batches import map_batches, to_rows
from haulbook.llm.texts import Texts, make_text_udf
from haulbook.operators.components import connected_components
from haulbook.operators.joins import lookup
from haulbook.sources.scratch import materialize

_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_COUNT = 4
_MAX_HOT_KEYS = 200_000
_MERGE_ROUNDS = 2
_MIN_WEIGHT = 4096
_SHARED_PART_OF_TILE = 16
_SECOND_TILE_FACTOR = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents (doc_id, text) whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace with A-Z lowercased. A shorter text
    is a single shingle. Null texts and texts without words match nothing. Rows with the same `doc_id` are one
    document, which can match on any of their texts. Rows with a null id belong to no group. The threshold is
    inclusive. Texts are never truncated, other columns are ignored, and empty input produces no groups.

    A tile holds about `tile_bytes` of text.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    tile_bytes: int = 1 << 20

    def label(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum id in its connected component)."""
        count_shingles = make_text_udf(
            lambda texts: pa.array(map(len, self._sets(texts)), pa.int64()), pa.int64()
        )
        shingle_counts = documents.select(
            "doc_id", count_shingles("text").alias("n_shingles")
        )
        labelled = lookup(shingle_counts, self.groups(documents), ["doc_id"])
        return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))

    def keep_one_per_group(self, documents: DataFrame) -> DataFrame:
        """Keep one full row for each group's minimum id. Null-id rows are dropped only as exact duplicates."""
        key_col, rank_col, dup_id_col = (
            unique_column_name(documents, name)
            for name in ("row_key", "row_rank", "copy_id")
        )
        duplicates = (
            self.groups(documents)
            .where("doc_id != component_id")
            .select(col("doc_id").alias(dup_id_col))
        )
        keyed = documents.withColumn(
            key_col, coalesce(col("doc_id").cast("long"), row_hash(documents))
        )
        canonical = keyed.join(
            duplicates.hint("merge"), col(key_col) == col(dup_id_col), "left_anti"
        )
        ranked = canonical.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(key_col).orderBy(row_hash(documents))),
        )
        return ranked.where(col(rank_col) == 1).drop(key_col, rank_col)

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `component_id` for documents that match at least one other document."""
        texts = documents.where("doc_id IS NOT NULL").selectExpr(
            "bigint(doc_id) AS doc_id", "text"
        )
        members = materialize(
            texts.join(self.neighbourhoods(texts).hint("merge"), "doc_id")
        )
        weight = greatest(octet_length("text"), lit(_MIN_WEIGHT)).alias("weight")
        memberships = members.select(
            "doc_id", "text", weight, explode("leaders").alias("leader")
        )
        tile_counts = memberships.groupBy("leader").agg(
            _required_tile_count(lit(True), self.tile_bytes).alias("tiles")
        )
        large_neighbourhoods = materialize(tile_counts.where("tiles > 1"))

        edges = materialize(
            self._verified(_assign_initial_tiles(memberships, large_neighbourhoods))
        )
        components = materialize(connected_components(edges))
        if not large_neighbourhoods.isEmpty():
            new_edges = materialize(
                self._verified(
                    self._second_tiles(memberships, large_neighbourhoods, components)
                )
            )
            if not new_edges.isEmpty():
                components = materialize(
                    connected_components(components.union(new_edges))
                )
        min_ids = components.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        labelled = lookup(components, min_ids, ["component"], "inner", spread_by="node")
        return labelled.selectExpr("node AS doc_id", "component_id")

    def neighbourhoods(self, texts: DataFrame) -> DataFrame:
        """Return the `leaders` of each `doc_id`'s neighbourhoods. Its text is later replicated once per leader.

        In a chain of small revisions, a text can have dozens of leaders. Neighbourhoods with the same minimum-hash
        member are therefore merged under that member, which leaves about three per text and loses no candidate pair.
        """
        doc_leaders = materialize(self._bucket_leaders(texts))
        for seed in range(_MERGE_ROUNDS):
            members = doc_leaders.select("doc_id", explode("leaders").alias("leader"))
            hubs = members.groupBy("leader").agg(
                min_by("doc_id", xxhash64(lit(seed), "doc_id")).alias("hub")
            )
            merged = lookup(
                members, materialize(hubs), ["leader"], "inner", spread_by="doc_id"
            )
            doc_leaders = materialize(
                merged.groupBy("doc_id").agg(collect_set("hub").alias("leaders"))
            )
        return doc_leaders

    def _bucket_leaders(self, texts: DataFrame) -> DataFrame:
        """Return the `leaders` of the buckets each document shares with others, excluding its largest buckets.

        Up to `_MAX_HOT_KEYS` hot keys and their leaders are taken from a sample, so rows with a hot key need not
        be shuffled to a single task. Sampling affects only how the work is distributed, never the final groups.
        """
        sample = self._keys(texts.sample(_SAMPLE_FRACTION, seed=0)).groupBy("key")
        hot_keys = sample.agg(
            count("*").alias("hot_count"), F.min("doc_id").alias("hot_leader")
        )
        hot_keys = (
            hot_keys.where(col("hot_count") >= _MIN_HOT_KEY_COUNT)
            .orderBy(desc("hot_count"))
            .limit(_MAX_HOT_KEYS)
        )

        bucket_window = Window.partitionBy(
            "key", when(col("hot_leader").isNotNull(), col("doc_id"))
        )
        bucket_size = coalesce(
            col("hot_count") / _SAMPLE_FRACTION, count("*").over(bucket_window)
        )
        leader = coalesce("hot_leader", F.min("doc_id").over(bucket_window))
        keys = self._keys(texts).join(broadcast(hot_keys), "key", "left")
        buckets = keys.select(
            "doc_id",
            "band",
            "key",
            bucket_size.alias("holders"),
            leader.alias("leader"),
        )

        size_rank = row_number().over(
            Window.partitionBy("doc_id", "band").orderBy(desc("holders"), "key")
        )
        spare_key_counts = lit(
            [spare_key_count(band, self.threshold) for band in range(31)]
        )
        ranked = (
            buckets.where("holders > 1")
            .repartition("doc_id")
            .withColumn("crowding", size_rank)
        )
        required_buckets = ranked.where(col("crowding") > spare_key_counts[col("band")])
        return required_buckets.groupBy("doc_id").agg(
            collect_set("leader").alias("leaders")
        )

    def _second_tiles(
        self,
        memberships: DataFrame,
        large_neighbourhoods: DataFrame,
        components: DataFrame,
    ) -> DataFrame:
        """Build second-pass tiles: per neighbourhood, pair each chunk outside the largest group with every chunk."""
        members = lookup(
            memberships,
            large_neighbourhoods,
            ["leader"],
            "left_semi",
            spread_by="doc_id",
        )
        members = lookup(members, components.toDF("doc_id", "group"), ["doc_id"])
        members = materialize(members.withColumn("group", coalesce("group", "doc_id")))
        candidates = materialize(
            lookup(members, self._could_link(members), ["doc_id"], "inner")
        )

        by_group = candidates.groupBy("leader", "group").agg(
            count("*").alias("size"), bool_or("close").alias("close")
        )
        unresolved = by_group.groupBy("leader").agg(
            F.max(struct("size", "group"))["group"].alias("main"),
            expr("count(*) > 1 AND bool_or(close) AS open"),
        )
        unresolved = unresolved.where("open").drop("open")
        candidates = lookup(
            candidates, unresolved, ["leader"], "inner", spread_by="doc_id"
        )

        is_outside_main = col("group") != col("main")
        capacity = _SECOND_TILE_FACTOR * self.tile_bytes
        chunk_counts = candidates.groupBy("leader").agg(
            _required_tile_count(is_outside_main, capacity).alias("strays"),
            _required_tile_count(~is_outside_main, capacity).alias("mains"),
        )
        chunked = lookup(
            candidates, chunk_counts, ["leader"], "inner", spread_by="doc_id"
        ).selectExpr(
            "*",
            "if(group != main, pmod(xxhash64(doc_id), strays), strays + pmod(xxhash64(doc_id), mains)) AS own",
            "explode(sequence(0L, strays - 1 + if(group != main, mains, 0))) AS other",
        )
        return chunked.withColumn(
            "tile", expr("greatest(own, other) * strays + least(own, other)")
        )

    def _could_link(self, members: DataFrame) -> DataFrame:
        """Return the documents that share enough shingles with other groups to possibly match one of them.

        Unshared shingles on both sides lower a pair's similarity, so at least one side must be `close`: it still
        meets the threshold when its own unshared shingles are counted twice.
        """
        shingle_udf = make_text_udf(self._shingle_lists, pa.list_(pa.int64()))
        distinct = members.select("doc_id", "group", "text").distinct()
        sets = distinct.select(
            "doc_id",
            "group",
            xxhash64("text").alias("variant"),
            shingle_udf("text").alias("set"),
        )
        doc_shingles = materialize(sets).selectExpr(
            "* EXCEPT (set)", "size(set) AS size", "explode(set) AS item"
        )
        shared = (
            doc_shingles.groupBy("item")
            .agg(expr("min(group) != max(group) AS common"))
            .where("common")
        )
        matched = lookup(
            doc_shingles,
            materialize(shared.select("item")),
            ["item"],
            "left_semi",
            spread_by="doc_id",
        )
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            matched.groupBy("doc_id", "variant", "size")
            .count()
            .where(f"count * {denominator} >= bigint(size) * {numerator}")
            .groupBy("doc_id")
            .agg(
                expr(
                    f"bool_or(count * {denominator} >= (2L * size - count) * {numerator}) AS close"
                )
            )
        )

    def _keys(self, texts: DataFrame) -> DataFrame:
        def emit_block_keys(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = iter(batch["doc_id"].to_pylist())
                for text_slice in Texts.slices(batch["text"]):
                    documents = zip(self._sets(text_slice), ids, strict=False)
                    rows = [
                        (doc_id, *band_keys)
                        for shingles, doc_id in documents
                        for band_keys in block_keys(shingles, self.threshold)
                    ]
                    if rows:
                        doc_ids, bands, keys = zip(*rows, strict=True)
                        counts = list(map(len, keys))
                        columns = (
                            np.repeat(doc_ids, counts),
                            np.repeat(np.int32(bands), counts),
                            np.concatenate(keys),
                        )
                        yield pa.record_batch(list(columns), ["doc_id", "band", "key"])

        return texts.mapInArrow(emit_block_keys, "doc_id bigint, band int, key bigint")

    def _verified(self, tiles: DataFrame) -> DataFrame:
        """Compare the texts within each tile and return edges between the groups that match."""

        def with_shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                sets = (
                    shingles
                    for text_slice in Texts.slices(batch["text"])
                    for shingles in self._sets(text_slice)
                )
                yield from (
                    (*row, shingles)
                    for row, shingles in zip(to_rows([batch]), sets, strict=True)
                )

        def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for _, tile in groupby(with_shingle_sets(batches), itemgetter(0, 1)):
                _, _, groups, texts, sets = zip(*tile, strict=True)
                yield from spanning_links(
                    sets, texts, groups, self.shingle_words, self.threshold
                )

        partitioned = tiles.selectExpr(
            "leader", "tile", "group", "binary(text) AS text"
        ).repartition("leader", "tile")
        return map_batches(
            partitioned.sortWithinPartitions("leader", "tile"),
            verify_tiles,
            "a bigint, b bigint",
        )

    def _sets(self, texts: Texts) -> list[np.ndarray]:
        return shingle_sets(texts, self.shingle_words)

    def _shingle_lists(self, texts: Texts) -> pa.Array:
        return pa.array(
            [shingles.view(np.int64) for shingles in self._sets(texts)],
            pa.list_(pa.int64()),
        )


def _required_tile_count(condition: Column, capacity: int) -> Column:
    """Return an aggregate of the tiles needed for rows matching `condition`. Two texts of any length fit one tile."""
    return least(
        ceil(F.sum(when(condition, col("weight"))) / capacity),
        ceil(count_if(condition) / 2),
    )


def _assign_initial_tiles(
    memberships: DataFrame, large_neighbourhoods: DataFrame
) -> DataFrame:
    """Assign each member to one tile of its neighbourhood, replicating the leader and a few others to every tile.

    Replication runs in two stages so that no single task has to emit rows for every tile of a huge neighbourhood.
    """
    members = lookup(
        memberships, large_neighbourhoods, ["leader"], spread_by="doc_id"
    ).fillna({"tiles": 1})
    is_shared = expr(
        f"tiles > 1 AND (doc_id = leader OR pmod(xxhash64(doc_id), {_SHARED_PART_OF_TILE} * tiles) = 0)"
    )
    replicated = (
        members.where(is_shared)
        .selectExpr(
            "*", "explode(sequence(0L, tiles - 1, ceil(sqrt(tiles)))) AS first_tile"
        )
        .repartition("doc_id", "first_tile")
        .withColumn(
            "tile",
            expr(
                "explode(sequence(first_tile, least(first_tile + ceil(sqrt(tiles)), tiles) - 1))"
            ),
        )
    )
    unreplicated = members.where(~is_shared).withColumn(
        "tile", expr("pmod(xxhash64(doc_id), tiles)")
    )
    return unreplicated.unionByName(replicated.drop("first_tile")).withColumn(
        "group", col("doc_id")
    )
