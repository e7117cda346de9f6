"""Distributed n-gram counting that shuffles compressed blocks instead of one Spark row per n-gram.

Each task pre-aggregates its counts before the shuffle, and n-grams are partitioned by the hash of all their words.
As a result, neither a frequent n-gram nor a frequent context causes partition skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from haulbook.llm.hash_arrays import HashArrays
from haulbook.llm.row_batches import map_batches, to_rows
from haulbook.llm.texts import GOLDEN_RATIO, changes, mix64
from haulbook.sources.scratch import materialize

_BLOCKS_SCHEMA = "target int, size int, data binary"
_MIN_HASH_BITS = 12


def ngram_hashes(words: Sequence[np.ndarray]) -> np.ndarray:
    """Return one hash per n-gram, given an array of word ids for each position."""
    hashes = np.zeros(len(words[0]), np.uint64)
    for word_ids in words:
        hashes += word_ids
        hashes *= GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    return mix64(hashes)


def downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


@dataclass(frozen=True)
class Sightings:
    """A columnar batch of occurrence counts (`times`), keyed by n-gram and role.

    Role 0 counts the n-gram itself. Role `c` counts it as the context of a longer n-gram whose count is `c`.
    `words` holds an array of word ids for each position. All arrays use the smallest unsigned dtype that fits.
    """

    words: Sequence[np.ndarray]
    roles: np.ndarray
    times: np.ndarray

    @classmethod
    def once(
        cls, words: Sequence[np.ndarray], roles: np.ndarray | None = None
    ) -> "Sightings":
        counts = np.ones(len(words[0]), np.uint8)
        return cls(words, counts - 1 if roles is None else downcast(roles), counts)

    @classmethod
    def of_columns(cls, columns: Iterable[np.ndarray]) -> "Sightings":
        *words, roles, counts = columns
        return cls(words, roles, counts)

    @classmethod
    def joined(cls, batches: Iterable["Sightings"]) -> "Sightings":
        return cls.of_columns(
            map(np.concatenate, zip(*(batch.columns for batch in batches), strict=True))
        )

    @property
    def columns(self) -> list[np.ndarray]:
        return [*self.words, self.roles, self.times]

    def __len__(self) -> int:
        return len(self.times)

    def summed_in(self, order: np.ndarray) -> tuple["Sightings", np.ndarray]:
        """Reorder rows by `order` and sum the counts of adjacent rows with equal keys.

        Returns the aggregated batch and the start index of each run in the reordered rows.
        """
        *keys, counts = (column.take(order) for column in self.columns)
        starts = np.flatnonzero(reduce(np.logical_or, map(changes, keys)))
        return (
            Sightings.of_columns(
                [
                    *(key.take(starts) for key in keys),
                    downcast(_run_sums(counts, starts)),
                ]
            ),
            starts,
        )


@dataclass(frozen=True)
class NgramCounter:
    """Shuffles and aggregates n-grams of a given `order` into the shards of `table`.

    Each task buffers about `capacity` n-grams and writes to at most `fan_out` partitions, which keeps blocks large
    enough to compress. With more shards than that, the shuffle runs in multiple stages with partial aggregation at
    each. The shards are then written in one sequential pass per stage, so disk usage stays at that of a single stage.
    """

    table: HashArrays
    order: int
    capacity: int
    fan_out: int

    def send(
        self,
        df: DataFrame,
        sight: Callable[[Iterator[pa.RecordBatch]], Iterable[Sightings]],
    ) -> DataFrame:
        """Extract n-grams from each partition with `sight` and pack them into blocks for the first shuffle stage."""
        return self._addressed(df, sight, self._spans[0])

    def gather(
        self, input_blocks: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Shuffle `input_blocks` into one partition per shard and apply `transform` to the result."""
        first_span, *remaining_spans = self._spans
        if not remaining_spans:
            return transform(self._exchanged(input_blocks, first_span, "true"))
        results = []
        for pass_idx in range(len(self._spans)):
            pass_filter = f"target DIV {first_span} % {len(self._spans)} = {pass_idx}"
            blocks = self._exchanged(input_blocks, first_span, pass_filter)
            for span in remaining_spans:
                blocks = self._exchanged(
                    self._addressed(blocks, self._receive, span), span, pass_filter
                )
            results.append(materialize(transform(blocks)))
        return reduce(DataFrame.union, results)

    def store(
        self, blocks: Iterator[pa.RecordBatch]
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Aggregate and write this task's shard. Return the word ids and counts of n-grams with a nonzero count.

        The table's first column is the n-gram count. Any further columns are context statistics: the sum of the
        counts of the n-gram's continuations, and how many of those counts are 1, 2 and greater. A task that receives
        no blocks belongs to another pass and does not write its shard.
        """
        ngrams = Sightings.once([np.zeros(0, np.uint8)] * self.order)
        if (first_batch := next(filter(len, blocks), None)) is None:
            return ngrams.words, ngrams.times
        for batch in self._receive(chain([first_batch], blocks)):
            ngrams = Sightings.joined(
                [
                    ngrams.summed_in(
                        _argsort_hashes(ngram_hashes(ngrams.columns[:-1]))[0]
                    )[0],
                    batch,
                ]
            )
        order, hashes = _argsort_hashes(ngram_hashes(ngrams.words))
        starts = np.flatnonzero(changes(hashes))
        roles = ngrams.roles.take(order)
        counts = ngrams.times.take(order)
        weights = [
            roles == 0,
            roles.astype(np.uint64),
            roles == 1,
            roles == 2,
            roles > 2,
        ][: self.table.columns]
        totals = [downcast(_run_sums(counts * weight, starts)) for weight in weights]
        self.table.write_shard(
            TaskContext.get().partitionId(), hashes.take(starts), totals
        )

        nonzero_indices = np.flatnonzero(totals[0])
        row_indices = order.take(starts.take(nonzero_indices))
        return [word_ids.take(row_indices) for word_ids in ngrams.words], totals[
            0
        ].take(nonzero_indices)

    def _receive(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[Sightings]:
        buffer, num_buffered = [], 0
        for _, size, data in to_rows(blocks):
            if size:
                buffer.append(_unpack_block(size, data, self.order + 2))
                num_buffered += size
            if num_buffered >= 2 * self.capacity:
                yield Sightings.joined(buffer)
                buffer, num_buffered = [], 0
        if buffer:
            yield Sightings.joined(buffer)

    @property
    def _spans(self) -> list[int]:
        """The number of partitions that a shard's n-grams are spread across after each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.table.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _addressed(
        self, df: DataFrame, sight: Callable[..., Iterable[Sightings]], span: int
    ) -> DataFrame:
        """Assign each n-gram to one of the `span` partitions in the range that contains its shard.

        Routing depends only on the n-gram and the source partition, so a retried task emits the same counts.
        """

        def assign_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            partition_offset = TaskContext.get().partitionId() % span
            for ngrams in filter(len, sight(batches)):
                hashes = ngram_hashes(ngrams.words)
                for group, size, data in _pack_blocks(
                    ngrams, hashes, self.table.shard_of(hashes) // span
                ):
                    yield group * span + partition_offset, size, data

        return map_batches(df, assign_partitions, _BLOCKS_SCHEMA)

    def _exchanged(self, blocks: DataFrame, span: int, pass_filter: str) -> DataFrame:
        num_partitions = -(-self.table.shards // span) * span
        # Send an empty block to every partition in this pass so that shards without n-grams are still written.
        empty_blocks = blocks.sparkSession.range(
            0, num_partitions, numPartitions=1
        ).selectExpr("int(id)", "0", "X''")
        return (
            blocks.union(empty_blocks)
            .where(pass_filter)
            .repartitionById(num_partitions, "target")
        )


def _pack_blocks(
    ngrams: Sightings, hashes: np.ndarray, groups: np.ndarray
) -> Iterator[tuple[int, int, bytes]]:
    """Yield one compressed block per group.

    Rows are sorted by first word id so that column can be delta-encoded. Each byte plane is compressed separately.
    """
    # Pack group, first word, hash and row index into one integer key so a single sort also yields the permutation.
    index_bits = len(ngrams).bit_length()
    group_shift = 63 - int(groups.max()).bit_length()
    word_bits = min(
        int(ngrams.words[0].max()).bit_length(),
        group_shift - index_bits - _MIN_HASH_BITS,
    )
    keys = (
        (hashes + ngrams.roles * GOLDEN_RATIO)
        >> 64 - group_shift + word_bits + index_bits
        << index_bits
    )
    keys |= np.arange(len(ngrams), dtype=np.uint64)
    keys |= (
        ngrams.words[0] & np.uint64((1 << word_bits) - 1)
    ) << group_shift - word_bits
    keys |= groups.astype(np.uint64) << group_shift
    keys.sort()
    aggregated, run_starts = ngrams.summed_in(
        (keys & (1 << index_bits) - 1).view(np.int64)
    )

    groups = keys.take(run_starts) >> group_shift
    starts, (first_word_ids, *other_columns) = (
        np.flatnonzero(changes(groups)),
        aggregated.columns,
    )
    deltas = first_word_ids - np.roll(first_word_ids, 1)
    deltas[starts] = first_word_ids[starts]
    widths = [
        (int(column.max()).bit_length() + 7) // 8
        for column in (deltas | first_word_ids, *other_columns)
    ]
    columns = zip((deltas, *other_columns), widths, strict=True)
    planes = [
        (column >> 8 * byte_idx).astype(np.uint8)
        for column, width in columns
        for byte_idx in range(width)
    ]

    codec = pa.Codec("zstd", 1)
    ends = [*starts[1:].tolist(), len(aggregated)]
    for group, start, end in zip(
        groups[starts].tolist(), starts.tolist(), ends, strict=True
    ):
        frames = (codec.compress(plane[start:end], asbytes=True) for plane in planes)
        yield group, end - start, bytes(widths) + b"".join(frames)


def _unpack_block(size: int, data: bytes, n_cols: int) -> Sightings:
    widths = data[:n_cols]
    planes = iter(
        np.frombuffer(
            pa.decompress(data[n_cols:], size * sum(widths), "zstd"), np.uint8
        ).reshape(-1, size)
    )

    def decode_column(width: int) -> np.ndarray:
        values = np.zeros(size, np.min_scalar_type(256**width - 1))
        for byte_idx, plane in enumerate(islice(planes, width)):
            values |= plane.astype(values.dtype) << 8 * byte_idx
        return values

    deltas, *other_columns = map(decode_column, widths)
    return Sightings.of_columns([deltas.cumsum(dtype=deltas.dtype), *other_columns])


def _run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum `values` over each run, from one index in `starts` up to the next."""
    return np.diff(
        values.cumsum(dtype=np.uint64).take(np.roll(starts, -1) - 1),
        prepend=np.uint64(0),
    )


def _argsort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted hashes.

    Packing each index into the low bits of its hash makes this faster than a plain `argsort`.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    nearly_sorted = hashes.take(order)
    correction = np.argsort(nearly_sorted, kind="stable")
    return order.take(correction), nearly_sorted.take(correction)
