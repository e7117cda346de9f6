"""The prefilter stage of a Wu-Manber search, for pattern sets too large to fit in one task's memory.

A `Screen` consists of a shift table and a Bloom filter of the non-empty pattern buckets. Both have a fixed size and
are shared by patterns of all widths. Hash collisions can cause false positives, but never false negatives.
Screens for different patterns can be merged element-wise, so each task builds its own.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulbook.llm.row_batches import map_batches, map_rows
from haulbook.llm.texts import mix64
from haulbook.llm.wu_manber import (
    BLOCK_WORDS,
    WordString,
    split_into_batches,
    find_candidate_starts,
)

_MAX_SHIFT = 255
_BITS_PER_BUCKET = 4
_SEGMENT_BYTES = 1 << 16
_SEGMENT_SCHEMA = "table string, start bigint, slots binary"
_MERGE_FUNCTIONS = {"shifts": np.minimum, "occupied": np.bitwise_or}

PatternBatch = tuple[WordString, np.ndarray, int]
"""The source words, the word indices at which patterns start, and the pattern width."""


@dataclass(frozen=True)
class Screen:
    shifts: np.ndarray
    occupied: np.ndarray

    @classmethod
    def empty(cls, size_bytes: int) -> "Screen":
        """Create a screen that matches nothing. The shift table takes a quarter of its `size_bytes`."""
        shift_table_size = max(size_bytes // 4, 1)
        return cls(
            np.full(shift_table_size, _MAX_SHIFT, np.uint8),
            np.zeros(3 * shift_table_size, np.uint8),
        )

    @classmethod
    def build(
        cls,
        df: DataFrame,
        extract_patterns: Callable[[pa.RecordBatch], Iterable[PatternBatch]],
        size_bytes: int,
    ) -> "Screen":
        """Build a screen for all patterns in `df`. Only the merged `size_bytes` bytes are collected to the driver."""

        def build_partial_screen(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            partial_screen = cls.empty(size_bytes)
            for batch in batches:
                for pattern_batch in extract_patterns(batch):
                    partial_screen.add(*pattern_batch)
            return partial_screen._segments()

        segments = map_batches(df, build_partial_screen, _SEGMENT_SCHEMA).repartition(
            "table", "start"
        )
        screen = cls.empty(size_bytes)
        for row in map_rows(
            segments.sortWithinPartitions("table", "start"),
            _merge_segments,
            _SEGMENT_SCHEMA,
        ).toLocalIterator():
            getattr(screen, row.table)[row.start : row.start + len(row.slots)] = (
                np.frombuffer(row.slots, np.uint8)
            )
        return screen

    def add(self, source: WordString, starts: np.ndarray, width: int) -> None:
        block_size = min(BLOCK_WORDS, width)
        for offset in range(
            max(width - block_size - _MAX_SHIFT, 0), width - block_size + 1
        ):
            slots = self._slots(source.hash_blocks(starts + offset, block_size), width)
            self.shifts[slots] = np.minimum(
                self.shifts[slots], width - block_size - offset
            )
        for byte_indices, bit_masks in self._bits(bucket_keys(source, starts, width)):
            np.bitwise_or.at(self.occupied, byte_indices, bit_masks)

    def passing(self, text: WordString, width: int) -> np.ndarray:
        """Return the word indices at which a pattern of this `width` may start."""

        def get_shifts(suffix_hashes: np.ndarray) -> np.ndarray:
            max_shift = min(width - min(BLOCK_WORDS, width) + 1, _MAX_SHIFT)
            return np.minimum(self.shifts[self._slots(suffix_hashes, width)], max_shift)

        def filter_by_bucket(starts: np.ndarray) -> np.ndarray:
            probes = self._bits(bucket_keys(text, starts, width))
            return starts[
                np.all(
                    [
                        self.occupied[byte_indices] & bit_masks
                        for byte_indices, bit_masks in probes
                    ],
                    axis=0,
                )
            ]

        return np.concatenate(
            [
                filter_by_bucket(batch)
                for batch in split_into_batches(
                    find_candidate_starts(text, width, get_shifts)
                )
            ]
        )

    def _slots(self, block_hashes: np.ndarray, width: int) -> np.ndarray:
        return (block_hashes + np.uint64(width)) % np.uint64(len(self.shifts))

    def _bits(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = keys.view(np.uint64)
        for _ in range(_BITS_PER_BUCKET):
            keys = mix64(keys)
            yield keys % np.uint64(len(self.occupied)), np.uint8(1) << (
                keys >> np.uint64(61)
            ).astype(np.uint8)

    def _segments(self) -> Iterator[tuple]:
        for table in _MERGE_FUNCTIONS:
            slots = getattr(self, table)
            for start in range(0, len(slots), _SEGMENT_BYTES):
                yield table, start, slots[start : start + _SEGMENT_BYTES].tobytes()


def bucket_keys(words: WordString, starts: np.ndarray, width: int) -> np.ndarray:
    """Pack the suffix block hash (high 32 bits) with a hash of all words, so common suffixes do not skew buckets."""
    block_size = min(BLOCK_WORDS, width)
    half_bits = np.uint64(32)
    keys = (
        words.hash_blocks(starts + width - block_size, block_size) << half_bits
        | words.hash_blocks(starts, width) >> half_bits
    )
    return keys.view(np.int64)


def _merge_segments(segments: Iterable[tuple]) -> Iterator[tuple]:
    for (table, start), group in groupby(segments, itemgetter(0, 1)):
        merged = reduce(
            _MERGE_FUNCTIONS[table],
            (np.frombuffer(slots, np.uint8) for *_, slots in group),
        )
        yield table, start, merged.tobytes()
