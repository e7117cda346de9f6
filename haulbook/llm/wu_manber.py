"""Word-level multi-pattern search (Wu and Manber, 1994).

A cursor hashes the last block of words in its window. The shift table gives how far it can skip before any
pattern could end. When the shift is zero, patterns with matching suffix and prefix blocks are compared with the
text byte by byte. The scan is vectorized: many cursors advance at once, each over its own range of words (a lane).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from haulbook.llm.texts import (
    GOLDEN_RATIO,
    Runs,
    SpanHasher,
    mix64,
    concat_ranges,
    sum_segments,
)

BLOCK_WORDS = 3
_LANE_WORDS = 96
_SLOTS_PER_BLOCK = 8
_COMPARE_BATCH_SIZE = 8192


class WordString:
    """The word sequence of a batch of texts. Words are hashed lazily, only when a cursor reads them."""

    def __init__(self, data: bytes, words: Runs):
        self.data, self.words = data, words
        self._hasher = SpanHasher(data)

    def __reduce__(self) -> tuple:
        return type(self), (self.data, self.words)

    def hash_blocks(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the window of `width` words at each word index in `starts`."""
        indices = (starts + np.arange(width)[:, None]).ravel()
        combined = np.zeros(len(starts), np.uint64)
        for hashes in self._hasher(
            self.words.starts[indices], self.words.ends[indices]
        ).reshape(width, -1):
            combined = combined * GOLDEN_RATIO + hashes
        return mix64(combined)

    def equals(
        self,
        starts: np.ndarray,
        other: "WordString",
        other_starts: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Check whether the `width` words at each of `starts` exactly match the corresponding words in `other`."""
        indices, other_indices = (
            (base[:, None] + np.arange(width)).ravel()
            for base in (starts, other_starts)
        )
        lengths = self.words.ends[indices] - self.words.starts[indices]
        same_length = (
            lengths
            == other.words.ends[other_indices] - other.words.starts[other_indices]
        )
        lengths = lengths * same_length
        mismatches = self._spell(indices, lengths) != other._spell(
            other_indices, lengths
        )
        bounds = np.concatenate([[0], np.cumsum(lengths)])[::width]
        return same_length.reshape(-1, width).all(axis=1) & (
            sum_segments(mismatches, bounds) == 0
        )

    def spellings(self, starts: np.ndarray, width: int) -> pa.Array:
        """Return the bytes of the `width` words at each of `starts`, with a space after each word."""
        indices = (starts[:, None] + np.arange(width)).ravel()
        lengths = self.words.ends[indices] - self.words.starts[indices]
        window_bytes = np.insert(
            self._spell(indices, lengths), np.cumsum(lengths), ord(" ")
        )
        offsets = np.concatenate([[0], np.cumsum(lengths + 1)[width - 1 :: width]])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(window_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )

    def _spell(self, indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.words.starts[indices], lengths)
        ]


@dataclass(frozen=True)
class Patterns:
    """Compiled patterns of the same `width`, each identified by the index of its first word in `source`."""

    source: WordString
    width: int
    shifts: np.ndarray
    bucket_keys: np.ndarray
    firsts: np.ndarray

    @classmethod
    def compile(cls, source: WordString, starts: np.ndarray, width: int) -> "Patterns":
        block_size = min(BLOCK_WORDS, width)
        max_shift = width - block_size + 1
        block_shifts = np.full(
            len(source.words), max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            block_shifts[starts + offset] = width - block_size - offset
        indices = np.flatnonzero(block_shifts < max_shift)
        shifts = np.full(
            max(_SLOTS_PER_BLOCK * len(indices), 1 << 16), max_shift, block_shifts.dtype
        )
        np.minimum.at(
            shifts,
            source.hash_blocks(indices, block_size) % np.uint64(len(shifts)),
            block_shifts[indices],
        )

        keys = _bucket_keys(source, starts, width)
        order = np.argsort(keys)
        return cls(source, width, shifts, keys[order], starts[order])

    def search(self, text: WordString) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and pattern id of every match that lies within a single text."""
        starts = find_candidate_starts(
            text,
            self.width,
            lambda hashes: self.shifts[hashes % np.uint64(len(self.shifts))],
        )
        keys = _bucket_keys(text, starts, self.width)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        bucket_sizes = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        pattern_ids = self.firsts[concat_ranges(bucket_starts, bucket_sizes)]

        is_match = np.zeros(len(starts), bool)
        for batch_start in range(0, len(starts), _COMPARE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _COMPARE_BATCH_SIZE)
            is_match[batch] = text.equals(
                starts[batch], self.source, pattern_ids[batch], self.width
            )
        return starts[is_match], pattern_ids[is_match]


def find_candidate_starts(
    text: WordString, width: int, get_shifts: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find the start indices of `width`-word windows that lie within a single text and end in a zero-shift block."""
    block_size = min(BLOCK_WORDS, width)
    num_windows = len(text.words) - width + 1
    cursors = np.arange(0, num_windows, _LANE_WORDS)
    lane_ends = np.minimum(cursors + _LANE_WORDS, num_windows)
    candidates = [cursors[:0]]
    while len(cursors):
        shifts = get_shifts(text.hash_blocks(cursors + width - block_size, block_size))
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < lane_ends
        cursors = cursors[is_active]
        lane_ends = lane_ends[is_active]
    starts = np.concatenate(candidates)
    return starts[
        starts + width
        <= text.words.first[np.searchsorted(text.words.first, starts, "right")]
    ]


def split_into_batches(starts: np.ndarray) -> list[np.ndarray]:
    """Split `starts` into one or more batches, each small enough to hash or extract all its windows at once."""
    return np.split(
        starts, range(_COMPARE_BATCH_SIZE, len(starts), _COMPARE_BATCH_SIZE)
    )


def _bucket_keys(words: WordString, starts: np.ndarray, width: int) -> np.ndarray:
    """Pack the suffix block hash (the bucket) into the high 32 bits and the prefix block hash into the low 32."""
    block_size = min(BLOCK_WORDS, width)
    half_bits = np.uint64(32)
    return (
        words.hash_blocks(starts + width - block_size, block_size) << half_bits
        | words.hash_blocks(starts, block_size) >> half_bits
    )
