"""Sorted runs of sampled suffixes: sampling, front coding, merging and duplicate span detection.

A *window* is any `width` consecutive bytes of a document. Each window selects an *anchor* (minimizer) in its first
three quarters based only on its content (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003), so identical
windows select the same offset, and many adjacent windows share an anchor. Only suffixes starting at anchors are
sorted. Each is truncated at the end of its last window and stores the preceding bytes back to the start of its first
window. Every window in the corpus is therefore contained in exactly one *record*, so no duplicate can be missed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from haulbook.llm.loser_tree import Entry, merge_runs
from haulbook.llm.texts import (
    GOLDEN_RATIO,
    SpanHasher,
    changes,
    merge_spans,
    mix64,
    concat_ranges,
)

POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("variant", "<i8"), ("anchor", "<i4")])
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("end", "<i4")]
)


@dataclass(frozen=True)
class SortKeyLayout:
    """Layout of a record's sort key: the suffix, the preceding bytes, and the minimum and maximum window offsets."""

    width: int

    def __post_init__(self) -> None:
        if not 32 <= self.width <= 340:
            raise ValueError("Repeats must be from 32 to 340 bytes long.")

    @property
    def offsets(self) -> int:
        """Exclusive upper bound on an anchor's offset from the start of its window."""
        return self.width - self.core + 1

    @property
    def core(self) -> int:
        """Length of the core: the bytes starting at an anchor that all of its windows contain."""
        return self.width // 4

    @property
    def key_bytes(self) -> int:
        return self.width + self.offsets + 1


@dataclass(frozen=True)
class Records:
    """Suffix records, with one zero-padded row in `keys` for each position in `places`."""

    layout: SortKeyLayout
    keys: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, rows: np.ndarray) -> "Records":
        return Records(self.layout, self.keys[rows], self.places[rows])

    @classmethod
    def concatenate(cls, parts: Sequence["Records"]) -> "Records":
        return cls(
            parts[0].layout,
            np.concatenate([p.keys for p in parts]),
            np.concatenate([p.places for p in parts]),
        )

    def hashes(self, length: int) -> np.ndarray:
        """Hash the first `length` bytes of each key."""
        padded = np.zeros((len(self), length + -length % 8), np.uint8)
        padded[:, :length] = self.keys[:, :length]
        hashes = np.zeros(len(self), np.uint64)
        for column in padded.view(np.uint64).T:
            hashes = mix64(hashes + column)
        return hashes

    def spans(
        self,
        min_offsets: np.ndarray | None = None,
        max_offsets: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the byte span covered by each record's windows, optionally limited to an inclusive offset range."""
        spans = np.empty(len(self), SPAN_DTYPE)
        spans["doc_id"], spans["variant"] = (
            self.places["doc_id"],
            self.places["variant"],
        )
        spans["start"] = self.places["anchor"] - (
            self.keys[:, -1] if max_offsets is None else max_offsets
        )
        spans["end"] = (
            self.places["anchor"]
            - (self.keys[:, -2] if min_offsets is None else min_offsets)
            + self.layout.width
        )
        return spans

    def windows(self) -> "Records":
        """Explode into one record per window, anchored at the window's start.

        These single-window records are flagged with a 1 in the unused bytes before the anchor.
        """
        width = self.layout.width
        min_offsets = self.keys[:, -2].astype(np.int64)
        counts = self.keys[:, -1] - min_offsets + 1
        record_indices = np.repeat(np.arange(len(self)), counts)
        offsets = concat_ranges(min_offsets, counts)
        context = np.hstack([self.keys[:, width:-2], self.keys[:, :width]])
        keys = np.zeros((len(record_indices), self.layout.key_bytes), np.uint8)
        positions = self.places[record_indices]
        keys[:, :width] = sliding_window_view(context, width, axis=1)[
            record_indices, self.layout.offsets - 1 - offsets
        ]
        keys[:, width] = 1
        positions["anchor"] -= offsets
        return Records(self.layout, keys, positions)

    def routes(self) -> np.ndarray:
        """Return a partitioning hash that is equal for all records sharing a window.

        The hash covers the core, or the whole window for flagged single-window records.
        """
        hashes = self.hashes(self.layout.core)
        is_exploded = (self.keys[:, -1] == 0) & (self.keys[:, self.layout.width] == 1)
        hashes[is_exploded] = self[is_exploded].hashes(self.layout.width)
        return hashes


def sample_suffixes(
    layout: SortKeyLayout, data: bytes, offsets: np.ndarray, documents: np.ndarray
) -> Records:
    """Build records for all windows in `data`. `documents` start at `offsets`, which may lie beyond either end."""
    width, lookback = layout.width, layout.offsets - 1
    window_anchors = _find_minimizers(layout, data)
    start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    is_boundary = np.append(changes(window_anchors), True)
    is_boundary[
        np.concatenate([offsets, start_limits]).clip(0, len(window_anchors))
    ] = True
    bounds = np.flatnonzero(is_boundary)
    doc_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_document = bounds[:-1] < start_limits[doc_indices]
    first_starts = bounds[:-1][in_document]
    last_starts = bounds[1:][in_document] - 1
    doc_indices = doc_indices[in_document]

    anchors = window_anchors[first_starts]
    min_offsets = (anchors - last_starts).astype(np.int16)
    max_offsets = (anchors - first_starts).astype(np.int16)
    context = sliding_window_view(
        np.frombuffer(bytes(lookback) + data + bytes(width), np.uint8), lookback + width
    )[anchors]
    keys = np.empty((len(anchors), layout.key_bytes), np.uint8)
    keys[:, :width] = context[:, lookback:] * (
        np.arange(width, dtype=np.int16) < width - min_offsets[:, None]
    )
    keys[:, width:-2] = context[:, :lookback] * (
        np.arange(lookback, 0, -1, dtype=np.int16) <= max_offsets[:, None]
    )
    keys[:, -2], keys[:, -1] = min_offsets, max_offsets
    positions = documents[doc_indices]
    positions["anchor"] = anchors - offsets[doc_indices]
    return Records(layout, keys, positions)


def _find_minimizers(layout: SortKeyLayout, data: bytes) -> np.ndarray:
    """Return, for each window, the leftmost of its first `layout.offsets` positions with the lowest 8-gram hash."""
    num_candidates = layout.offsets
    grams = SpanHasher(data).leading(slice(0, max(len(data) - layout.core + 1, 0)), 8)
    # Pack the hash and position into a positive double, as NumPy's minimum is faster on doubles than 64-bit integers.
    hash_bits = (
        grams * GOLDEN_RATIO >> np.uint64(35) | np.uint64(1 << 29)
    ) << np.uint64(32)
    minima = (hash_bits | np.arange(len(grams), dtype=np.uint64)).view(np.float64)
    num_covered = 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        num_covered = num_covered + step
    return minima.view(np.int64).astype(np.int32)


@dataclass(frozen=True)
class Run:
    """A sorted run of `records`.

    `shared` holds the length of each record's longest common prefix (LCP) with the previous record, and `repeats`
    holds the duplicate spans found so far.
    """

    records: Records
    shared: np.ndarray
    repeats: np.ndarray

    @classmethod
    def sort(cls, records: Records, duplicate_spans: np.ndarray) -> "Run":
        key_bytes = records.layout.key_bytes
        records = records[
            np.argsort(records.keys.view(f"S{key_bytes}").ravel(), kind="stable")
        ]
        mismatches = np.ones((len(records), key_bytes + 1), bool)
        mismatches[1:, :-1] = records.keys[1:] != records.keys[:-1]
        return cls(
            records, mismatches.argmax(axis=1).astype(np.uint16), duplicate_spans
        )._without_copies()

    @classmethod
    def merge(
        cls,
        layout: SortKeyLayout,
        packed_runs: Sequence[tuple[int, bytes, bytes, bytes]],
    ) -> "Run":
        """Merge runs serialized by `pack`."""
        streams, positions, total = [], [], 0
        for count, heads, tails, _ in packed_runs:
            planes = np.frombuffer(
                _decompress(heads, count * (2 + POSITION_DTYPE.itemsize)), np.uint8
            )
            rows = planes.reshape(2 + POSITION_DTYPE.itemsize, count).T
            lcps = rows[:, :2].copy().view(np.uint16).ravel()
            positions.append(rows[:, 2:].copy().view(POSITION_DTYPE).ravel())
            tails = _decompress(tails, count * layout.key_bytes - int(lcps.sum()))
            streams.append(_decode(lcps.tolist(), tails, layout.key_bytes, total))
            total += count

        keys, lcps, order = bytearray(), [], []
        for lcp, key, index in merge_runs(streams):
            keys += key
            lcps.append(lcp)
            order.append(index)
        keys = np.frombuffer(keys, np.uint8).reshape(-1, layout.key_bytes)
        records = Records(
            layout, keys, np.concatenate(positions)[np.array(order, np.int64)]
        )
        duplicate_spans = np.frombuffer(
            b"".join(span_bytes for *_, span_bytes in packed_runs), SPAN_DTYPE
        )
        return cls(
            records, np.array(lcps, np.uint16), duplicate_spans
        )._without_copies()

    def pack(self) -> tuple[int, bytes, bytes, bytes]:
        """Serialize as (record count, compressed LCPs and positions, compressed front-coded keys, duplicate spans)."""
        keys = self.records.keys
        positions = self.records.places
        heads = np.hstack(
            [self.shared[:, None].view(np.uint8), positions[:, None].view(np.uint8)]
        ).T
        tails = keys[np.arange(keys.shape[1], dtype=np.uint16) >= self.shared[:, None]]
        return (
            len(positions),
            _compress(heads.tobytes()),
            _compress(tails.tobytes()),
            self.repeats.tobytes(),
        )

    def all_repeats(self) -> np.ndarray:
        """Return spans covering every window that has an earlier occurrence.

        The run must contain all records for each of its cores. Two records have the same window at a given offset
        if that many bytes before the anchor match and their suffixes match for the rest of the window. The suffix
        check uses the LCPs of adjacent sorted records.
        """
        layout = self.records.layout
        shares_core = self.shared >= layout.core
        candidates = np.flatnonzero(shares_core | np.roll(shares_core, -1))
        records = self.records[candidates]
        lcps = self.shared[candidates]
        ranks = _dense_ranks(records.places)
        min_offsets = np.full(len(records), layout.offsets)
        max_offsets = np.full(len(records), -1)

        first_offsets = records.keys[:, -2].copy()
        last_offsets = records.keys[:, -1].copy()
        left_groups = np.zeros(len(records), np.int64)
        for offset in range(layout.offsets):
            if offset:
                extendable_rows = np.flatnonzero(last_offsets >= offset)
                extended_keys = (
                    left_groups[extendable_rows] << 8
                    | records.keys[extendable_rows, -2 - offset]
                )
                left_groups[extendable_rows] = pd.factorize(extended_keys)[0]
            right_groups = np.cumsum(lcps < layout.width - offset)
            active_rows = np.flatnonzero(
                (first_offsets <= offset) & (offset <= last_offsets)
            )
            window_ids = pd.factorize(
                right_groups[active_rows] * len(records) + left_groups[active_rows]
            )[0]
            min_ranks = np.full(len(active_rows), len(records) + 1)
            np.minimum.at(min_ranks, window_ids, ranks[active_rows])
            duplicates = active_rows[ranks[active_rows] > min_ranks[window_ids]]
            min_offsets[duplicates], max_offsets[duplicates] = (
                np.minimum(min_offsets[duplicates], offset),
                offset,
            )
        return merge_document_spans(
            np.concatenate(
                [
                    self.repeats,
                    records.spans(min_offsets, max_offsets)[max_offsets >= 0],
                ]
            )
        )

    def _without_copies(self) -> "Run":
        """Deduplicate records by key, keeping the earliest.

        All windows of the dropped records are duplicates, so only their spans need to be forwarded.
        """
        is_group_start = self.shared < self.records.layout.key_bytes
        group_ids = np.cumsum(is_group_start) - 1
        retained_rows = np.flatnonzero(is_group_start)
        tied_rows = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        ranks = _dense_ranks(self.records.places[tied_rows])
        min_ranks = np.full(len(retained_rows), len(tied_rows) + 1)
        np.minimum.at(min_ranks, group_ids[tied_rows], ranks)
        is_duplicate = ranks > min_ranks[group_ids[tied_rows]]
        retained_rows[group_ids[tied_rows[~is_duplicate]]] = tied_rows[~is_duplicate]
        duplicate_spans = merge_document_spans(
            np.concatenate(
                [self.repeats, self.records[tied_rows[is_duplicate]].spans()]
            )
        )
        return Run(
            self.records[retained_rows], self.shared[is_group_start], duplicate_spans
        )


def merge_document_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    spans = spans[np.lexsort([spans["variant"], spans["doc_id"]])]
    is_doc_start = changes(spans["doc_id"]) | changes(spans["variant"])
    doc_offsets = (np.cumsum(is_doc_start) - 1) << 32
    starts, ends = merge_spans(doc_offsets + spans["start"], doc_offsets + spans["end"])
    merged = spans[is_doc_start][starts >> 32]
    merged["start"], merged["end"] = starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
    return merged


def _dense_ranks(positions: np.ndarray) -> np.ndarray:
    """Return one-based dense ranks, with the earliest position first."""
    order = np.lexsort([positions[name] for name in reversed(POSITION_DTYPE.names)])
    ranks = np.empty(len(positions), np.int64)
    ranks[order] = np.cumsum(changes(positions[order]))
    return ranks


def _decode(
    lcps: Sequence[int], tails: bytes, key_bytes: int, first_index: int
) -> Iterator[Entry]:
    key, end = b"", 0
    for index, lcp in enumerate(lcps, first_index):
        start, end = end, end + key_bytes - lcp
        key = key[:lcp] + tails[start:end]
        yield lcp, key, index


def _compress(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, "zstd", asbytes=True)
