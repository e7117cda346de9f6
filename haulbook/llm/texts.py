"""Text batches stored as flat byte arrays, so a task can process all their words in a few vectorized numpy calls."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20
"""Texts are processed in slices of about this size to bound the memory used by a task's temporary arrays."""

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
WHITESPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_MAX_VECTORIZED_SPAN = 48


def build_byte_class_table(members: Iterable[int]) -> bytes:
    """Build a `bytes.translate` table that maps `members` to 1 and all other bytes to 0."""
    member_set = set(members)
    return bytes(byte in member_set for byte in range(256))


NOT_WHITESPACE = build_byte_class_table(set(range(256)) - set(WHITESPACE))


@dataclass(frozen=True)
class Runs:
    """Byte spans in a batch, such as its words. The runs of text `i` have indices `first[i]` to `first[i + 1] - 1`."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def where(cls, mask: np.ndarray, offsets: np.ndarray) -> "Runs":
        """Find the maximal runs where `mask` is true, split at the text boundaries in `offsets`."""
        is_continuation = np.zeros(len(mask) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(mask > is_continuation[:-1])
        return cls(
            starts,
            np.flatnonzero(mask > is_continuation[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each run."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Text `i` is `data[offsets[i]:offsets[i + 1]]`; nulls are stored as empty texts."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        buffer, offsets = get_bytes_and_offsets(column)
        return cls(bytes(buffer), offsets)

    @classmethod
    def slices(
        cls, column: pa.Array, slice_bytes: int = SLICE_BYTES
    ) -> Iterator["Texts"]:
        """Split a column at text boundaries into slices of at most `slice_bytes` bytes plus one text."""
        buffer, offsets = get_bytes_and_offsets(column)
        split_indices = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
        for start, end in zip(
            [0, *split_indices], [*split_indices, len(column)], strict=True
        ):
            yield cls(
                bytes(buffer[offsets[start] : offsets[end]]),
                offsets[start : end + 1] - offsets[start],
            )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def marks(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes selected by a `table` from `build_byte_class_table`."""
        return np.frombuffer(self.data.translate(table), bool)

    def runs(self, table: bytes) -> Runs:
        return Runs.where(self.marks(table), self.offsets)


def get_bytes_and_offsets(column: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def make_text_udf(
    kernel: Callable[[Texts], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a `kernel` that returns one value per text.

    The UDF is marked nondeterministic only to stop Spark from evaluating it a second time for a filter.
    """

    def apply(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts).cast(return_type)
                for texts in Texts.slices(column, slice_bytes)
            ]
        )

    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum `values` between each consecutive pair of the ascending `bounds`."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class SpanHasher:
    """Computes 64-bit hashes of spans within a byte string."""

    def __init__(self, data: bytes):
        self.data = data + bytes(8)
        self._octets = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))

    def leading(
        self, starts: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Pack up to eight leading bytes of each span into a uint64."""
        return self._octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        hashes = mix64(
            mix64(self.leading(starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_RATIO
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_SPAN, 8):
            if not len(pending):
                break
            hashes[pending] = mix64(
                hashes[pending]
                + self.leading(starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        spans = zip(starts[pending].tolist(), ends[pending].tolist(), strict=True)
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` consecutive hashes into a single hash."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
