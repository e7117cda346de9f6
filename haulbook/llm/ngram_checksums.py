"""Compute the CRC-32 of every word n-gram in a batch of texts without materializing the n-gram strings.

CRC is linear: the CRC of a concatenation is the first string's CRC, advanced by the length of the second, XOR the
second string's CRC. Each word is therefore read once, and extending an n-gram costs four table lookups.
"""

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np

from haulbook.llm.texts import Runs

_DIGIT_BITS = 6
_MAX_VECTORIZED_WORD_BYTES = 24
_ALL_ONES = 0xFFFFFFFF
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _ALL_ONES) ^ _ALL_ONES for byte in range(256)], np.uint32
)


def compute_ngram_checksums(
    data: bytes, words: Runs, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n up to `max_n`, yield the CRC-32 of the space-joined n-gram starting at each word.

    Each checksum array is paired with its invalid indices, where the n-gram would extend past the end of its text.
    """
    word_crcs = _word_checksums(data, words)
    lengths = words.ends - words.starts
    space_prefixed_crcs = (
        _advance(np.full(len(words), zlib.crc32(b" "), np.uint32), lengths) ^ word_crcs
    )
    ngram_crcs = word_crcs
    invalid_indices = np.zeros(0, np.int64)
    yield ngram_crcs, invalid_indices
    for offset in range(1, max_n):
        ngram_crcs = _advance(ngram_crcs, np.roll(lengths, -offset) + 1) ^ np.roll(
            space_prefixed_crcs, -offset
        )
        invalid_indices = np.concatenate(
            [invalid_indices, words.first[1:][words.per_text >= offset] - offset]
        )
        yield ngram_crcs, invalid_indices


def _word_checksums(data: bytes, words: Runs) -> np.ndarray:
    """Return the CRC-32 of each word, vectorizing across short words one byte at a time.

    Words are sorted by descending length, so those with bytes remaining always form a prefix.
    """
    lengths = np.minimum(
        words.ends - words.starts, _MAX_VECTORIZED_WORD_BYTES + 1
    ).astype(np.int8)
    order = np.argsort(-lengths, kind="stable")
    num_longer_than = (
        len(words)
        - np.bincount(lengths, minlength=_MAX_VECTORIZED_WORD_BYTES + 1).cumsum()
    )
    data_bytes = np.frombuffer(data, np.uint8)
    starts = words.starts[order]
    states = np.full(len(words), _ALL_ONES, np.uint32)
    for offset, count in enumerate(
        num_longer_than[:_MAX_VECTORIZED_WORD_BYTES].tolist()
    ):
        active = states[:count]
        active[:] = _CRC_TABLE.take(
            active.astype(np.uint8) ^ data_bytes[offset:].take(starts[:count])
        ) ^ (active >> 8)

    checksums = np.empty_like(states)
    checksums[order] = ~states
    for word_idx in order[: num_longer_than[_MAX_VECTORIZED_WORD_BYTES]].tolist():
        checksums[word_idx] = zlib.crc32(
            data[words.starts[word_idx] : words.ends[word_idx]]
        )
    return checksums


def _advance(checksums: np.ndarray, lengths: np.ndarray, level: int = 0) -> np.ndarray:
    """Advance each checksum by `lengths` bytes, processing one base-64 digit of the length per recursion level."""
    advanced = _apply_advance_tables(
        _advance_tables(level), checksums, lengths & (1 << _DIGIT_BITS) - 1
    )
    remaining = np.flatnonzero(lengths >= 1 << _DIGIT_BITS)
    if len(remaining):
        advanced[remaining] = _advance(
            advanced[remaining], lengths[remaining] >> _DIGIT_BITS, level + 1
        )
    return advanced


def _apply_advance_tables(
    tables: np.ndarray, checksums: np.ndarray, digits: np.ndarray | np.int64
) -> np.ndarray:
    row_offsets = digits << 8
    checksum_bytes = checksums.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    result = tables[0].take(row_offsets + checksum_bytes[:, 0])
    for byte_idx in range(1, 4):
        result ^= tables[byte_idx].take(row_offsets + checksum_bytes[:, byte_idx])
    return result


@cache
def _advance_tables(level: int) -> np.ndarray:
    """Build the lookup tables that advance a checksum by `digit * 64 ** level` bytes.

    The result is indexed by byte position, digit (0 to 64) and byte value.
    """
    tables = [
        (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        ).ravel()
    ]
    for _ in range(1 << _DIGIT_BITS):
        if level:
            tables.append(
                _apply_advance_tables(
                    _advance_tables(level - 1), tables[-1], np.int64(1 << _DIGIT_BITS)
                )
            )
        else:
            tables.append(_CRC_TABLE[tables[-1] & 0xFF] ^ (tables[-1] >> 8))
    return np.stack([table.reshape(4, 256) for table in tables], axis=1)
