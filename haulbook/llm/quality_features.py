"""Language-agnostic, document-level features for the quality classifier."""

import string

import numpy as np

from haulbook.llm.texts import (
    NOT_WHITESPACE,
    WHITESPACE,
    Runs,
    SpanHasher,
    Texts,
    build_byte_class_table,
    changes,
    hash_windows,
    sum_segments,
)

BYTE_KINDS = {
    "capital": string.ascii_uppercase.encode(),
    "small": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "digit": string.digits.encode(),
    "space": WHITESPACE,
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>{}^~\\",
}
FEATURES = (
    *(f"{kind}_share" for kind in BYTE_KINDS),
    "words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_phrase_share",
    "line_length",
    "repeated_line_share",
    "closed_line_share",
)

_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, members in enumerate(BYTE_KINDS.values()) if byte in members),
        len(BYTE_KINDS),
    )
    for byte in range(256)
)
_NON_LINE_BREAK_BYTES = build_byte_class_table(set(range(256)) - set(b"\r\n"))
_SENTENCE_ENDS = list(b'.!?"')
_PHRASE_WORDS = 4


def extract_features(texts: Texts) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per text. Ratios with a zero denominator are 0."""
    hasher = SpanHasher(texts.data.lower())
    features = {
        **_byte_features(texts),
        **_word_features(texts.runs(NOT_WHITESPACE), hasher),
        **_line_features(texts.runs(_NON_LINE_BREAK_BYTES), hasher),
    }
    return np.stack([features[name] for name in FEATURES], axis=1).astype(np.float32)


def _byte_features(texts: Texts) -> dict[str, np.ndarray]:
    sizes = np.diff(texts.offsets)
    num_kinds = len(BYTE_KINDS) + 1
    bin_ids = np.repeat(np.arange(len(texts)) * num_kinds, sizes)
    bin_ids += np.frombuffer(texts.data.translate(_KIND_OF_BYTE), np.uint8)
    counts = np.bincount(bin_ids, minlength=len(texts) * num_kinds).reshape(
        -1, num_kinds
    )
    return {
        f"{kind}_share": counts[:, i] / np.maximum(sizes, 1)
        for i, kind in enumerate(BYTE_KINDS)
    }


def _word_features(words: Runs, hasher: SpanHasher) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    hashes = hasher(words.starts, words.ends)
    text_ids = words.owners
    phrase_hashes = hash_windows(hashes, _PHRASE_WORDS)
    valid_indices = np.flatnonzero(
        text_ids[: len(phrase_hashes)] == text_ids[_PHRASE_WORDS - 1 :]
    )
    return {
        "words": words.per_text,
        "word_length": _mean(lengths, words),
        "short_word_share": _mean(lengths <= 3, words),
        "long_word_share": _mean(lengths >= 20, words),
        "repeated_word_share": _repeated_share(hashes, text_ids, words),
        "stutter_share": _mean(~(changes(hashes) | changes(text_ids)), words),
        "repeated_phrase_share": _repeated_share(
            phrase_hashes[valid_indices], text_ids[valid_indices], words
        ),
    }


def _line_features(lines: Runs, hasher: SpanHasher) -> dict[str, np.ndarray]:
    last_bytes = np.frombuffer(hasher.data, np.uint8)[lines.ends - 1]
    return {
        "line_length": _mean(lines.ends - lines.starts, lines),
        "repeated_line_share": _repeated_share(
            hasher(lines.starts, lines.ends), lines.owners, lines
        ),
        "closed_line_share": _mean(np.isin(last_bytes, _SENTENCE_ENDS), lines),
    }


def _mean(values: np.ndarray, runs: Runs) -> np.ndarray:
    return sum_segments(values, runs.first) / np.maximum(runs.per_text, 1)


def _repeated_share(hashes: np.ndarray, text_ids: np.ndarray, runs: Runs) -> np.ndarray:
    """For each text, count the `hashes` that duplicate an earlier one and divide by the text's number of runs."""
    hash_bits = np.uint64(40)
    keys = np.sort(
        text_ids.astype(np.uint64) << hash_bits | hashes >> (np.uint64(64) - hash_bits)
    )
    dup_counts = np.bincount(
        (keys[~changes(keys)] >> hash_bits).astype(np.int64),
        minlength=len(runs.per_text),
    )
    return dup_counts / np.maximum(runs.per_text, 1)
