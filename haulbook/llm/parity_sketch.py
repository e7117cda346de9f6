"""Parity sketches of shingle sets. A shingle shared by two sets flips the same bits in both sketches, so the
Hamming distance between the sketches is at most the size of the sets' symmetric difference.

Shingles are identified by 64-bit hashes. For two sets of a million shingles each, the collision probability is about
1 in 10^7. Because collisions can be crafted, every match is also verified against the original words.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulbook.llm.texts import (
    GOLDEN_RATIO,
    NOT_WHITESPACE,
    SpanHasher,
    Texts,
    changes,
    hash_windows,
)

_BITS_PER_SHINGLE = 4


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes. A text with fewer words is a single shingle."""
    texts = texts.lower()
    words = texts.runs(NOT_WHITESPACE)
    hashes = SpanHasher(texts.data)(words.starts, words.ends)
    windows, sets = hash_windows(hashes, width), []
    for start, end in pairwise(words.first.tolist()):
        if end - start >= width:
            shingles = np.sort(windows[start : end - width + 1])
            sets.append(shingles[changes(shingles)])
        else:
            sets.append(hash_windows(hashes[start:end], max(end - start, 1)))
    return sets


def block_keys(
    shingles: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size band that the set is joined in, with join keys for a subset of its sketch blocks.

    Band `b` covers sizes up to `2 ** b`, and two sets are joined in the band of the smaller one. Within a band, a
    sketch is an array of 64-bit blocks, and each shingle is XORed into one block. Similar sets differ in at most `d`
    shingles, and hence in at most `d` blocks. If both emit keys for their top `d + 1 + spare` blocks by shingle
    count, the pigeonhole principle guarantees that they share `1 + spare` keys.
    """
    size = len(shingles)
    parities = np.zeros(size + 1, np.uint64)
    np.bitwise_xor.accumulate(shingles, out=parities[1:])
    min_match_size = -(-size * threshold.numerator // threshold.denominator)
    for band in (
        range((min_match_size - 1).bit_length(), (size - 1).bit_length() + 1)
        if size
        else ()
    ):
        num_blocks = 2 * (max_symmetric_difference(1 << band, threshold) + 1)
        block_ids = (shingles >> np.uint64(32)) * np.uint64(num_blocks) >> np.uint64(32)
        counts = np.bincount(block_ids.view(np.int64), minlength=num_blocks)
        num_keys = (
            max_symmetric_difference(min(size, 1 << band), threshold)
            + 1
            + spare_key_count(band, threshold)
        )
        top_blocks = np.argsort(
            -np.minimum(counts, 127).astype(np.int8), kind="stable"
        )[:num_keys]
        ends = counts.cumsum()[top_blocks]
        block_tags = (top_blocks * 64 + band).view(np.uint64) * GOLDEN_RATIO
        yield band, (
            parities[ends] ^ parities[ends - counts[top_blocks]] ^ block_tags
        ).view(np.int64)


def max_symmetric_difference(smaller_size: int, threshold: Fraction) -> int:
    """Return the largest symmetric difference that two sets can have and still meet the Jaccard `threshold`."""
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def spare_key_count(band: int, threshold: Fraction) -> int:
    """Return the number of extra join keys a set emits, which lets it drop that many of its hottest keys."""
    return max_symmetric_difference(1 << band, threshold) // 4


def meets_exact_jaccard(
    left_text: bytes, right_text: bytes, width: int, threshold: Fraction
) -> bool:
    """Check whether the exact Jaccard similarity of two texts meets `threshold`.

    Shingles are compared by value, so hash collisions cannot affect the result. Both texts must contain words.
    """
    if left_text == right_text:
        return True
    texts = pa.array(
        [left_text.lower().strip(), right_text.lower().strip()], pa.large_binary()
    ).view(pa.large_string())
    words = pc.ascii_split_whitespace(texts)
    word_ids = np.split(
        words.flatten().dictionary_encode().indices.to_numpy(), [len(words[0])]
    )
    padded = (
        np.concatenate([ids, np.full(max(width - len(ids), 0), -1, ids.dtype)])
        for ids in word_ids
    )
    left, right = (
        np.lib.stride_tricks.sliding_window_view(ids, width) for ids in padded
    )
    windows = np.ascontiguousarray(np.concatenate([left, right]))
    shingles = pa.Array.from_buffers(
        pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
    )
    union_size, *sizes = (
        len(subset.unique())
        for subset in (shingles, shingles[: len(left)], shingles[len(left) :])
    )
    return sum(sizes) - union_size >= threshold * union_size


def spanning_links(
    sets: Sequence[np.ndarray],
    texts: Sequence[bytes],
    groups: Sequence[int],
    width: int,
    threshold: Fraction,
) -> set[tuple[int, int]]:
    """Merge `groups` that contain similar `texts`, and return an edge from each to its component's minimum group id.

    Two sets are compared only if they are still in different components and their sketches pass a Hamming distance
    filter, closest candidates first. These sketches are finer than the join's: each shingle flips a single bit.
    """
    numer = threshold.numerator
    denom = threshold.denominator
    order = np.argsort([len(shingles) for shingles in sets])
    sets, group_ids = [sets[i] for i in order], np.array(groups)[order]
    sizes = np.array([len(shingles) for shingles in sets])
    roots = group_ids.copy()
    candidate_starts = np.searchsorted(sizes * denom, sizes * numer).tolist()

    sketch_start = sketch_end = 0
    for i, start in enumerate(candidate_starts):
        candidates = start + np.flatnonzero(roots[start:i] != roots[i])
        if not len(candidates) or not sizes[i]:
            continue
        if i >= sketch_end:
            sketch_start, sketch_end = start, np.searchsorted(sizes, 2 * sizes[i])
            num_blocks = _BITS_PER_SHINGLE * sizes[sketch_end - 1] // 64 + 1
            sketches = np.stack(
                [
                    _bit_sketch(shingles, num_blocks)
                    for shingles in sets[sketch_start:sketch_end]
                ]
            )
        distances = np.bitwise_count(
            sketches[candidates - sketch_start] ^ sketches[i - sketch_start]
        ).sum(axis=1)
        within_bound = distances * (denom + numer) <= (sizes[candidates] + sizes[i]) * (
            denom - numer
        )
        candidates = candidates[within_bound][np.argsort(distances[within_bound])]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            overlap = np.count_nonzero(
                sets[i].take(sets[i].searchsorted(sets[j]), mode="clip") == sets[j]
            )
            is_similar = overlap * denom >= (sizes[i] + sizes[j] - overlap) * numer
            if is_similar and meets_exact_jaccard(
                texts[order[i]], texts[order[j]], width, threshold
            ):
                new_root, old_root = sorted((roots[i], roots[j]))
                roots[roots == old_root] = new_root
                candidates = candidates[roots[candidates] != new_root]
    return {
        (group, root)
        for group, root in zip(group_ids.tolist(), roots.tolist(), strict=True)
        if group != root
    }


def _bit_sketch(shingles: np.ndarray, num_blocks: int) -> np.ndarray:
    sketch = np.zeros(num_blocks, np.uint64)
    block_ids = (shingles >> np.uint64(32)) * np.uint64(num_blocks) >> np.uint64(32)
    block_starts = np.flatnonzero(changes(block_ids))
    sketch[block_ids[block_starts]] = np.bitwise_xor.reduceat(
        np.uint64(1) << (shingles & np.uint64(63)), block_starts
    )
    return sketch
