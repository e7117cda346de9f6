"""Lookup tables mapping 64-bit hashes to a few counts, stored as files of sorted arrays that tasks memory-map.

A table has one file per shard. Within a file, the top bits of a hash select a small bucket and are not stored
again. A lookup therefore touches three or four pages, which all tasks on a machine share through the page cache.
"""

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from haulbook.llm.texts import changes
from haulbook.sources.task_files import locate, new_file

_ENTRIES_PER_BUCKET = 16
_SMALL_COUNT_LIMIT = 8
_MAX_MEMORY_MAPS = 10_000
"""Limit per table. Linux allows about 65,000 memory maps per process by default."""


@dataclass(frozen=True)
class HashArrays:
    """Sharded table in `folder` with `columns` counts per hash, keyed by bucket and a `tail_bits`-bit fingerprint.

    With 32 bits, one in 250 million lookups of a missing hash is a false positive. With 64 bits, lookups are exact.
    """

    folder: str
    shards: int
    columns: int
    count_type: str = "uint64"
    tail_bits: int = 32
    _maps: dict[int, tuple[np.ndarray, ...]] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash, matching Spark's `pmod` on the hashes as signed longs."""
        return (hashes.view(np.int64) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )

    def write_shard(
        self, shard: int, hashes: np.ndarray, counts: Sequence[np.ndarray]
    ) -> None:
        """Write ascending `hashes` and their `counts` columns. Count rows repeat, so they are dictionary-encoded."""
        bucket_bits = (len(hashes) // _ENTRIES_PER_BUCKET).bit_length()
        buckets, fingerprints = self._split(hashes, bucket_bits)
        offsets = np.concatenate(
            [[0], np.bincount(buckets, minlength=1 << bucket_bits).cumsum()]
        )
        codes, dictionary = _encode_rows(counts)
        arrays = (
            offsets.astype(np.int32),
            fingerprints,
            codes,
            dictionary.astype(self.count_type).ravel(),
        )
        list_columns = [
            pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        batch = pa.record_batch(list_columns, ["starts", "tails", "codes", "kinds"])
        with new_file(self._path(shard)) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of counts per hash, with zeros for missing hashes."""
        shard_ids = self.shard_of(hashes)
        order = np.argsort(shard_ids, kind="stable")
        query_hashes = hashes.take(order)
        counts = np.zeros((len(hashes), self.columns), self.count_type)
        ends = np.bincount(shard_ids).cumsum().tolist()
        for shard, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            if start < end:
                self._search(shard, query_hashes[start:end], counts[start:end])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return counts.take(inverse_order, axis=0)

    def tally(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct count rows and the frequency of each."""
        _, _, codes, dictionary = self._mapped(shard)
        return dictionary.astype(np.int64), np.bincount(
            codes, minlength=len(dictionary)
        )

    def _search(self, shard: int, hashes: np.ndarray, out: np.ndarray) -> None:
        offsets, stored_fingerprints, codes, dictionary = self._mapped(shard)
        if not len(stored_fingerprints):
            return
        buckets, fingerprints = self._split(hashes, (len(offsets) - 2).bit_length())
        first = offsets.take(buckets).astype(np.int64)
        last = offsets[1:].take(buckets).astype(np.int64) - 1
        positions = first
        for power in reversed(range(int((last - first).max()).bit_length())):
            probe = np.minimum(positions + (1 << power), last)
            positions = positions + (probe - positions) * (
                stored_fingerprints.take(probe) <= fingerprints
            )
        dictionary.take(
            codes.take(positions, mode="clip"), axis=0, out=out, mode="clip"
        )
        out *= (
            (stored_fingerprints.take(positions, mode="clip") == fingerprints)
            & (first <= last)
        )[:, None]

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = hashes << bucket_bits >> 64 - self.tail_bits
        return (hashes >> 64 - bucket_bits).view(np.int64), fingerprints.astype(
            f"uint{self.tail_bits}"
        )

    def _path(self, shard: int) -> str:
        return f"{self.folder}/{shard:06}.arrow"

    def _mapped(self, shard: int) -> tuple[np.ndarray, ...]:
        """Return a shard's memory-mapped arrays, cached for this object's lifetime (one task on an executor)."""
        if shard not in self._maps:
            if len(self._maps) >= _MAX_MEMORY_MAPS:
                self._maps.popitem()
            with pa.memory_map(_resolve_local_path(self._path(shard))) as file:
                *index, dictionary = (
                    col.values.to_numpy()
                    for col in pa.ipc.open_file(file).get_batch(0).columns
                )
            self._maps[shard] = *index, dictionary.reshape(-1, self.columns)
        return self._maps[shard]


def _encode_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode rows as (codes, distinct rows). Nearly all rows have small counts and skip the sort."""
    slots = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        slots = slots * _SMALL_COUNT_LIMIT + column.astype(np.int64)
    large_idx = np.flatnonzero(reduce(np.maximum, columns) >= _SMALL_COUNT_LIMIT)
    large_idx = large_idx[np.lexsort([column[large_idx] for column in columns])]
    is_group_start = reduce(
        np.logical_or, (changes(column[large_idx]) for column in columns)
    )
    slots[large_idx] = _SMALL_COUNT_LIMIT ** len(columns) + is_group_start.cumsum()

    row_by_slot = np.full(slots.max(initial=0) + 1, -1)
    row_by_slot[slots] = np.arange(len(slots))
    in_use = row_by_slot >= 0
    codes = (in_use.cumsum() - 1).astype(np.min_scalar_type(in_use.sum())).take(slots)
    return codes, np.column_stack(
        [column[row_by_slot[in_use]].astype(np.uint64) for column in columns]
    )


def _resolve_local_path(path: str) -> str:
    """Return a local path, first downloading HDFS or object store files to the executor's SparkFiles cache."""
    filesystem, location = locate(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return location
    cache_path = os.path.join(
        SparkFiles.getRootDirectory(), uuid.uuid5(uuid.NAMESPACE_URL, path).hex
    )
    if not os.path.exists(cache_path):
        temp_path = os.path.abspath(f"{cache_path}.{uuid.uuid4().hex}")
        fs.copy_files(
            location,
            temp_path,
            source_filesystem=filesystem,
            destination_filesystem=fs.LocalFileSystem(),
        )
        os.replace(temp_path, cache_path)
    return cache_path
