"""Exact substring deduplication by distributed merge sort of suffixes, keeping the first occurrence.

1. Each task samples suffixes from its texts (see `suffix_runs`), hash-partitions them into buckets by prefix, and
   emits a sorted, front-coded run per bucket. Identical records are deduplicated before the shuffle.
2. Each bucket's runs are merged with a loser tree. With more buckets than `fan_out`, runs would be too short to
   compress well, so they reach their bucket over several exchanges, each of which merges and splits them again.
   The buckets are then sorted in the same number of sequential waves, limiting disk usage to one copy of all runs.
3. Duplicate spans are derived from the merged run's common prefixes, joined back to the texts and removed.

A passage with many different continuations causes skew, because its records are distinct but share a bucket. These
hot prefixes are detected by sampling, and their records are split into single windows, each partitioned by its
full content.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    flatten,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from haulbook.llm.columns import unique_column_name
from haulbook.llm.row_batches import map_batches, map_rows, to_rows
from haulbook.llm.suffix_runs import (
    POSITION_DTYPE,
    SPAN_DTYPE,
    SortKeyLayout,
    Records,
    Run,
    sample_suffixes,
)
from haulbook.llm.texts import get_bytes_and_offsets, merge_spans
from haulbook.sources.scratch import materialize

MIN_BYTES = 100
BUCKET_BYTES = 6 << 20
FAN_OUT = 512

_TASKS_PER_PARTITION = 4
"""The session's shuffle partitions are sized for the input texts. Runs are larger, so they need more tasks."""

_CHUNK_BYTES = 128 << 10
_SAMPLES_PER_HOT_KEY = 64
_MIN_HOT_KEY_COUNT = 1_000
_MAX_HOT_KEYS = 250_000

_RUN_SCHEMA = "bucket bigint, lane bigint, records int, heads binary, tails binary, repeats binary"
_RESULT_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add or replace `removed` (maximal spans of duplicate UTF-8 bytes) and `kept` (the remaining bytes).

    A byte is removed if it is in a window of `min_bytes` bytes that also occurs earlier: in a smaller `doc_id`, or
    at an earlier offset in the same text. Matches are evaluated on the original input and never cross documents. A
    span may end mid-character, so `kept` is binary. Each task holds suffixes for about `bucket_bytes` of text at once.

    Null text is treated as empty, and a null id as the largest id. Different texts with the same id are ordered by
    hash. Rows with the same id and text count as one document and all receive its result. Texts are never
    truncated, other columns pass through regardless of name, and empty input returns no rows.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    total_bytes, has_duplicate_ids = documents.agg(
        coalesce(F.sum(octet_length("text")), lit(0)),
        count_distinct(doc_id) < F.count("*"),
    ).first()
    variant = xxhash64("text") if has_duplicate_ids else lit(0).cast("long")
    texts = documents.select(doc_id.alias("doc_id"), variant.alias("variant"), "text")

    temp_col = unique_column_name(documents, "found")
    suffix_sort = _SuffixSort.plan(
        texts, SortKeyLayout(min_bytes), total_bytes, bucket_bytes, fan_out
    )
    spans_by_document = suffix_sort.repeats(texts).select(struct("*").alias(temp_col))
    join_condition = (doc_id == col(temp_col)["doc_id"]) & (
        variant == col(temp_col)["variant"]
    )
    dedup_result = arrow_udf(_remove_spans, from_arrow_type(_RESULT_TYPE))(
        col("text").cast("binary"), col(temp_col)["spans"]
    )
    joined = documents.join(
        spans_by_document.hint("merge"), join_condition, "left"
    ).withColumn(temp_col, dedup_result)
    return joined.withColumns(
        {name: col(temp_col)[name] for name in ("removed", "kept")}
    ).drop(temp_col)


@dataclass(frozen=True)
class _SuffixSort:
    """A multi-stage sort that routes records to `fan ** exchanges` buckets, using one hash digit per exchange.

    Before the last exchange, each bucket is split into as many lanes (subpartitions) as it has final buckets. An
    extra hash digit assigns each record to a wave. There are as many waves as exchanges, and each wave's shuffle
    files are released before the next starts.
    """

    layout: SortKeyLayout
    fan: int
    exchanges: int
    block_records: int
    crowded_cores: np.ndarray

    @classmethod
    def plan(
        cls,
        texts: DataFrame,
        layout: SortKeyLayout,
        total_bytes: int,
        bucket_bytes: int,
        fan_out: int,
    ) -> "_SuffixSort":
        num_buckets = max(
            ceil(total_bytes / bucket_bytes),
            min(_get_shuffle_partitions(texts), fan_out),
            2,
        )
        exchanges = next(
            levels for levels in count(1) if levels * fan_out**levels >= num_buckets
        )
        exchange_fan_out = ceil((num_buckets / exchanges) ** (1 / exchanges))
        bytes_per_record = layout.offsets // 2
        hot_key_threshold = max(
            total_bytes // bytes_per_record // num_buckets, _MIN_HOT_KEY_COUNT
        )
        hot_keys = _crowded_cores(texts, layout, hot_key_threshold)
        return cls(
            layout,
            exchange_fan_out,
            exchanges,
            bucket_bytes // bytes_per_record,
            hot_keys,
        )

    def repeats(self, texts: DataFrame) -> DataFrame:
        """Return the duplicate `spans` per `doc_id` and `variant`, each packed as `start << 32 | end`."""
        first, *others = (
            materialize(self._repeats_in(wave, texts)) for wave in range(self.exchanges)
        )
        if not others:
            return first
        by_document = reduce(DataFrame.union, others, first).groupBy(
            "doc_id", "variant"
        )
        return by_document.agg(flatten(collect_list("spans")).alias("spans"))

    def _repeats_in(self, wave: int, texts: DataFrame) -> DataFrame:
        num_partitions = min(
            self.fan**self.exchanges,
            _TASKS_PER_PARTITION * _get_shuffle_partitions(texts),
        )

        def shuffle_runs(runs: DataFrame) -> DataFrame:
            return runs.repartition(
                num_partitions, "bucket", "lane"
            ).sortWithinPartitions("bucket", "lane")

        runs = map_batches(texts, partial(self._first_runs, wave=wave), _RUN_SCHEMA)
        for completed_exchanges in range(1, self.exchanges):
            runs = map_rows(
                shuffle_runs(runs),
                partial(self._next_runs, done=completed_exchanges),
                _RUN_SCHEMA,
            )
        spans = shuffle_runs(runs).mapInArrow(
            self._read_repeats, "doc_id bigint, variant bigint, span bigint"
        )
        by_document = spans.repartition("doc_id", "variant").groupBy(
            "doc_id", "variant"
        )
        return by_document.agg(collect_list("span").alias("spans"))

    def _first_runs(
        self, batches: Iterable[pa.RecordBatch], wave: int
    ) -> Iterator[tuple]:
        buffer, num_buffered = [], 0
        for records in _iter_sampled_suffixes(self.layout, batches):
            if len(self.crowded_cores):
                core_hashes = records.hashes(self.layout.core)
                is_hot = (
                    self.crowded_cores.take(
                        np.searchsorted(self.crowded_cores, core_hashes), mode="clip"
                    )
                    == core_hashes
                )
                records = Records.concatenate(
                    [records[~is_hot], records[is_hot].windows()]
                )
            if self.exchanges > 1:
                waves = (
                    records.routes()
                    // np.uint64(self.fan**self.exchanges)
                    % np.uint64(self.exchanges)
                )
                records = records[waves == wave]
            buffer.append(records)
            num_buffered += len(records)
            if num_buffered >= self.block_records:
                records = Records.concatenate(buffer)
                buffer = []
                num_buffered = 0
                yield from self._deal(records, np.empty(0, SPAN_DTYPE), done=0)
        if num_buffered:
            yield from self._deal(
                Records.concatenate(buffer), np.empty(0, SPAN_DTYPE), done=0
            )

    def _next_runs(self, rows: Iterable[tuple], done: int) -> Iterator[tuple]:
        for run in self._merged(rows):
            yield from self._deal(run.records, run.repeats, done)

    def _read_repeats(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for run in self._merged(to_rows(batches)):
            spans = run.all_repeats()
            packed = spans["start"].astype(np.int64) << 32 | spans["end"]
            yield pa.record_batch(
                {"doc_id": spans["doc_id"], "variant": spans["variant"], "span": packed}
            )

    def _merged(self, rows: Iterable[tuple]) -> Iterator[Run]:
        for _, runs in groupby(rows, itemgetter(0, 1)):
            yield Run.merge(self.layout, [row[2:] for row in runs])

    def _deal(
        self, records: Records, duplicate_spans: np.ndarray, done: int
    ) -> Iterator[tuple]:
        """Partition records into a sorted run per bucket of the next exchange, forwarding known duplicate spans."""
        buckets = records.routes() % np.uint64(self.fan ** (done + 1))
        lane = TaskContext.get().partitionId() % self.fan ** (self.exchanges - done - 1)
        order = np.argsort(buckets, kind="stable")
        bucket_groups = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
        for indices, spans in zip(
            bucket_groups,
            np.array_split(duplicate_spans, len(bucket_groups)),
            strict=True,
        ):
            yield int(buckets[indices[0]]), lane, *Run.sort(
                records[indices], spans
            ).pack()


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _iter_sampled_suffixes(
    layout: SortKeyLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[Records]:
    """Yield suffix records for all texts in chunks, so working memory does not grow with text length."""
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["text"])
        documents = np.zeros(batch.num_rows, POSITION_DTYPE)
        documents["doc_id"], documents["variant"] = batch["doc_id"], batch["variant"]
        for start in range(0, len(data) - layout.width + 1, _CHUNK_BYTES):
            chunk = bytes(data[start : start + _CHUNK_BYTES + layout.width - 1])
            low = np.searchsorted(offsets, start, "right") - 1
            high = np.searchsorted(offsets, start + len(chunk))
            yield sample_suffixes(
                layout, chunk, offsets[low : high + 1] - start, documents[low:high]
            )


def _crowded_cores(texts: DataFrame, layout: SortKeyLayout, crowd: int) -> np.ndarray:
    """Return up to `_MAX_HOT_KEYS` sorted hashes of cores shared by roughly `crowd` or more distinct records.

    These hot keys affect only load balancing, never the result.
    """

    def hash_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _iter_sampled_suffixes(layout, batches):
            core, key = (
                records.hashes(length).view(np.int64)
                for length in (layout.core, layout.key_bytes)
            )
            yield pa.record_batch({"core": core, "key": key})

    sample = texts.sample(_SAMPLES_PER_HOT_KEY / crowd, seed=0).mapInArrow(
        hash_records, "core bigint, key bigint"
    )
    counts = (
        sample.distinct()
        .groupBy("core")
        .count()
        .where(col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    hot_keys = counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS).toArrow()
    return np.sort(hot_keys["core"].to_numpy().view(np.uint64))


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    results = []
    for text, packed in zip(texts, found, strict=True):
        data, removed = text.as_py() or b"", []
        if packed.is_valid:
            packed = packed.values.to_numpy()
            starts, ends = (
                bounds.tolist()
                for bounds in merge_spans(packed >> 32, packed & 0xFFFFFFFF)
            )
            removed = list(zip(starts, ends, strict=True))
            data = b"".join(
                data[low:high]
                for low, high in zip([0, *ends], [*starts, len(data)], strict=True)
            )
        results.append((removed, data))
    return pa.array(results, _RESULT_TYPE)
