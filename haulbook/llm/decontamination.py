"""Detect evaluation benchmark passages in a corpus to keep test data out of the training set.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased. A *window* is an n-gram of `window_words` words from a benchmark item, or the whole item if it is shorter.
A document word is a *hit* if it lies inside an occurrence of any window.
"""

import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from haulbook.llm.columns import unique_column_name
from haulbook.llm.texts import (
    Texts,
    build_byte_class_table,
    to_list_array,
    merge_spans,
    concat_ranges,
    to_struct_array,
    make_text_udf,
)
from haulbook.llm.window_screen import PatternBatch, Screen, bucket_keys
from haulbook.llm.wu_manber import Patterns, WordString, split_into_batches
from haulbook.operators.joins import lookup
from haulbook.operators.sizing import fits_broadcast, repartition_if_needed
from haulbook.sources.scratch import materialize

WORD_BYTES = build_byte_class_table(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
)
WINDOW_WORDS = 13
MAX_HIT_PERCENT = 5
INDEX_BYTES = 8 << 20
PREFILTER_BYTES = 128 << 20

_PREFILTER_BYTES_PER_WINDOW = 8
_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start_byte", "end_byte"), pa.int64())
)
_WINDOWS_SCHEMA = "bucket bigint, spelling binary, width int, item_id string"
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "items": pa.list_(pa.string()),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    name: str = "contamination",
    window_words: int = WINDOW_WORDS,
    max_hit_percent: int = MAX_HIT_PERCENT,
    index_bytes: int = INDEX_BYTES,
    screen_bytes: int = PREFILTER_BYTES,
) -> DataFrame:
    """Search `documents` (doc_id, text) for `benchmark` (item_id, text), and add or replace the struct column `name`:

    n_words, n_hit  the document's total and matched word counts
    spans           the matched passages, as word and UTF-8 byte offsets with exclusive ends
    items           the sorted ids of the matched items, as strings
    contaminated    whether there is at least one hit and hits make up at least `max_hit_percent` of the words

    A benchmark of at most `index_bytes` is broadcast, so the corpus is scanned once with no shuffle. For a larger
    benchmark, only a `Screen` prefilter of at most `screen_bytes` is broadcast. One scan joins the candidates that
    pass it to the benchmark windows, and a second attaches the matches. Both strategies give the same result.

    Each row is evaluated on its own full text, even if its id is duplicated or null. A null or empty text has no
    words. Duplicate item ids are listed once; an item with a null id produces hits but is not listed. An empty
    benchmark matches nothing, and an empty corpus returns no rows. Other columns are preserved regardless of name.
    """
    items = benchmark.where("text != ''").selectExpr(
        "string(item_id) AS item_id", "binary(text) AS text"
    )
    size_bytes = (
        items.selectExpr(
            "sum(bigint(length(text)) + coalesce(octet_length(item_id), 0))"
        ).first()[0]
        or 0
    )
    match_col = unique_column_name(documents, "found")
    if size_bytes <= index_bytes:
        index = documents.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(items.toArrow(), window_words)
        )
        annotated = documents.withColumn(
            match_col,
            make_text_udf(lambda texts: index.value.search(texts), _MATCH_RESULT_TYPE)(
                "text"
            ),
        )
    else:
        annotated = _search_by_join(
            documents,
            repartition_if_needed(items, "text"),
            match_col,
            window_words,
            screen_bytes,
        )

    n_words = col(match_col)["n_words"]
    spans = col(match_col)["spans"]
    n_hit = aggregate(
        spans, expr("0L"), lambda acc, span: acc + span["end_word"] - span["first_word"]
    )
    report = struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        sort_array(array_distinct(array_compact(col(match_col)["items"]))).alias(
            "items"
        ),
        ((n_hit > 0) & (100 * n_hit >= max_hit_percent * n_words)).alias(
            "contaminated"
        ),
    )
    return annotated.withColumn(name, report).drop(*{match_col} - {name})


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. `options` are passed to `find_contamination`."""
    report_col = unique_column_name(documents, "contamination")
    return (
        find_contamination(documents, benchmark, report_col, **options)
        .where(~col(report_col)["contaminated"])
        .drop(report_col)
    )


class BenchmarkIndex:
    """Search index over distinct benchmark windows, mapping each window to the items that contain it."""

    def __init__(self, items: pa.Table, window_words: int):
        source = _tokenize(Texts.of(items["text"].combine_chunks()))
        self.item_ids = items["item_id"].combine_chunks()
        self.item_of_word = source.words.owners.astype(np.int32)
        self.tables = [
            _WindowTable(source, starts, width)
            for starts, width in _windows(source, window_words)
        ]

    def search(self, texts: Texts) -> pa.StructArray:
        tokens = _tokenize(texts)
        words = tokens.words
        starts, ends, hit_texts, hit_windows = (
            [np.empty(0, np.int64)] for _ in range(4)
        )
        for table in self.tables:
            positions, patterns = table.patterns.search(tokens)
            starts.append(positions)
            ends.append(positions + table.patterns.width)
            text_idx, patterns = _distinct_pairs(
                np.searchsorted(words.first, positions, "right") - 1, patterns
            )
            counts, windows = table.windows_of(patterns)
            hit_texts.append(np.repeat(text_idx, counts))
            hit_windows.append(windows)

        # Merge on inclusive ends so that adjacent spans are not merged across a text boundary.
        first, last = merge_spans(np.concatenate(starts), np.concatenate(ends) - 1)
        span_text_idx, spans = _locate_spans(texts, tokens, first, last)
        text_idx, item_idx = _distinct_pairs(
            np.concatenate(hit_texts), self.item_of_word[np.concatenate(hit_windows)]
        )
        return to_struct_array(
            n_words=words.per_text,
            spans=to_list_array(to_struct_array(**spans), span_text_idx, len(texts)),
            items=to_list_array(self.item_ids.take(item_idx), text_idx, len(texts)),
        )


class _WindowTable:
    """Windows of one width, deduplicated into patterns so that a template shared by all items is compared once."""

    def __init__(self, source: WordString, starts: np.ndarray, width: int):
        hashes = np.concatenate(
            [source.hash_blocks(batch, width) for batch in split_into_batches(starts)]
        )
        _, first_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        canonical_starts = starts[first_idx[inverse]]
        batch_pairs = zip(
            split_into_batches(starts),
            split_into_batches(canonical_starts),
            strict=True,
        )
        is_equal = np.concatenate(
            [source.equals(left, source, right, width) for left, right in batch_pairs]
        )
        patterns = np.where(is_equal, canonical_starts, starts)
        order = np.argsort(patterns, kind="stable")
        self.patterns = Patterns.compile(source, starts[patterns == starts], width)
        self._pattern_of = patterns[order]
        self._windows = starts[order]

    def windows_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window count for each pattern and the start positions of all those windows."""
        offsets = np.searchsorted(self._pattern_of, patterns)
        counts = np.searchsorted(self._pattern_of, patterns, "right") - offsets
        return counts, self._windows[concat_ranges(offsets, counts)]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _tokenize(texts: Texts) -> WordString:
    lowercased = texts.lower()
    return WordString(lowercased.data, lowercased.runs(WORD_BYTES))


def _windows(items: WordString, window_words: int) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (window start positions, width) for each distinct window width."""
    word_counts = items.words.per_text
    widths = np.minimum(word_counts, window_words)
    for width in np.unique(widths[widths > 0]).tolist():
        item_idx = np.flatnonzero(widths == width)
        yield concat_ranges(
            items.words.first[item_idx], word_counts[item_idx] - width + 1
        ), width


def _locate_spans(
    texts: Texts, tokens: WordString, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Convert inclusive word ranges [`first`, `last`] in a batch to text indices and text-relative spans."""
    words = tokens.words
    text_idx = np.searchsorted(words.first, first, "right") - 1
    return text_idx, {
        "first_word": first - words.first[text_idx],
        "end_word": last + 1 - words.first[text_idx],
        "start_byte": words.starts[first] - texts.offsets[text_idx],
        "end_byte": words.ends[last] - texts.offsets[text_idx],
    }


def _search_by_join(
    documents: DataFrame,
    items: DataFrame,
    name: str,
    window_words: int,
    screen_bytes: int,
) -> DataFrame:
    """Add the same matches as `BenchmarkIndex.search` using a join, so that no task holds the full window table."""
    windows = materialize(
        items.mapInArrow(
            partial(_window_rows, window_words), _WINDOWS_SCHEMA
        ).distinct()
    )
    width_counts = dict(windows.groupBy("width").count().collect())
    size_bytes = min(
        _PREFILTER_BYTES_PER_WINDOW * sum(width_counts.values()), screen_bytes
    )
    screen = documents.sparkSession.sparkContext.broadcast(
        Screen.build(items, partial(_iter_pattern_batches, window_words), size_bytes)
    )

    text_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    keyed_docs = documents.select(text_key.alias("text_key"), "text")
    span_ddl = ", ".join(f"{field} bigint" for field in _SPAN_TYPE.names)
    schema = f"text_key {dict(keyed_docs.dtypes)['text_key']}, bucket bigint, spelling binary, {span_ddl}"
    candidates = materialize(
        keyed_docs.mapInArrow(
            partial(_candidate_rows, screen, list(width_counts)), schema
        )
    )
    matches = materialize(
        _match_candidates(candidates, windows).select(struct("*").alias(name))
    )

    hinted_matches = (
        broadcast(matches) if fits_broadcast(matches) else matches.hint("merge")
    )
    n_words = make_text_udf(
        lambda texts: pa.array(texts.lower().runs(WORD_BYTES).per_text), pa.int64()
    )("text")
    array_fields = (
        coalesce(col(name)[field], array()).alias(field) for field in ("spans", "items")
    )
    joined = documents.join(hinted_matches, text_key == col(name)["text_key"], "left")
    return joined.withColumn(name, struct(n_words.alias("n_words"), *array_fields))


def _match_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Verify each candidate against the windows in its bucket, and return `spans` and `items` per matched text."""
    join_keys = ["bucket", "spelling"]
    verified = lookup(
        candidates, windows, join_keys, "left_semi", spread_by="text_key, first_word"
    )
    matches = materialize(verified.distinct())

    window_spec = Window.partitionBy("text_key").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = (
        matches.withColumn("opens", col("first_word") >= coalesce(prev_max_end, lit(0)))
        .withColumn("passage", count_if("opens").over(window_spec))
        .groupBy("text_key", "passage")
        .agg(
            *(
                agg_fn(field).alias(field)
                for agg_fn, field in zip(
                    (F.min, F.max) * 2, _SPAN_TYPE.names, strict=True
                )
            )
        )
    )
    spans = passages.groupBy("text_key").agg(
        sort_array(collect_list(struct(*_SPAN_TYPE.names))).alias("spans")
    )

    matched_windows = matches.select("text_key", *join_keys).distinct()
    items = lookup(matched_windows, windows, join_keys, "inner", spread_by="text_key")
    return spans.join(
        items.groupBy("text_key").agg(collect_set("item_id").alias("items")), "text_key"
    )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    offset = 0
    for texts in Texts.slices(batch["text"]):
        yield batch.slice(offset, len(texts)), texts
        offset += len(texts)


def _iter_pattern_batches(
    window_words: int, items: pa.RecordBatch
) -> Iterator[PatternBatch]:
    for source in map(_tokenize, Texts.slices(items["text"])):
        for window_starts, width in _windows(source, window_words):
            yield from (
                (source, starts, width) for starts in split_into_batches(window_starts)
            )


def _window_rows(
    window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items, texts in chain.from_iterable(map(_slice_batch, batches)):
        source = _tokenize(texts)
        item_idx = source.words.owners
        for window_starts, width in _windows(source, window_words):
            for starts in split_into_batches(window_starts):
                metadata = {
                    "width": np.full(len(starts), width, np.int32),
                    "item_id": items["item_id"].take(item_idx[starts]),
                }
                yield pa.record_batch(
                    _window_key_columns(source, starts, width) | metadata
                )


def _candidate_rows(
    screen: Broadcast, widths: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in chain.from_iterable(map(_slice_batch, batches)):
        tokens = _tokenize(texts)
        for width in widths:
            for starts in filter(
                len, split_into_batches(screen.value.passing(tokens, width))
            ):
                text_idx, spans = _locate_spans(
                    texts, tokens, starts, starts + width - 1
                )
                yield pa.record_batch(
                    {"text_key": rows["text_key"].take(text_idx)}
                    | _window_key_columns(tokens, starts, width)
                    | spans
                )


def _window_key_columns(tokens: WordString, starts: np.ndarray, width: int) -> dict:
    return {
        "bucket": bucket_keys(tokens, starts, width),
        "spelling": tokens.spellings(starts, width),
    }
