"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Training needs no join. Words are counted and assigned ids, then the highest-order n-grams are counted. Each shard
emits what the next lower order needs: continuation counts (distinct left extensions) for suffixes, and context
statistics for prefixes. The tables store these counts, and probabilities are interpolated at scoring time.

Texts are split on ASCII whitespace with A-Z lowercased, and an end-of-text token is appended. The context of a text's
first words is padded with start tokens. Words are identified by a 64-bit hash. No n-grams are pruned.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from haulbook.llm.hash_arrays import HashArrays
from haulbook.llm.ngram_counts import NgramCounter, Sightings, ngram_hashes
from haulbook.llm.row_batches import map_batches, map_rows
from haulbook.llm.texts import (
    NOT_WHITESPACE,
    SpanHasher,
    Texts,
    to_struct_array,
    make_text_udf,
)
from haulbook.sources.paths import SharedPath
from haulbook.sources.scratch import materialize, scratch_scope

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
"""Discounts for counts of 1, 2 and 3+, used when a corpus is too small or too uniform to estimate them."""

_END_HASH = np.uint64(1)
_START, _FIRST_WORD = 1, 2
"""Word ids. Id 0 is reserved for out-of-vocabulary words."""

_BYTES_PER_BATCH = 4 << 20

_SCORE_TYPE = pa.struct(
    dict.fromkeys(("n_tokens", "n_known"), pa.int64())
    | dict.fromkeys(("base_score", "score", "perplexity"), pa.float64())
)


@dataclass(frozen=True)
class ModelFiles:
    """The model tables stored in `folder`."""

    folder: str
    order: int
    word_shards: int
    gram_shards: int
    count_type: str

    @cached_property
    def words(self) -> HashArrays:
        """The vocabulary table, holding each word's id and count. More frequent words get smaller ids."""
        return HashArrays(
            f"{self.folder}/words", self.word_shards, 2, self.count_type, tail_bits=64
        )

    @cached_property
    def grams(self) -> dict[int, HashArrays]:
        """The n-gram count tables by order. Lower orders hold continuation counts (distinct left extensions).

        Each lower-order n-gram also stores its context statistics: the sum of its successors' counts, and how many
        of those counts are 1, 2 and 3+.
        """

        def make_table(order: int) -> HashArrays:
            shards = self.word_shards if order == 1 else self.gram_shards
            return HashArrays(
                f"{self.folder}/{order}-grams",
                shards,
                1 if order == self.order else 5,
                self.count_type,
            )

        return {order: make_table(order) for order in range(1, self.order + 1)}


@dataclass(frozen=True)
class NgramModel:
    """A model trained on `tokens` tokens (`vocabulary` distinct), with three `discounts` per order, lowest first."""

    files: ModelFiles
    tokens: int
    vocabulary: int
    empty_context: Sequence[int]
    discounts: Sequence[Sequence[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        metadata = json.loads(SharedPath(spark, f"{folder}/model.json").read_text())
        return cls(
            **metadata
            | {
                "files": ModelFiles(
                    **metadata["files"] | {"folder": SharedPath(spark, folder).uri}
                )
            }
        )

    def score(self, texts: Texts) -> pa.StructArray:
        tokens = _Tokens(texts, self.files.words)
        # Compute unigram probabilities once per distinct word. The n-gram of only start tokens is appended to
        # each lookup because it is the context of every text's first token.
        stats = self.files.grams[1].look_up(
            ngram_hashes([np.insert(tokens.numbers, len(tokens.numbers), _START)])
        )
        probs = self._interpolate(
            1, stats[:-1, 0], np.array([self.empty_context]), 1 / (self.vocabulary + 1)
        )
        probs = probs.take(tokens.words)
        stats = stats.take(np.append(tokens.words, -1), axis=0)
        for order in range(2, self.files.order + 1):
            contexts = np.roll(stats, 1, axis=0)[:-1, 1:]
            contexts[tokens.firsts] = stats[-1, 1:]
            ngrams = [
                np.insert(word_ids, len(word_ids), _START)
                for word_ids in tokens.grams(order)
            ]
            stats = self.files.grams[order].look_up(ngram_hashes(ngrams))
            probs = self._interpolate(order, stats[:-1, 0], contexts, probs)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, tokens.firsts)

        baseline_log_probs = np.log10(
            (tokens.counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1))
        )
        scores = sum_per_text(np.log10(probs))
        return to_struct_array(
            n_tokens=tokens.per_text,
            n_known=sum_per_text((tokens.counts > 0).take(tokens.words)),
            base_score=sum_per_text(baseline_log_probs.take(tokens.words)),
            score=scores,
            perplexity=10 ** (-scores / tokens.per_text),
        )

    def _interpolate(
        self,
        order: int,
        counts: np.ndarray,
        contexts: np.ndarray,
        lower_order_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Return n-gram probabilities by interpolating discounted counts with the lower-order probabilities."""
        discounts = self.discounts[order - 1]
        totals = contexts[:, 0]
        discounted = counts - np.array([0, *discounts]).take(
            counts.astype(np.int64), mode="clip"
        )
        backoff_mass = sum(
            discount * contexts[:, i] for i, discount in enumerate(discounts, 1)
        )
        return np.where(
            totals > 0,
            (discounted + backoff_mass * lower_order_probs) / np.maximum(totals, 1),
            lower_order_probs,
        )


@scratch_scope()
def train_ngram_model(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    shard_entries: int = 1 << 19,
    fan_out: int = 512,
) -> NgramModel:
    """Train a model on `text` and write it to `folder`, which must be new or empty and accessible to all executors.

    Each task holds about `shard_entries` n-grams and writes to at most `fan_out` partitions per shuffle.
    A null text is treated as empty and yields one end token. Duplicate rows all count; other columns are ignored.
    Empty input gives a model in which every token is out of vocabulary and has probability 1.
    """
    spark = documents.sparkSession
    target = SharedPath(spark, folder)
    if target.child_names():
        raise FileExistsError(f"{target.uri} is not empty")
    texts = documents.select("text")
    with scratch_scope():
        partial_counts = texts.mapInArrow(_count_words, "hash bigint, count bigint")
        word_counts = materialize(
            partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
        )
        vocab_size, num_tokens = word_counts.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        word_shards, gram_shards = (
            max(ceil(size / shard_entries), 1) for size in (vocab_size, num_tokens)
        )
        count_type = np.min_scalar_type(
            max(num_tokens, vocab_size * word_shards + _FIRST_WORD)
        ).name
        files = ModelFiles(target.uri, order, word_shards, gram_shards, count_type)
        _store_vocabulary(word_counts, files.words)

    counters = [
        NgramCounter(files.grams[n], n, shard_entries, fan_out)
        for n in range(order, 0, -1)
    ]
    blocks = counters[0].send(texts, partial(_extract_highest_order_ngrams, files))
    for higher, lower in zip(counters, counters[1:], strict=False):
        blocks = higher.gather(
            blocks,
            partial(lower.send, sight=partial(_store_and_emit_lower_order, higher)),
        )
    materialize(counters[-1].gather(blocks, partial(_store_lowest_order, counters[-1])))

    counts_of_counts = _compute_counts_of_counts(spark, files)
    total, ones, twos, *three_plus = counts_of_counts[0]
    discounts = [
        _estimate_discounts(order_counts[1:5]) for order_counts in counts_of_counts
    ]
    model = NgramModel(
        files, num_tokens, vocab_size, [total, ones, twos, sum(three_plus)], discounts
    )
    SharedPath(spark, f"{folder}/model.json").create_text(
        json.dumps(asdict(model), indent=1)
    )
    return model


def score_texts(
    documents: DataFrame, model: NgramModel, output_col: str = "likelihood"
) -> DataFrame:
    """Score every token of each `text`, and add or replace the struct column `output_col`:

    n_tokens    the number of words, plus the end token
    n_known     the number of those tokens that occur in the training data
    base_score  the log10 probability under a baseline unigram model with add-0.5 smoothing
    score       the log10 probability under the model, with all out-of-vocabulary words mapped to one token
    perplexity  10 ** (-score / n_tokens)

    A null text is treated as empty. Scores depend only on the row's `text`, and no shuffle is needed.
    """
    return documents.withColumn(
        output_col, make_text_udf(model.score, _SCORE_TYPE, _BYTES_PER_BATCH)("text")
    )


class _Tokens:
    """Dictionary-encoded tokens. `words` indexes into the distinct words' ids (`numbers`) and training `counts`."""

    def __init__(self, texts: Texts, table: HashArrays):
        hashes, self.per_text = _token_hashes(texts)
        self.firsts = self.per_text.cumsum() - self.per_text
        encoded = pa.array(hashes).dictionary_encode()
        self.words = encoded.indices.to_numpy().astype(np.int64)
        self.numbers, self.counts = table.look_up(
            encoded.dictionary.to_numpy()
        ).T.copy()

    def grams(self, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token, as one array of word ids per n-gram position."""
        word_ids = [self.numbers.take(self.words)]
        for _ in range(order - 1):
            word_ids.insert(0, np.roll(word_ids[0], 1))
            word_ids[0][self.firsts] = _START
        return word_ids


def _token_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.lower()
    words = texts.runs(NOT_WHITESPACE)
    return (
        np.insert(
            SpanHasher(texts.data)(words.starts, words.ends), words.first[1:], _END_HASH
        ),
        words.per_text + 1,
    )


def _text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[Texts]:
    return (
        texts
        for batch in batches
        for texts in Texts.slices(batch["text"], _BYTES_PER_BATCH)
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _text_slices(batches):
        yield pa.record_batch(
            pc.value_counts(_token_hashes(texts)[0].view(np.int64)).flatten(),
            ["hash", "count"],
        )


def _store_vocabulary(word_counts: DataFrame, table: HashArrays) -> None:
    """Write the vocabulary with ids in descending frequency order, interleaved across shards.

    Small ids keep the n-gram blocks compact.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        shard = TaskContext.get().partitionId()
        shard_words = pa.Table.from_batches(list(batches)).drop_null()
        hashes = shard_words["hash"].to_numpy().view(np.uint64)
        counts = shard_words["count"].to_numpy()
        order = np.argsort(hashes)
        ranks = pc.rank(-counts[order], tiebreaker="first").to_numpy() - 1
        table.write_shard(
            shard,
            hashes[order],
            [_FIRST_WORD + shard + ranks * table.shards, counts[order]],
        )
        yield (len(shard_words),)

    shard_placeholders = word_counts.sparkSession.range(
        0, table.shards, numPartitions=1
    ).selectExpr("id", "NULL")
    partitioned = word_counts.union(shard_placeholders).repartitionById(
        table.shards, pmod("hash", table.shards).cast("int")
    )
    materialize(map_batches(partitioned, write_partition, "entries bigint"))


def _extract_highest_order_ngrams(
    files: ModelFiles, batches: Iterable[pa.RecordBatch]
) -> Iterator[Sightings]:
    return (
        Sightings.once(_Tokens(texts, files.words).grams(files.order))
        for texts in _text_slices(batches)
    )


def _store_and_emit_lower_order(
    counter: NgramCounter, blocks: Iterator[pa.RecordBatch]
) -> list[Sightings]:
    word_ids, counts = counter.store(blocks)
    return [Sightings.once(word_ids[1:]), Sightings.once(word_ids[:-1], roles=counts)]


def _store_lowest_order(counter: NgramCounter, blocks: DataFrame) -> DataFrame:
    return map_batches(
        blocks, lambda batches: [(len(counter.store(batches)[1]),)], "entries bigint"
    )


def _compute_counts_of_counts(
    spark: SparkSession, files: ModelFiles
) -> list[tuple[int, ...]]:
    """Return, per order (lowest first), the sum of all counts and how many n-grams have count 1, 2, 3, 4 and 5+."""

    def summarize_shards(shards: Iterable[tuple]) -> Iterator[tuple]:
        for (shard,) in shards:
            for order in range(1, files.order + 1):
                if shard < files.grams[order].shards:
                    values, frequencies = files.grams[order].tally(shard)
                    by_count = [
                        int(frequencies[values[:, 0].clip(max=5) == count].sum())
                        for count in range(1, 6)
                    ]
                    yield order, int(values[:, 0] @ frequencies), *by_count

    sum_cols = ("total", "ones", "twos", "threes", "fours", "more")
    num_partitions = min(files.gram_shards, spark.sparkContext.defaultParallelism)
    shards = spark.range(0, files.gram_shards, numPartitions=num_partitions)
    per_shard = map_rows(
        shards,
        summarize_shards,
        ", ".join(f"{name} bigint" for name in ("length", *sum_cols)),
    )
    return [
        row[1:] for row in sorted(per_shard.groupBy("length").sum(*sum_cols).collect())
    ]


def _estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the three discounts from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return list(FALLBACK_DISCOUNTS)
    base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        count
        - (count + 1) * base * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else list(FALLBACK_DISCOUNTS)
