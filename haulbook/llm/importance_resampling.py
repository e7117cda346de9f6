"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log-likelihood ratio between the
target and source models. Adding Gumbel noise and taking the top k scores samples without replacement, in proportion
to the likelihood ratio. Log values are stored as integer thousandths, so sums do not depend on summation order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from haulbook.llm.columns import unique_column_name
from haulbook.llm.ngram_checksums import compute_ngram_checksums
from haulbook.llm.selection import kth_least, compare_to_key
from haulbook.llm.texts import (
    Runs,
    Texts,
    build_byte_class_table,
    to_struct_array,
    sum_segments,
    make_text_udf,
)
from haulbook.operators.joins import lookup
from haulbook.operators.numbering import assign_ids
from haulbook.sources.scratch import materialize

UNITS_PER_NAT = 1000

_WORD_BYTES = build_byte_class_table(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
)
_WEIGHT_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_features": pa.int64(), "weight": pa.int64()}
)


@dataclass(frozen=True)
class ImportanceResampler:
    """Samples a fraction `share` (rounded down) of the documents (doc_id, text) with at least `min_words` words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Features are n-grams
    of up to `longest_run` words, hashed into `buckets` buckets with add-one smoothing.

    A null text has no words and a weight of 0. Texts are never truncated. Score ties are broken by ascending id.
    Duplicate rows count separately and get consecutive ranks, up to the sample size. A row with a null id gets a
    weight but no score, and is excluded from sampling. An empty target gives a uniform distribution over buckets,
    an empty corpus returns no rows, and other columns are ignored.
    """

    share: Fraction = Fraction(5, 100)
    min_words: int = 20
    longest_run: int = 3
    buckets: int = 10_000
    seed: int = 42

    def draw(self, documents: DataFrame, target: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_words`, `n_features`, `weight`, `score` and 1-based `rank`.

        Unsampled rows have a null rank. Texts are scanned twice and never shuffled, and only sampled scores are sorted.
        """
        scored = materialize(self._scored(documents, self.gains(documents, target)))
        is_eligible = (col("n_words") >= self.min_words) & col("score").isNotNull()
        sort_key = -col("score"), col("doc_id").cast("long")
        unranked = scored.withColumn("rank", lit(None).cast("long"))
        sample_size = math.floor(self.share * scored.where(is_eligible).count())
        if not sample_size:
            return unranked

        cutoff = kth_least(scored.where(is_eligible).select(*sort_key), sample_size)
        is_selected = is_eligible & (compare_to_key(cutoff, *sort_key) <= 0)
        ranked = assign_ids(
            scored.where(is_selected), "rank", [*sort_key, "n_words"], after=0
        )
        # Ties on the cutoff key can push the row count past the sample size.
        return ranked.withColumn(
            "rank", when(col("rank") <= sample_size, col("rank"))
        ).union(unranked.where(~is_selected))

    def keep_drawn(self, documents: DataFrame, target: DataFrame) -> DataFrame:
        """Return the rows whose `doc_id` was sampled, preserving all columns."""
        join_key = unique_column_name(documents, "drawn_id")
        sampled_ids = (
            self.draw(documents, target)
            .where("rank IS NOT NULL")
            .select(col("doc_id").alias(join_key))
        )
        return lookup(
            documents.withColumn(join_key, col("doc_id")),
            sampled_ids,
            [join_key],
            "left_semi",
        ).drop(join_key)

    def gains(self, documents: DataFrame, target: DataFrame) -> np.ndarray:
        """Return the log ratio of target to source feature probability for each bucket."""
        source_counts = self._bucket_counts(documents) + 1.0
        target_counts = self._bucket_counts(target) + 1.0
        ratios = (
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
        return np.array(
            [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios.tolist()],
            np.int64,
        )

    def _bucket_counts(self, documents: DataFrame) -> np.ndarray:
        def count_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets + 1, np.int64)
            for texts in (
                texts for batch in batches for texts in Texts.slices(batch["text"])
            ):
                for buckets in self._features(texts)[1]:
                    counts += np.bincount(buckets, minlength=len(counts))
            nonempty_buckets = np.flatnonzero(counts[:-1])
            yield pa.record_batch(
                [nonempty_buckets, counts[nonempty_buckets]], ["bucket", "features"]
            )

        totals = np.zeros(self.buckets, np.int64)
        partial_counts = documents.select("text").mapInArrow(
            count_features, "bucket bigint, features bigint"
        )
        nonempty_buckets, counts = (
            partial_counts.groupBy("bucket").sum("features").toArrow().columns
        )
        totals[nonempty_buckets.to_numpy()] = counts.to_numpy()
        return totals

    def _scored(self, documents: DataFrame, log_ratios: np.ndarray) -> DataFrame:
        log_ratios = np.append(log_ratios, 0)

        def compute_weights(texts: Texts) -> pa.StructArray:
            words, features = self._features(texts)
            return to_struct_array(
                n_words=words.per_text,
                n_features=sum(
                    (words.per_text - offset).clip(0)
                    for offset in range(self.longest_run)
                ),
                weight=sum_segments(
                    sum(log_ratios.take(buckets) for buckets in features), words.first
                ),
            )

        digest = sha2(concat(lit(f"{self.seed}:"), col("doc_id").cast("string")), 256)
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
        gumbel_noise = floor(-UNITS_PER_NAT * ln(-ln(uniform)))
        weighted = documents.select(
            "doc_id",
            make_text_udf(compute_weights, _WEIGHT_RESULT_TYPE)("text").alias(
                "weighed"
            ),
        )
        return weighted.select(
            "doc_id", "weighed.*", (col("weighed.weight") + gumbel_noise).alias("score")
        )

    def _features(self, texts: Texts) -> tuple[Runs, list[np.ndarray]]:
        """Return the words and, for each n, the bucket of the n-gram starting at each word (`self.buckets` if none)."""
        texts = texts.lower()
        words, features = texts.runs(_WORD_BYTES), []
        for checksums, invalid in compute_ngram_checksums(
            texts.data, words, self.longest_run
        ):
            features.append(checksums % np.uint32(self.buckets))
            features[-1][invalid] = self.buckets
        return words, features
