"""An approximate trigram similarity join using MinHash LSH (Broder, 1997; Indyk and Motwani, 1998).

Two names share a min-hash with probability equal to their Jaccard similarity. Names that match on all min-hashes of a
*band* are verified exactly, so there are no false positives and only recall is probabilistic. Band length grows with the
number of names, which keeps the dissimilar pairs per band roughly linear in that number. More bands then restore recall.

Each name also has a bitmap of its trigrams. Every bit that differs between two bitmaps implies a trigram found in only
one of the names. The join condition drops pairs with too many such bits, so they are neither shuffled nor compared.
"""

import random
from dataclasses import dataclass
from math import ceil, comb, log

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from haulbook.functions.text import jaccard, trigrams
from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.operators.sizing import repartition_if_needed
from haulbook.sources.scratch import materialize

MIN_HASHES = 128
"""Signature length. Each band is a fixed random sample of the signature, so more bands need no extra min-hashes."""

_BACKGROUND_SIMILARITY = 0.25
"""Approximate similarity of two full names that share a first or last name."""


@dataclass(frozen=True)
class Banding:
    """LSH parameters: the number of `bands` and the min-hashes per band (`length`)."""

    length: int
    bands: int

    @classmethod
    def suited_to(cls, num_names: int, threshold: float, recall: float) -> "Banding":
        """Choose just enough bands to find a pair at the similarity `threshold` with probability `recall`."""
        if not (_BACKGROUND_SIMILARITY < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                f"The threshold must be above {_BACKGROUND_SIMILARITY}, and the recall below 1."
            )
        banding = cls(
            max(ceil(log(max(num_names, 1), 1 / _BACKGROUND_SIMILARITY)), 1), 1
        )
        while banding.chance_to_meet(threshold) < recall:
            banding = cls(banding.length, ceil(banding.bands * 1.1))
        return banding

    def chance_to_meet(self, similarity: float) -> float:
        """Return the probability that two names collide in any band, summing over the number of matching min-hashes."""
        miss_probability = 0.0
        for matches in range(MIN_HASHES + 1):
            probability = (
                comb(MIN_HASHES, matches)
                * similarity**matches
                * (1 - similarity) ** (MIN_HASHES - matches)
            )
            miss_probability += (
                probability
                * (1 - comb(matches, self.length) / comb(MIN_HASHES, self.length))
                ** self.bands
            )
        return 1 - miss_probability

    def meetings(self, names: DataFrame, threshold: float) -> DataFrame:
        """Return a candidate pair (`left_id` < `right_id`) for each band collision in `names` (name_id, grams).

        Pairs whose bitmaps prove their similarity is below `threshold` are filtered out.
        """
        rng = random.Random(0)
        bands = [
            tuple(rng.sample(range(MIN_HASHES), self.length)) for _ in range(self.bands)
        ]
        bands_sql = ", ".join(f"array({', '.join(map(str, band))})" for band in bands)
        signature = f"transform(sequence(1, {MIN_HASHES}), seed -> array_min(transform(codes, code -> hash(code, seed))))"
        band_hashes = ", ".join(f"least[band[{i}]]" for i in range(self.length))
        bitmap = "aggregate(codes, 0L, (bits, code) -> bits ^ shiftleft(1L, code))"
        features = (
            f"struct({signature} AS least, size(codes) AS size, {bitmap} AS bits)"
        )
        band_keys = materialize(
            repartition_if_needed(names, "name_id", growth=MIN_HASHES)
            .selectExpr(
                "name_id",
                "explode(array(transform(grams, gram -> hash(gram)))) AS codes",
            )
            .selectExpr("name_id", f"inline(array({features}))")
            .selectExpr("*", f"explode(array({bands_sql})) AS band")
            .selectExpr(
                f"xxhash64(band, {band_hashes}) AS key", "name_id", "size", "bits"
            )
        )
        left, right = (
            band_keys.toDF("key", f"{side}_id", f"{side}_size", f"{side}_bits")
            for side in ("left", "right")
        )
        max_hamming_distance = (
            f"{(1 - threshold) / (1 + threshold)}D * (left_size + right_size) + 1e-6"
        )
        condition = f"left_id < right_id AND bit_count(left_bits ^ right_bits) <= {max_hamming_distance}"
        return lookup(
            left, right, ["key"], "inner", spread_by="left_id", where=condition
        ).select("left_id", "right_id")


def find_similar_names_approx(
    names: DataFrame, threshold: float, recall: float = 0.995
) -> DataFrame:
    """Return pairs of distinct `words` (`left_words`, `right_words`) whose exact `similarity` is at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`; the probability rises with similarity.
    """
    distinct_names = names.where("words != ''").select("words").distinct()
    tokenized = materialize(
        distinct_names.withColumns(
            {"grams": trigrams("words"), "name_id": monotonically_increasing_id()}
        )
    )
    banding = Banding.suited_to(tokenized.count(), threshold, recall)
    candidates = materialize(banding.meetings(tokenized, threshold).distinct())

    def build_lookup(side: str) -> Lookup:
        return Lookup(
            tokenized.toDF(f"{side}_words", f"{side}_grams", f"{side}_id"),
            [f"{side}_id"],
            "inner",
        )

    return (
        lookup_all(
            candidates,
            [build_lookup("left"), build_lookup("right")],
            "left_id, right_id",
        )
        .select(
            "left_words",
            "right_words",
            jaccard("left_grams", "right_grams").alias("similarity"),
        )
        .where(f"similarity >= {threshold}D")
    )
