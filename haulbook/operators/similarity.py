"""An exact trigram similarity join that avoids comparing all pairs.

Each name's trigrams are ordered from rare to common. Two names with enough overlap must share two of
their rarest, so prefix filtering joins them on pairs of rare trigrams (Wang, Li and Feng, SIGMOD 2012).
Two cheap upper bounds on the overlap, a positional filter (Xiao et al., WWW 2008) and a bitmap filter
(Sandes, Teodoro and Melo, 2020), prune most candidates before they are shuffled and verified.
Very frequent signatures are extended with a third trigram, and any that remain skewed are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr

from haulbook.functions.text import jaccard, trigrams
from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.operators.sizing import repartition_if_needed
from haulbook.sources.scratch import materialize

LONG_NAME = 64
"""Names with more trigrams than this would produce too many pairs, so they are joined on single trigrams."""

CROWD = 256
"""A trigram pair that is a signature of more right-side names than this is extended with a third trigram."""

_CODE_BITS = 24


def similar_names(
    left: DataFrame, right: DataFrame | None, threshold: float
) -> DataFrame:
    """Return all `left_words`, `right_words` pairs whose trigram Jaccard `similarity` is at least `threshold`.

    Both inputs need a `words` column built by `word_set`. If `right` is None, `left` is self-joined,
    and each pair of distinct names appears once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    names = left.selectExpr("words", "true AS on_left", f"{right is None} AS on_right")
    if right is not None:
        names = names.union(right.selectExpr("words", "false", "true"))
    encoded = materialize(_encode_trigrams_by_frequency(names))

    def build_signatures(side: str) -> DataFrame:
        return _signatures(
            repartition_if_needed(encoded.where(f"on_{side}"), "name_id", growth=20),
            threshold,
        )

    signature_counts = (
        build_signatures("right").where("i < j").groupBy("signature").count()
    )
    hot_signatures = materialize(
        signature_counts.where(f"count > {CROWD}").selectExpr(
            "signature", "true AS is_crowded"
        )
    )

    def build_join_side(side: str) -> DataFrame:
        return _extend_signatures(
            lookup(
                build_signatures(side),
                hot_signatures,
                ["signature"],
                spread_by="name_id",
            ),
            threshold,
        ).selectExpr(
            "signature",
            f"name_id AS {side}_id",
            *(f"{col} AS {side}_{col}" for col in ("size", "bits", "at_most")),
        )

    def build_name_lookup(side: str) -> Lookup:
        columns = (
            f"name_id AS {side}_id",
            f"words AS {side}_words",
            f"grams AS {side}_grams",
        )
        return Lookup(
            encoded.where(f"on_{side}").selectExpr(*columns), [f"{side}_id"], "inner"
        )

    min_overlap = f"{threshold / (1 + threshold)}D * (left_size + right_size) - 1e-6"
    bitmap_bound = "(left_size + right_size - bit_count(left_bits ^ right_bits)) DIV 2"
    candidate_filter = (
        f"least(left_at_most, right_at_most, {bitmap_bound}) >= {min_overlap}"
    )
    if right is None:
        candidate_filter += " AND left_id < right_id"
    right_signatures = materialize(build_join_side("right"))
    pairs = lookup(
        build_join_side("left"),
        right_signatures,
        ["signature"],
        "inner",
        spread_by="left_id",
        where=candidate_filter,
    )
    candidates = materialize(pairs.select("left_id", "right_id").distinct())
    return (
        lookup_all(
            candidates,
            [build_name_lookup("left"), build_name_lookup("right")],
            "left_id, right_id",
        )
        .select(
            "left_words",
            "right_words",
            jaccard("left_grams", "right_grams").alias("similarity"),
        )
        .where(f"similarity >= {threshold}D")
    )


def _encode_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Encode each distinct name's trigrams as integers sorted by frequency (`grams`) and a 64-bit bitmap (`bits`)."""
    distinct_names = (
        names.where("words != ''")
        .groupBy("words")
        .agg(expr("bool_or(on_left) AS on_left"), expr("bool_or(on_right) AS on_right"))
    )
    name_trigrams = distinct_names.withColumn("piece", explode(trigrams("words")))
    # Letters, digits and the space allow at most 37 ** 3 trigrams, which bounds each name's array and the vocabulary.
    gram_expr = (
        f"shiftleft(count(*), {_CODE_BITS}) + bigint(conv(hex(piece), 16, 10)) AS gram"
    )
    vocabulary = broadcast(name_trigrams.groupBy("piece").agg(expr(gram_expr)))
    return (
        name_trigrams.join(vocabulary, "piece")
        .groupBy("words", "on_left", "on_right")
        .agg(
            expr("sort_array(collect_list(gram)) AS grams"),
            expr("bit_or(shiftleft(1L, hash(piece))) AS bits"),
        )
        .selectExpr(
            "*", "size(grams) AS size", "monotonically_increasing_id() AS name_id"
        )
    )


def _signatures(names: DataFrame, threshold: float) -> DataFrame:
    """Generate each name's signatures (join keys) from its trigrams at positions `i` and `j`."""
    # A single trigram is encoded as a pair with itself. This covers names that may match a long name,
    # and names so short that one shared trigram is enough.
    needs_single_trigrams = (
        f"size > {threshold} * {LONG_NAME} OR {threshold} * size <= 1"
    )
    min_j = f"if({needs_single_trigrams}, i, i + 1)"
    max_j = f"if(size <= {LONG_NAME}, least(spare + 2, size), i)"
    return (
        names.selectExpr("*", f"size - int(ceil({threshold} * size)) AS spare")
        .selectExpr("*", "explode(sequence(1, spare + 1)) AS i")
        .selectExpr("*", f"explode(sequence({min_j}, {max_j})) AS j")
        .selectExpr(
            "*",
            f"shiftleft({_trigram_code('i')}, {_CODE_BITS}) + {_trigram_code('j')} AS signature",
        )
    )


def _extend_signatures(signatures: DataFrame, threshold: float) -> DataFrame:
    """Extend each hot signature with a third trigram at position `k`.

    A name that may match on only two shared trigrams also keeps the original pair. `at_most` is an upper bound
    on the overlap, assuming the signature holds the rarest shared trigrams.
    """
    min_k = f"if(is_crowded AND {threshold} * size > 2, j + 1, j)"
    max_k = "if(is_crowded, least(spare + 3, size), j)"
    return signatures.selectExpr(
        "*", f"explode(sequence({min_k}, {max_k})) AS k"
    ).selectExpr(
        "name_id",
        "size",
        "bits",
        f"if(k = j, signature, xxhash64(signature, {_trigram_code('k')})) AS signature",
        "size - k + 1 + int(i < j) + int(j < k) AS at_most",
    )


def _trigram_code(position: str) -> str:
    return f"(grams[{position} - 1] & {2**_CODE_BITS - 1})"
