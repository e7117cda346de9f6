"""Semi joins that prefilter a large table with a Bloom filter to avoid shuffling unmatched rows.

A key set too large to broadcast can still fit as a Bloom filter of one byte per key. The filter has no false
negatives and a false positive rate of a few percent. Only the rows that pass it reach the exact join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from haulbook.functions.aggregates import aggregate
from haulbook.operators.joins import Lookup, lookup_all
from haulbook.operators.sizing import broadcast_limit
from haulbook.sources.scratch import materialize

WORDS_PER_BLOCK = 64

BITMAP_WEIGHT = 0.25
"""Bitmaps do not grow when decoded, so only this fraction of their size counts toward the broadcast threshold."""

_KEYS_PER_BLOCK = 8 * WORDS_PER_BLOCK
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12, 18)
)
_WORD = f"int(pmod(shiftright(_hash, 24), {WORDS_PER_BLOCK}))"


def semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    spread_by: str | None = None,
    null_safe: bool = False,
    growth: int = 1,
) -> DataFrame:
    """Return exactly the rows of `df` that match a row of `keys_df` on all its columns. See `lookup` for options."""
    key_lookup = Lookup(
        keys_df, keys_df.columns, "left_semi", null_safe=null_safe, growth=growth
    ).measured()
    if (
        not key_lookup.is_small
        and (candidates := apply_bloom_filter(df, key_lookup.table)) is not df
    ):
        # Hot key detection takes a separate pass, so materialize to avoid filtering the table twice.
        df = materialize(candidates) if spread_by else candidates
    return lookup_all(df, [key_lookup], spread_by)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that may match `keys_df`, or `df` itself if the filter is too large or the key types differ."""
    num_keys = keys_df.count()
    types_match = df.select(keys_df.columns).dtypes == keys_df.dtypes
    if not types_match or num_keys * BITMAP_WEIGHT > broadcast_limit(df.sparkSession):
        return df
    hash_expr = f"xxhash64({', '.join(keys_df.columns)}) AS _hash"
    block_expr = f"pmod(shiftright(_hash, 32), {num_keys // _KEYS_PER_BLOCK + 1})"
    words = aggregate(
        keys_df.selectExpr(hash_expr),
        [f"{block_expr} AS _block", f"{_WORD} AS _word"],
        f"bit_or({_MASK}) AS _bits",
    )
    bloom_filter = broadcast(materialize(pack_bitmap_blocks(words, "_block")))
    might_contain = expr(
        f"{block_expr} = _block AND (~_words[{_WORD}] & ({_MASK})) = 0"
    )
    return (
        df.selectExpr("*", hash_expr)
        .join(bloom_filter, might_contain, "left_semi")
        .drop("_hash")
    )


def pack_bitmap_blocks(words: DataFrame, *block_cols: str) -> DataFrame:
    """Pack each block's `_bits` into a dense array `_words`, indexed by `_word`, with zeros for missing words."""
    blocks = aggregate(
        words,
        block_cols,
        "map_from_entries(collect_list(struct(_word, _bits))) AS _set",
    )
    dense_array_expr = f"transform(sequence(0, {WORDS_PER_BLOCK - 1}), word -> coalesce(_set[word], 0)) AS _words"
    return blocks.selectExpr(*block_cols, dense_array_expr)
