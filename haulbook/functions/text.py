"""Normalization and tokenization for matching manually entered names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    col,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    translate,
    try_divide,
    when,
)

# ASCII transliterations for Latin letters that have no Unicode decomposition.
STROKED_LETTERS = {"ø": "o", "ł": "l", "đ": "d", "Ø": "O", "Ł": "L", "Đ": "D"}
LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe", "ẞ": "SS", "Æ": "AE", "Œ": "OE"}

_NOT_ASCII_ALPHANUMERIC = r"\P{Alnum}"


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented Latin letter to its base letter. The Angstrom sign is the highest such code point."""
    base_letters = {}
    for letter in map(chr, range(0x80, ord("\N{ANGSTROM SIGN}") + 1)):
        base = unicodedata.normalize("NFD", letter)[0]
        base = STROKED_LETTERS.get(base, base)
        if base != letter and (
            base in LIGATURES or (base.isascii() and base.isalpha())
        ):
            base_letters[letter] = base
    return base_letters


_BASE_LETTERS = _build_base_letter_map()


def fold_accents(text: Column) -> Column:
    """Transliterate Latin letters to ASCII, preserving case: `Muñoz` becomes `Munoz` and `Weiß` becomes `Weiss`."""
    folded = translate(text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))
    for ligature, replacement in LIGATURES.items():
        folded = replace(folded, lit(ligature), lit(replacement))
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(regexp_replace(folded, r"\p{M}+", ""))


def name_key(column: str, fold: bool = False) -> Column:
    """Build a match key from a name's ASCII letters and digits. Accented letters are dropped unless `fold` is set."""
    return regexp_replace(
        fold_accents(col(column)) if fold else column, _NOT_ASCII_ALPHANUMERIC, ""
    )


def words(column: str) -> Column:
    """Tokenize a name into an array of lowercase, accent-folded alphanumeric words."""
    normalized = regexp_replace(fold_accents(col(column)), _NOT_ASCII_ALPHANUMERIC, " ")
    return array_remove(split(lower(normalized), " "), "")


def word_set(column: str) -> Column:
    """Join a name's distinct words in sorted order: `Peña, Ana` and `ANA PENA` both become `ana pena`."""
    return array_join(sort_array(array_distinct(words(column))), " ")


def trigrams(words_expr: str) -> Column:
    """Return distinct character trigrams of space-separated words, padding each with two spaces before, one after."""
    padded = expr(f"concat('  ', replace({words_expr}, ' ', '  '), ' ')")
    # Use a lookahead because trigrams overlap. Skip those ending in two spaces, which would span two words.
    return array_distinct(regexp_extract_all(padded, lit("(?=(.(?!  )..))"), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays, or null if both are empty."""
    return try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )
