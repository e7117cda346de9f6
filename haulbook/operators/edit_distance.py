"""An exact Levenshtein distance join that uses blocking keys to avoid a cross join.

Each text is split into a fixed number of segments. `d` edits can change at most `d` of them, and shift the
others by a few positions. Two texts within that distance therefore match outside some `d` segments, and are
joined on a hash of the remaining segments. The number of keys per text does not depend on its length.

Many texts can share a key, such as site names with a long common prefix. Matching texts in such a block
differ only in the excluded segments, so those segments are recursively split and hashed in the same way.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame

from haulbook.operators.joins import lookup
from haulbook.operators.sizing import repartition_if_needed
from haulbook.sources.scratch import materialize

SEGMENTS = {1: 12, 2: 8}
"""Segments per text for each supported distance. More segments mean fewer false positives but more keys."""

CROWD = 128
"""Maximum right-side texts per key. Larger blocks are split until their excluded segments are single characters."""


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return all `left_text`, `right_text` pairs within `max_distance` edits, with their `distance`.

    Exact matches are included. Both inputs need a `text` column. The left side generates more keys per text,
    so pass the smaller input as `left`.
    """
    pairs = candidate_pairs(left, right, max_distance).distinct()
    distance_sql = f"levenshtein(left_text, right_text, {max_distance}) AS distance"
    return pairs.selectExpr("*", distance_sql).where("distance >= 0")


def candidate_pairs(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Return a `left_text`, `right_text` pair per shared blocking key, covering all pairs within `max_distance`."""
    if max_distance not in SEGMENTS:
        raise ValueError(f"The distance must be one of {sorted(SEGMENTS)}.")
    left_keys, right_keys = (
        side.selectExpr(f"text AS {name}", "0L AS context", "text")
        for side, name in ((left, "left_text"), (right, "right_text"))
    )
    pairs = []
    while True:
        left_keys, right_keys = _hash_remaining_segments(
            left_keys, max_distance, (-1, 0, 1)
        ), materialize(_hash_remaining_segments(right_keys, max_distance, (0,)))
        key_counts = (
            right_keys.where(f"length(text) > {max_distance}")
            .groupBy("context")
            .count()
        )
        hot_keys = materialize(key_counts.where(f"count > {CROWD}").select("context"))
        small_blocks = lookup(
            right_keys, hot_keys, ["context"], "left_anti", spread_by="right_text"
        ).drop("text")
        joined = lookup(
            left_keys.drop("text"),
            small_blocks,
            ["context"],
            "inner",
            spread_by="left_text",
        )
        pairs.append(joined.drop("context"))
        if hot_keys.isEmpty():
            return reduce(DataFrame.union, pairs)
        left_keys, right_keys = (
            lookup(side, hot_keys, ["context"], "left_semi", spread_by="text")
            for side in (left_keys, right_keys)
        )
        left_keys = materialize(left_keys)


def _hash_remaining_segments(
    texts: DataFrame, max_distance: int, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Hash all but `max_distance` segments of `text` into a new `context`; the excluded ones become the new `text`.

    Emits one row per combination of excluded segments (`spoiled`) and their length changes (`grown`).
    Segment boundaries are based on the text length before those edits (`original`).
    """
    num_segments = SEGMENTS[max_distance]

    def explode_sql(options: Iterable[tuple[int, ...]]) -> str:
        arrays = (f"array({', '.join(map(str, option))})" for option in options)
        return f"explode(array({', '.join(arrays)}))"

    def boundary_sql(segment: str) -> str:
        return f"int(({segment}) * original DIV {num_segments})"

    starts = ["0", *(boundary_sql(f"spoiled[{n}] + 1") for n in range(max_distance))]
    ends = [
        *(boundary_sql(f"spoiled[{n}]") for n in range(max_distance)),
        "int(original)",
    ]
    shifts = [
        " + ".join(["0", *(f"grown[{n}]" for n in range(prior_edits))])
        for prior_edits in range(max_distance + 1)
    ]
    remaining_segments = [
        f"substring(text, {start} + {shift} + 1, {end} - {start})"
        for start, end, shift in zip(starts, ends, shifts, strict=True)
    ]
    excluded_segments = [
        f"substring(text, {end} + {shift} + 1, {start} - {end} + grown[{n}])"
        for n, (end, shift, start) in enumerate(
            zip(ends, shifts, starts[1:], strict=False)
        )
    ]
    return (
        repartition_if_needed(texts.distinct(), "text", growth=50)
        .selectExpr(
            "*", f"{explode_sql(product(length_deltas, repeat=max_distance))} AS grown"
        )
        .selectExpr("*", f"bigint(length(text) - ({shifts[-1]})) AS original")
        .where("original >= 0")
        .selectExpr(
            "*",
            f"{explode_sql(combinations(range(num_segments), max_distance))} AS spoiled",
        )
        .selectExpr(
            texts.columns[0],
            f"xxhash64(context, original, spoiled, {', '.join(remaining_segments)}) AS context",
            f"concat({', '.join(excluded_segments)}) AS text",
        )
    )
