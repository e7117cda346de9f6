"""Exact substring joins that use an inverted n-gram index to avoid a cross join."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.operators.screen import semi_join
from haulbook.operators.sizing import materialize_if_large, repartition_if_needed
from haulbook.sources.scratch import materialize

ANCHOR_WIDTHS = (0, 1, 2, 4, 8, 12, 16)
"""N-gram lengths to index. Length 0 is needed to match empty fragments."""

PROBE_DEPTHS = (16, 1000)
"""Top-k limit for each round. For limits up to 1,000, Spark prunes each group within every task before the shuffle."""

NGRAMS_PER_ROW = 100
"""A rough estimate for names. It only affects how small inputs are repartitioned."""


def containment_join(
    fragments: DataFrame,
    texts: DataFrame,
    inside: Mapping[str, str],
    text_id: str,
    index: DataFrame | None = None,
) -> DataFrame:
    """Join rows where the text contains the fragment for every `fragment column: text column` pair in `inside`.

    The rows of `fragments` must be distinct and have no nulls. Each is joined on one anchor, an n-gram
    that every matching text must contain, and then checked against the full predicate. The anchor comes
    from the column that is most selective in `texts`, so a common value is only probed when the row has
    no rarer one. To join the same texts repeatedly, pass the materialized result of `build_ngram_index`.
    """
    index = (
        build_ngram_index(texts, inside.values(), text_id) if index is None else index
    )
    anchors = _candidate_anchors(materialize_if_large(fragments), inside)
    postings = materialize_if_large(_get_postings(anchors, index, text_id, len(inside)))
    probes = _select_rarest_anchors(anchors, postings, len(inside))
    candidates = lookup(postings, texts, [text_id], "inner")
    condition = " AND ".join(_containment_conditions(inside))
    pairs = lookup(
        candidates,
        probes.drop("texts"),
        ["anchor"],
        "inner",
        spread_by=text_id,
        where=condition,
    )
    return pairs.drop("anchor")


def first_containing(
    fragments: DataFrame,
    texts: DataFrame,
    inside: Mapping[str, str],
    equal: tuple[str, str],
    text_id: str,
    preference: str,
    index: DataFrame | None = None,
) -> DataFrame:
    """Like `containment_join`, but return only the minimum `preference` among each fragment row's matches.

    `equal` is an extra (fragment column, text column) equality condition, skipped when the fragment value is null.
    Each anchor's texts are probed in preference order, with a higher limit each round. Matched rows are excluded
    from later rounds, so a fragment found in nearly every text is compared with only the first few. Texts are
    fetched and ranked only for anchors selected by the remaining rows; for other anchors, only ids are counted.
    """
    equality_anchor = f"xxhash64(-1, {equal[0]}) AS anchor"
    fragments = materialize(fragments)
    anchors = _candidate_anchors(fragments, inside).union(
        fragments.where(f"{equal[0]} IS NOT NULL").selectExpr("*", equality_anchor)
    )
    ngram_index = (
        build_ngram_index(texts, inside.values(), text_id) if index is None else index
    )
    index = ngram_index.union(texts.selectExpr(text_id, f"xxhash64(-1, {equal[1]})"))
    postings = materialize(_get_postings(anchors, index, text_id, len(inside) + 1))
    probes = materialize(
        _select_rarest_anchors(anchors, postings, len(inside) + 1).where("texts > 0")
    )
    text_cols = dict.fromkeys([text_id, *inside.values(), equal[1], preference])
    text_lookup = Lookup(texts.select(*text_cols), [text_id], "inner").measured()

    condition = " AND ".join(
        [
            *_containment_conditions(inside),
            f"({equal[0]} IS NULL OR {equal[0]} = {equal[1]})",
        ]
    )
    rank_sql = f"row_number() OVER (PARTITION BY anchor ORDER BY {preference}) AS place"
    matches = []
    for depth in (*PROBE_DEPTHS, None):
        active_postings = lookup(
            postings,
            probes.select("anchor").distinct(),
            ["anchor"],
            "left_semi",
            spread_by=text_id,
        )
        candidates = lookup_all(active_postings, [text_lookup])
        top_candidates = materialize(
            candidates.selectExpr("*", rank_sql).where(f"place <= {depth}")
            if depth
            else candidates
        )
        pairs = lookup(
            probes,
            top_candidates,
            ["anchor"],
            "inner",
            spread_by=", ".join(fragments.columns),
            where=condition,
        )
        matches.append(
            materialize(
                pairs.groupBy(*fragments.columns).agg(
                    F.min(preference).alias(preference)
                )
            )
        )
        if not depth:
            break
        probes = lookup(
            probes.where(f"texts > {depth}"),
            matches[-1],
            fragments.columns,
            "left_anti",
            null_safe=True,
        )
        if (probes := materialize(probes)).isEmpty():
            break
    return reduce(DataFrame.union, matches)


def build_ngram_index(
    texts: DataFrame, columns: Iterable[str], text_id: str
) -> DataFrame:
    """Build an inverted index with one row per text id, column and distinct n-gram, hashed as `anchor`."""
    return (
        repartition_if_needed(texts, text_id, growth=NGRAMS_PER_ROW)
        .selectExpr(
            text_id, f"posexplode(array({', '.join(columns)})) AS (_field, _text)"
        )
        .selectExpr("*", f"explode(array{ANCHOR_WIDTHS}) AS _width")
        .where("_width <= length(_text)")
        .selectExpr(
            "*",
            "explode(sequence(1, if(_width = 0, 1, length(_text) - _width + 1))) AS _at",
        )
        .where("instr(_text, substring(_text, _at, _width)) = _at")
        .selectExpr(
            text_id, "xxhash64(_field, substring(_text, _at, _width)) AS anchor"
        )
    )


def _containment_conditions(inside: Mapping[str, str]) -> list[str]:
    return [f"contains({text}, {fragment})" for fragment, text in inside.items()]


def _get_postings(
    anchors: DataFrame, index: DataFrame, text_id: str, anchors_per_row: int
) -> DataFrame:
    """Return the text ids for each candidate anchor. The index is much larger than the texts, so it stores only ids."""
    return semi_join(
        index,
        anchors.select("anchor").distinct(),
        spread_by=text_id,
        growth=anchors_per_row,
    )


def _select_rarest_anchors(
    anchors: DataFrame, postings: DataFrame, anchors_per_row: int
) -> DataFrame:
    """Select each row's least frequent candidate `anchor`, with its document frequency as `texts`."""
    fragment_cols = [name for name in anchors.columns if name != "anchor"]
    counts = postings.groupBy("anchor").agg(expr("count(*) AS texts"))
    with_counts = lookup(
        anchors,
        counts,
        ["anchor"],
        spread_by=", ".join(fragment_cols),
        growth=anchors_per_row,
    ).fillna({"texts": 0})
    return with_counts.groupBy(*fragment_cols).agg(
        expr("min_by(anchor, texts) AS anchor"), expr("min(texts) AS texts")
    )


def _candidate_anchors(fragments: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Emit one anchor per row and column: the hash of the value's longest prefix of an indexed length."""
    width_cases = " ".join(
        f"WHEN length(_text) >= {width} THEN {width}"
        for width in reversed(ANCHOR_WIDTHS)
    )
    fields = fragments.selectExpr(
        "*", f"posexplode(array({', '.join(columns)})) AS (_field, _text)"
    )
    return fields.selectExpr(
        *fragments.columns,
        f"xxhash64(_field, substring(_text, 1, CASE {width_cases} END)) AS anchor",
    )
