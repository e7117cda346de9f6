"""Heuristic quality rules whose thresholds are learned from the corpus, per language and source.

A fixed cutoff that suits English prose rejects German for its long words and source code for its symbols.
Here a document fails a rule only if it is an outlier within its group: beyond the quartiles by more than a multiple
of the interquartile range (IQR), as in Tukey's fences. Quartiles are robust to the outliers being detected, and a
group without outliers loses no documents. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    create_map,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from haulbook.llm import quantile_sketch
from haulbook.llm.columns import WORD_PATTERN, text_or_empty, unique_column_name
from haulbook.operators.joins import lookup
from haulbook.sources.scratch import materialize

GROUP_KEYS = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A quality signal (a SQL expression over the counts) with an upper bound, and a lower bound if `two_sided`.

    `least_spread` is a floor on the IQR, for signals with little spread such as those that are mostly 0.
    """

    name: str
    signal: str
    least_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", 0.5, two_sided=True),
    Rule("symbols", "n_symbols / n_words", 0.03),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.1),
    Rule("repetition", "n_repeat_words / n_words", 0.1),
)


def measure_documents(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source`, `text_hash` and the following counts (0 for null text):

    n_words, word_chars   words delimited by ASCII whitespace, and their total length in code points
    n_symbols             characters matching `SYMBOL_PATTERN`
    n_lines, n_dup_lines  non-blank lines, and those that duplicate an earlier line
    n_repeat_words        words covered by a trigram that occurs more than once
    """
    text = text_or_empty()
    tokenized = documents.select(
        "doc_id",
        *GROUP_KEYS,
        xxhash64("text").alias("text_hash"),
        regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    # `inline` blocks predicate pushdown, so a downstream filter cannot make Spark re-sort the windows for every word.
    count_columns = inline(
        array(
            struct(*(count.cast("long").alias(name) for name, count in counts.items()))
        )
    )
    windowed = tokenized.withColumn("windows", _sorted_windows(col("words")))
    return windowed.select(
        "doc_id", *GROUP_KEYS, "text_hash", "n_symbols", count_columns
    )


def sketch_signals(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a quantile sketch per language, source and rule from the documents that pass the base rule."""
    signals = create_map(
        *(expr for rule in rules for expr in (lit(rule.name), F.expr(rule.signal)))
    )
    values = metrics.where(~_fails_base_rule()).select(
        *GROUP_KEYS, explode(signals).alias("rule", "value")
    )
    return quantile_sketch.build_sketches(values, [*GROUP_KEYS, "rule"], "value")


def learn_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Return one row per language and source, with a struct of `low` and `high` thresholds for each rule.

    Each threshold lies `reach` times the IQR beyond its quartile. A group with fewer than `min_documents`
    falls back to language-level thresholds, computed by merging the sketches of all that language's sources.
    `sketches` may be a union of several `sketch_signals` outputs.
    """

    def compute_quartiles(keys: Sequence[str], name: str) -> DataFrame:
        estimates = quantile_sketch.quantiles(
            quantile_sketch.merge(sketches, keys), keys, {"lower": 25, "upper": 75}
        )
        return estimates.select(*keys, struct("counted", "lower", "upper").alias(name))

    def compute_bounds(rule: Rule) -> Column:
        quartiles = when(col("own.counted") >= min_documents, col("own")).otherwise(
            col("language")
        )
        margin = reach * greatest(
            quartiles["upper"] - quartiles["lower"], lit(rule.least_spread)
        )
        low = quartiles["lower"] - margin if rule.two_sided else lit(0.0)
        bounds = struct(low.alias("low"), (quartiles["upper"] + margin).alias("high"))
        return F.max(when(col("rule") == rule.name, bounds)).alias(rule.name)

    by_group = compute_quartiles([*GROUP_KEYS, "rule"], "own")
    by_lang = compute_quartiles(["lang", "rule"], "language")
    joined = lookup(
        by_group, by_lang, ["lang", "rule"], spread_by="source", null_safe=True
    )
    return joined.groupBy(*GROUP_KEYS).agg(*map(compute_bounds, rules))


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the `base_failed`, `broken_rules` and `kept` columns.

    `broken_rules` is empty for rows that fail the base rule and for groups without thresholds.
    """

    def check_rule(rule: Rule) -> Column:
        return when(
            ~F.expr(rule.signal).between(col(rule.name)["low"], col(rule.name)["high"]),
            rule.name,
        )

    violations = when(_fails_base_rule(), array()).otherwise(
        array_compact(array(*map(check_rule, rules)))
    )
    return lookup(
        metrics, thresholds, GROUP_KEYS, spread_by="doc_id, text_hash", null_safe=True
    ).select(
        *metrics.columns,
        _fails_base_rule().alias("base_failed"),
        violations.alias("broken_rules"),
        (~_fails_base_rule() & (size(violations) == 0)).alias("kept"),
    )


def evaluate_documents(
    documents: DataFrame, rules: Sequence[Rule] = RULES, **threshold_options: float
) -> DataFrame:
    """Compute metrics for `documents` (doc_id, text, lang, source), then learn and apply thresholds.

    The base rule is checked first: a document needs at least `MIN_WORDS` words, with at most `MAX_REPEAT_PERCENT`
    percent of them repeated, so null and empty texts fail. A null language or source forms its own group. Every row
    is counted and evaluated, including duplicates and rows with a null id, and thresholds are inclusive. Other columns
    are ignored, and empty input gives empty output. Texts are read once, without truncation, and never shuffled.
    `threshold_options` are forwarded to `learn_thresholds`.
    """
    metrics = materialize(measure_documents(documents))
    thresholds = learn_thresholds(
        materialize(sketch_signals(metrics, rules)), rules, **threshold_options
    )
    return apply_thresholds(metrics, thresholds, rules)


def filter_passing_documents(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Drop the documents rejected in `results` (the output of `evaluate_documents`), preserving all columns."""
    key_column = unique_column_name(documents, "rejected")
    rejected_keys = results.where("NOT kept").select(
        struct("doc_id", *GROUP_KEYS, "text_hash").alias(key_column)
    )
    join_key = struct("doc_id", *GROUP_KEYS, xxhash64("text").alias("text_hash"))
    return documents.join(rejected_keys, join_key == col(key_column), "left_anti")


def _fails_base_rule() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _sorted_windows(words: Column) -> Column:
    """Return every word trigram with its position, sorted so that equal trigrams are adjacent."""
    count = size(words) - 2
    shifted = (
        F.slice(words, start, count).alias(name)
        for start, name in enumerate(("a", "b", "c"), start=1)
    )
    return when(
        count > 1,
        sort_array(arrays_zip(*shifted, sequence(lit(1), count).alias("place"))),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        current = windows[index]
        previous = windows[index - 1]
        return (
            (current["c"] == previous["c"])
            & (current["b"] == previous["b"])
            & (current["a"] == previous["a"])
        )

    def get_covered_positions(index: Column) -> Column:
        return array(
            *(
                windows[index - lag]["place"] + offset
                for lag in (0, 1)
                for offset in range(3)
            )
        )

    duplicate_indices = F.filter(sequence(lit(1), size(windows) - 1), equals_previous)
    covered_positions = array_distinct(
        flatten(transform(duplicate_indices, get_covered_positions))
    )
    return when(windows.isNull(), 0).otherwise(size(covered_positions))
