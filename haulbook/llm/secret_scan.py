"""Detect and redact credentials in text by regex and entropy, using only built-in Spark functions.

Matches of known patterns are always reported. In addition, every long run of one character class is a candidate.
A candidate that is not allow-listed is scanned with a sliding window and reported if any window's Shannon entropy
is as high as that of random characters. Each step updates two counts regardless of window size, and the scan stops
soon after the first hit, so even very large encoded blobs are cheap to check.
"""

import re
import string
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log2
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    array_sort,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    expr,
    get,
    greatest,
    instr,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from haulbook.llm.columns import bind, prefix_scan, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose `group` is a secret if it has at least `min_chars` characters. The group must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII `alphabet` and the entropy threshold, in bits, at which `window` of its characters count as random."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def runs(self) -> SecretPattern:
        char_regex = f"[{re.escape(self.alphabet)}]"
        return SecretPattern(
            self.kind, f"(?<!{char_regex}){char_regex}{{{self.window},}}"
        )


ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT_REGEX, group=2, min_chars=8),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Each threshold is about 2.5 standard deviations below the entropy of a window of random characters.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=16, min_bits=3.1
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.7,
    ),
)

# Known false positives of the entropy check. Each pattern is searched for within a candidate.
ALLOW_LIST = (
    r"^[A-Z]?[a-z/_+-]+$",  # a long word, or short words joined as in a path
    r"^[A-Z/_+-]+$",  # a constant name
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z0-9])|[0-9]++(?![A-Za-z])|v(?=[0-9])|[/_+-])++$",  # words and numbers
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # a UUID
    r"^sha(1|256|384|512)-",  # a Subresource Integrity hash
    r"(?i)example|placeholder|changeme|abcdefgh|01234567|12345678",  # placeholders and sequential characters
)

MASK = "[SECRET]"

_WINDOWS_PER_CHUNK = 128
_ROUNDING_TOLERANCE = 1e-9
_NO_SPANS = "CAST(array() AS array<struct<start: int, end: int, kind: string>>)"


def secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return the `start`, `end` and `kind` of every secret, as zero-based, end-exclusive code point offsets.

    Spans are sorted by start, then by kind in the order given. Spans of the same kind never overlap, but spans of
    different kinds may. The allow-list applies only to entropy findings. Null text has no spans.

    By default a span covers only the secret value, as needed for redaction. With `whole_matches` it covers the full
    regex match, including a prefix such as `token = `.
    """
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def find_pattern_spans(rule: SecretPattern) -> Column:
        return _match_spans(
            text, rule, lambda secret: F.length(secret) >= rule.min_chars, whole_matches
        )

    def find_entropy_spans(char_class: CharacterClass) -> Column:
        return _match_spans(
            text,
            char_class.runs,
            lambda run: ~run.rlike(allow_regex) & has_high_entropy(run, char_class),
        )

    span_arrays = [expr(_NO_SPANS), *map(find_pattern_spans, patterns)]
    if classes:
        # Prefilter with a single regex search, since most texts have no long run of any class.
        alphabet = "".join(
            sorted({char for char_class in classes for char in char_class.alphabet})
        )
        any_run_regex = CharacterClass(
            "any", alphabet, min(char_class.window for char_class in classes), 0
        ).runs.pattern
        span_arrays.append(
            when(
                text.rlike(any_run_regex), concat(*map(find_entropy_spans, classes))
            ).otherwise(span_arrays[0])
        )
    return array_sort(
        concat(*span_arrays), lambda left, right: left["start"] - right["start"]
    )


def scan_secrets(
    documents: DataFrame, output_col: str = "secrets", **rules: Sequence | bool
) -> DataFrame:
    """Add or replace `output_col` with the secret spans in `text`, passing `rules` to `secret_spans`.

    Every row, including duplicates, is scanned independently and without truncation. Null or empty text has no
    spans, and empty input returns no rows. Other columns pass through unchanged, and no shuffle is needed.
    """
    return documents.withColumn(output_col, secret_spans(text_or_empty(), **rules))


def redact_secrets(
    documents: DataFrame, mask: str = MASK, **rules: Sequence
) -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlaps. Null text and other columns are unchanged."""
    text = col("text")
    redacted = bind(
        secret_spans(text, **rules),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(
            text
        ),
    )
    return documents.withColumn("text", redacted)


def has_high_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return whether any window in a run of `char_class` characters has at least `min_bits` of entropy.

    The first window is usually decisive. Otherwise, overlapping chunks are checked until one meets the threshold.
    """
    window = char_class.window
    chunk_regex = f"(?=(.{{{window},{window + _WINDOWS_PER_CHUNK - 1}}})).{{1,{_WINDOWS_PER_CHUNK}}}"
    chunks = array_prepend(
        regexp_extract_all(run, lit(chunk_regex), 1), substring(run, 1, window)
    )
    return exists(
        chunks,
        lambda chunk: peak_entropy(chunk, char_class)
        >= char_class.min_bits - _ROUNDING_TOLERANCE,
    )


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy, in bits, of a run of `char_class` characters.

    The run must be at least one window long. For character counts c in a window of size w, the entropy is
    log w - sum(c log c) / w. The sum is updated incrementally.
    """
    window = char_class.window
    alphabet_size = len(char_class.alphabet)
    terms = [count * log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = lit([terms[count + 1] - terms[count] for count in range(window)])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_count(state: Column, code: Column, delta: int) -> Column:
        counts = state["counts"]
        count = element_at(state["counts"], code)
        other_counts = F.slice(counts, 1, code - 1), F.slice(
            counts, code + 1, alphabet_size
        )
        total = state["total"] + delta * term_deltas[count + min(delta, 0)]
        return make_state(
            concat(other_counts[0], array(count + delta), other_counts[1]),
            total,
            state["least"],
        )

    def scan_windows(codes: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            def update_min_total(state: Column) -> Column:
                return make_state(
                    state["counts"],
                    state["total"],
                    least(state["least"], when(i >= window - 1, state["total"])),
                )

            after_eviction = when(
                i >= window, update_count(acc, codes[i - window], -1)
            ).otherwise(acc)
            return bind(
                bind(after_eviction, lambda state: update_count(state, codes[i], +1)),
                update_min_total,
            )

        initial_state = make_state(
            array_repeat(lit(0), alphabet_size), lit(0.0), lit(None).cast("double")
        )
        return (
            log2(window)
            - aggregate(sequence(lit(0), size(codes) - 1), initial_state, step)["least"]
            / window
        )

    return bind(
        transform(split(run, ""), lambda char: instr(lit(char_class.alphabet), char)),
        scan_windows,
    )


def _match_spans(
    text: Column,
    rule: SecretPattern,
    is_secret: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return spans for the leftmost, non-overlapping matches whose capture group satisfies `is_secret`.

    Each span covers the group, or the full match if `whole_matches` is set. Spark returns matched text without
    offsets, so these are computed as a cumulative sum of match and gap lengths.
    """

    def build_spans(secrets: Column) -> Column:
        matches = (
            regexp_extract_all(text, lit(rule.pattern), 0) if rule.group else secrets
        )
        gaps = F.slice(split(text, rule.pattern), 1, size(secrets))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            add,
        )
        lengths = zip_with(
            secrets, matches if whole_matches else secrets, length_if_secret
        )
        spans = array_compact(zip_with(lengths, ends, make_span))
        return when(size(secrets) > 0, spans).otherwise(expr(_NO_SPANS))

    def length_if_secret(secret: Column, span_text: Column) -> Column:
        return when(is_secret(secret), F.length(span_text))

    def make_span(length: Column, end: Column) -> Column:
        span = struct(
            (end - length).alias("start"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
        )
        return when(length.isNotNull(), span)

    return bind(regexp_extract_all(text, lit(rule.pattern), rule.group), build_spans)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace sorted spans in `text` with `mask`. Fixed-width UTF-32 allows slicing without scanning to each offset."""

    def decode_slice(utf32: Column, start: Column, end: Column) -> Column:
        chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(BOM_UTF32_BE), chunk), "UTF-32")

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(decode_slice(utf32, prev_end, span["start"]), lit(mask)),
            )

        tail = decode_slice(utf32, element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(spans, mask_span), ""), tail)

    running_max_ends = prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    return bind(
        encode(text, "UTF-32"),
        lambda utf32: bind(
            running_max_ends, lambda max_ends: build_masked_text(utf32, max_ends)
        ),
    )
