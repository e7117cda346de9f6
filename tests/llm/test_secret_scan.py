"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import random
import re
from collections import Counter
from math import log2

import pytest
import regex
from pyspark.sql.functions import col

from haulbook.llm import queries
from haulbook.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    read_sample_table,
    to_tuples,
)

RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
RANDOM_KEY = "q8Zr3LmV0xTb7KpW2nYc5HdJ"


def find_pattern_spans(text: str | None, whole_matches: bool = False) -> list[dict]:
    spans = [
        {
            "start": match.start(0 if whole_matches else group),
            "end": match.end(group),
            "kind": kind,
        }
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * log2(count / len(window))
        for count in Counter(window).values()
    )


def find_all_spans(text: str | None, whole_matches: bool = False) -> list[dict]:
    spans = find_pattern_spans(text, whole_matches)
    for char_class in CHARACTER_CLASSES:
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text or ""
        ):
            windows = (
                match[0][i : i + char_class.window]
                for i in range(len(match[0]) - char_class.window + 1)
            )
            is_allowed = any(regex.search(pattern, match[0]) for pattern in ALLOW_LIST)
            if not is_allowed and any(
                round(entropy(window), 9) >= char_class.min_bits for window in windows
            ):
                spans.append(
                    {
                        "start": match.start(),
                        "end": match.end(),
                        "kind": char_class.kind,
                    }
                )
    return sorted(spans, key=lambda span: span["start"])


def listed(spans: list[dict]) -> str:
    return ",".join("{kind}:{start}:{end}".format(**span) for span in spans)


def test_query_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in to_tuples(
        read_sample_table(data_dir, "documents"), "doc_id", "text"
    ):
        pattern_spans, all_spans = find_pattern_spans(
            text, whole_matches=True
        ), find_all_spans(text, whole_matches=True)
        counts = [
            sum(span["kind"] == kind for span in pattern_spans) for kind, *_ in RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(listed(pattern_spans).encode()).hexdigest(),
                listed(all_spans),
            )
        )
    assert_same_rows(to_tuples(queries.secret_findings(spark, data_dir)), expected)


def test_query_includes_keyword_in_assignment_span(spark, tmp_path):
    cases = {
        '😀 Token = "aaaabbbb"': ((1, 0, 0), "assign:2:19"),
        f"secret={'a' * 32} AKIA{'A' * 12}": (
            (1, 1, 1),
            "assign:0:39,hex:7:39,access:40:56",
        ),
        "password = short": ((0, 0, 0), ""),
        None: ((0, 0, 0), ""),
    }
    make_documents_df(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (counts, spans) in enumerate(cases.values())
    ]
    assert_same_rows(to_tuples(queries.secret_findings(spark, str(tmp_path))), expected)


def test_pattern_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "Secret",
        "=",
        " : ",
        '"',
        "😀",
        " ",
        "AKIA",
        "Z9Z9Z9",
        "ab12" * 4,
        "x",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(200)
    ] + make_edge_case_rows()
    rows += [(300, "token=token = abcdefghij"), (301, "é token=aaaabbbb " * 3000)]
    scanned_df = scan_secrets(make_documents_df(spark, rows))
    actual = to_tuples(
        scanned_df, "doc_id", "filter(secrets, span -> span.kind NOT LIKE 'entropy%')"
    )
    assert_same_rows(
        actual, [(doc_id, find_pattern_spans(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(1), characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[-n:], k=width + 7 * (n - 1)))
        for n in range(1, 30)
    ]
    actual = dict(
        to_tuples(
            make_documents_df(spark, enumerate(texts)).select(
                "text", peak_entropy(col("text"), characters)
            )
        )
    )
    expected = {
        text: max(entropy(text[i : i + width]) for i in range(len(text) - width + 1))
        for text in texts
    }
    assert actual == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_padded_keys_and_allow_list_suppresses_false_positives(spark):
    secrets = [
        f"see {RANDOM_KEY}.",
        "A" * 300 + RANDOM_KEY + "A" * 300,
        "0F3A9C47D1B8E6520A7F3C9D",
    ]
    false_positives = [
        "AbstractSingletonProxyFactoryBean",
        "getHTTPResponseCodeWithBackoff",
        "org/wiki/Quick_brown_fox-jumps/2019",
        "3f2b8c1e-9d47-4a60-b5e3-7c1d0f9a2e64",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "31415926535897932384626433",
    ]
    corpus = make_documents_df(spark, enumerate(secrets + false_positives))
    assert sorted(
        to_tuples(scan_secrets(corpus).where("size(secrets) > 0"), "doc_id")
    ) == [(0,), (1,), (2,)]
    assert scan_secrets(corpus, allow_list=()).where("size(secrets) = 0").count() == 0


def test_detects_high_entropy_window_at_any_offset_in_long_token(spark):
    # Just above the entropy threshold: replacing the last character with padding drops it below.
    window = "q8Zr3Lm3LmAAAV0xTb7K"
    texts = [
        "A" * prefix_length + window + "A" * suffix_length
        for prefix_length in (0, 1, 108, 109, 127, 128, 129, 256)
        for suffix_length in (0, 300)
    ]
    texts += [
        "A" * 200 + window[:-1] + "A" * 200,
        "A1b" * 4000,
        RANDOM_KEY * 40_000,
        "00011122233344455566A6AA",
    ]
    expected = [(n, find_all_spans(text)) for n, text in enumerate(texts)]
    assert [bool(spans) for _, spans in expected] == [True] * 16 + [
        False,
        False,
        True,
        True,
    ]
    assert_same_rows(
        to_tuples(
            scan_secrets(make_documents_df(spark, enumerate(texts))),
            "doc_id",
            "secrets",
        ),
        expected,
    )


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    cases = {
        f'é token = "{"7be0" * 10}"\ufeff😀 and {RANDOM_KEY}': 'é token = "[SECRET]"\ufeff😀 and [SECRET]',
        f"password={'ab12' * 9}.tail end": "password=[SECRET] end",
    }
    rows = [*enumerate(cases), *make_edge_case_rows()]
    corpus = make_documents_df(spark, rows)
    redacted_df = redact_secrets(corpus)
    assert redacted_df.columns == corpus.columns
    assert_same_rows(
        to_tuples(redacted_df, "doc_id", "text"),
        [(doc_id, cases.get(text, text)) for doc_id, text in rows],
    )


def test_empty_table(spark):
    assert scan_secrets(make_documents_df(spark, [])).collect() == []
