import re
import sys
import unicodedata
from unittest.mock import patch

from haulbook.functions.text import LIGATURES, STROKED_LETTERS, name_key
from haulbook.plans import names
from haulbook.plans.names import resolve_names, unmatchable_drivers
from haulbook.sources.schemas import DRIVERS
from tests import fleet
from tests.support import make_df, collect_rows

NAME_MATCH_CASES = [
    ("José Muñoz", "ridge haulers", 1),
    ("José Muñoz", "r-i-d-g-e", 1),
    ("munoz jr", "RIDGE", 2),
    ("jose", "Ridge", 1),
    ("AJ Fox", "Ridge", 6),
    ("aj fox", "Ridge", 7),
    ("René Diaz", "Delta", None),
    ("Jose Munos", "Ridge", None),
    ("Mr Jose Munoz", "Ridge", None),
    ("Jose Munoz", "Delta", None),
    ("Jose Munoz", None, None),
    (None, "Ridge", None),
    ("...", "Delta", 4),
    ("Ana Pena", "", 3),
    ("e", "", 4),
    ("", "", 0),
]


def resolve_driver_ids(spark, raw_names, **options) -> list:
    rows = [
        (seq, driver, company) for seq, (driver, company, *_) in enumerate(raw_names)
    ]
    tickets = make_df(
        spark, "ingest_seq bigint, driver_name string, company_name string", rows
    )
    resolved = resolve_names(
        tickets, make_df(spark, DRIVERS, fleet.DRIVER_ROWS), **options
    )
    return [
        driver_id for _, driver_id in collect_rows(resolved, "ingest_seq", "driver_id")
    ]


def test_raw_names_resolve_by_substring_match(spark, either_scale):
    assert resolve_driver_ids(spark, NAME_MATCH_CASES) == [
        driver_id for _, _, driver_id in NAME_MATCH_CASES
    ]


def test_registry_accent_folding_lets_accented_name_match_itself(spark):
    assert resolve_driver_ids(spark, [("René Diaz", "Delta")], fold_registry=True) == [
        5
    ]
    unmatchable = unmatchable_drivers(make_df(spark, DRIVERS, fleet.DRIVER_ROWS))
    assert collect_rows(unmatchable, "driver_id", "problem") == [(5, "no_match")]


def test_accent_folding_matches_unicode_decomposition_for_every_character(spark):
    chars = [
        chr(code)
        for code in range(1, sys.maxunicode + 1)
        if unicodedata.category(chr(code)) != "Cs"
    ]
    texts = ["".join(chars[start : start + 500]) for start in range(0, len(chars), 500)]
    transliterations = str.maketrans(STROKED_LETTERS | LIGATURES)
    expected = [
        re.sub(
            "[^A-Za-z0-9]",
            "",
            unicodedata.normalize("NFD", text).translate(transliterations),
        )
        for text in texts
    ]
    keys = make_df(spark, "id bigint, text string", enumerate(texts)).select(
        "id", name_key("text", fold=True)
    )
    assert collect_rows(keys) == list(enumerate(expected))


def test_large_registry_uses_substring_search_only_for_names_unresolved_by_first_exact_match(
    spark,
):
    rows = [
        (1, "Al Ray", "Ridge"),
        (2, "Al-Ray", "Delta"),
        (3, "Sal Ray", "Mesa"),
        (4, "alray", "Ridge Delta"),
    ]
    drivers = make_df(
        spark, "driver_id bigint, driver_name string, company_name string", rows
    )
    keys = [
        ("AlRay", "delta"),
        ("AlRay", "mesa"),
        ("AlRay", "ridge"),
        ("Ray", "ridge"),
        ("SalRay", ""),
    ]
    keys_df = make_df(spark, "driver_key string, company_key string", keys)
    search_patch = patch.object(names, "first_containing", wraps=names.first_containing)
    with patch.object(
        names, "fits_broadcast", return_value=False
    ), search_patch as search_spy:
        best_matches = collect_rows(
            names.Registry.of(drivers).best(keys_df),
            *names.RAW_NAME_KEYS,
            "winner.driver_id"
        )
    assert best_matches == [
        (*key, driver_id) for key, driver_id in zip(keys, [2, 3, 1, 4, 3], strict=True)
    ]
    assert set(collect_rows(search_spy.call_args.args[0], *names.RAW_NAME_KEYS)) == {
        keys[0],
        keys[1],
        keys[3],
    }
