"""Test parsing and validation with synthetic payloads, many of them intentionally malformed."""

import json

from haulbook.plans.checks import apply_defaults, check_table, constraint_report
from haulbook.plans.edits import check_driver_edits
from haulbook.plans.tickets import parse_tickets
from haulbook.sources.schemas import DRIVER_EDITS, DRIVERS, LOADS, TICKET_PAYLOADS
from tests import fleet
from tests.support import make_df, collect_rows


def parse_payloads(spark, payloads, *columns) -> list[tuple]:
    payloads_df = make_df(
        spark,
        TICKET_PAYLOADS,
        [(n, "2026-07-01", text) for n, text in enumerate(payloads)],
    )
    return [
        row[1:]
        for row in collect_rows(parse_tickets(payloads_df), "submission_id", *columns)
    ]


def test_parses_and_validates_tons(spark):
    valid = {
        "20.005": "20.01",
        "-20.005": "-20.01",
        " +21 ": "21.00",
        "0" * 50 + "1." + "9" * 50: "2.00",
        " ": None,
    }
    invalid = [
        "12,5",
        "1e3",
        ".5",
        "5.",
        "22 tn",
        "٢١",
        "21\n",
        "\t21",
        "99999999.995",
        "NaN",
    ]
    payloads = [json.dumps({"tons": text}) for text in [*valid, *invalid]]
    expected = [(tons, None) for tons in valid.values()] + [(None, "tons")] * len(
        invalid
    )
    assert parse_payloads(spark, payloads, "tons", "problems") == expected


def test_parses_and_validates_dates(spark):
    valid = {
        "2024-02-29": "2024-02-29",
        " 07/15/2026 ": "2026-07-15",
        "1582-10-10": "1582-10-10",
        "": None,
    }
    invalid = [
        "2025-02-29",
        "2026",
        "2026-7-15",
        "7/15/2026",
        "15/07/2026",
        "2026-07-15T00:00",
        "0000-01-01",
    ]
    payloads = [json.dumps({"delivery_date": text}) for text in [*valid, *invalid]]
    expected = [(day, None) for day in valid.values()] + [
        (None, "delivery_date")
    ] * len(invalid)
    assert parse_payloads(spark, payloads, "delivery_date", "problems") == expected


def test_json_numbers_preserve_original_text(spark):
    numbers = ["21.40", "-0", "1E3", "12345678.50", "123456789012345678901234567890"]
    payloads = [
        f'{{"note": "say \\"1\\", 2]", "sizes": [1, -2.0], "ticket_number":{text}\n}}'
        for text in numbers
    ]
    assert parse_payloads(spark, payloads, "ticket_number") == [
        (text,) for text in numbers
    ]


def test_payload_must_be_single_valid_json_object(spark):
    valid = '{"material": "x"}'
    invalid = [
        None,
        "",
        "null",
        "3",
        f"[{valid}]",
        valid[:-1],
        valid + "]",
        valid * 2,
        f"{valid},{valid}",
        valid + " x",
    ]
    invalid += [
        '{"material": 01}',
        '{"material": NaN}',
        '{1: "x"}',
        "{'material': 'x'}",
        '{"material": "x",}',
    ]
    assert parse_payloads(spark, invalid, "material", "problems") == [
        (None, "payload")
    ] * len(invalid)


def test_large_payloads_are_not_truncated(spark):
    note = 'a "quoted" line, 12\n' * 50_000
    payload = json.dumps(
        {"readings": list(range(50_000)), "material": note, "tons": 7.5}
    )
    assert parse_payloads(spark, [payload], "material", "tons") == [(note, "7.50")]


def test_defaults_apply_to_missing_fields_but_not_explicit_nulls(spark):
    names = {"driver_name": "Kim", "company_name": "Ridge"}
    edits = [
        fleet.make_driver_edit(1, **names),
        fleet.make_driver_edit(2, **names, is_active=None, statement_type=None),
    ]
    validated_df = check_driver_edits(make_df(spark, DRIVER_EDITS, edits))
    assert collect_rows(validated_df, "is_active", "statement_type", "problem") == [
        (True, "company", None),
        (None, None, None),
    ]


def test_defaults_apply_to_missing_columns_but_not_explicit_nulls(spark):
    input_df = make_df(spark, "driver_name string, is_active boolean", [("Kim", None)])
    assert collect_rows(apply_defaults(input_df, DRIVERS)) == [
        (None, None, "Kim", None, None, "company")
    ]


def test_table_constraints(spark):
    rows = [
        (1, "", "Kim", None, None, None),
        (2, None, "Kim", None, None, "both"),
        (2, "A", "kim", None, None, None),
    ]
    assert collect_rows(check_table(make_df(spark, DRIVERS, rows), DRIVERS)) == [
        ("drivers", 1, "driver_name", "Kim", "repeated"),
        ("drivers", 2, "company_name", None, "null"),
        ("drivers", 2, "driver_id", "2", "repeated"),
        ("drivers", 2, "statement_type", "both", "not_allowed"),
    ]


def test_constraint_report_lists_satisfied_and_violated_constraints(spark):
    unregistered_driver_load = fleet.LOAD_ROWS[0] | {
        "load_id": 11,
        "driver_name": "jose munoz",
    }
    tables = fleet.TABLES | {LOADS: [*fleet.LOAD_ROWS, unregistered_driver_load]}
    report = collect_rows(
        constraint_report(
            {spec: make_df(spark, spec, rows) for spec, rows in tables.items()}
        )
    )
    assert [row for row in report if row[4]] == [
        ("loads", "driver_name", "unregistered", 11, 1, 11),
        ("loads", "ticket_number", "repeated", 11, 1, 1),
    ]
    assert ("rates", "rate_type", "not_allowed", 6, 0, None) in report


def test_rejects_payload_with_injected_end_sentinel(spark):
    # Synthetic payload that spoofs the parser's end-of-text sentinel.
    payload = '{"material":"x"}, {"haulbook_end_of_text": true}] junk'
    parsed_df = parse_tickets(
        make_df(spark, TICKET_PAYLOADS, [(1, "2025-01-01", payload)])
    )
    assert collect_rows(parsed_df, "problems") == [("payload",)]
