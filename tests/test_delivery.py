"""Tests for delivering one statement document per recipient."""

import csv
from pathlib import Path
from unittest.mock import patch

import pytest

from haulbook.jobs import delivery
from haulbook.plans.pricing import PriceBook
from haulbook.queries import statements
from haulbook.queries.sql_definitions import sql_for
from haulbook.sources.editions import get_current_edition_path, new_edition
from haulbook.sources.paths import SharedPath
from haulbook.sources.schemas import LOADS
from tests.fleet import load
from tests.support import (
    assert_same_table,
    connect_duckdb,
    make_df,
    collect_rows,
    collect_values,
)

EDGE_CASE_NAMES = [
    "",
    " ",
    "..",
    "a/b\\c",
    'Say "hi", twice\nplease',
    "Ab",
    "aB",
    "Ёлки 100%",
    "_x=y",
    "n" * 5000,
]


def make_company_loads(spark, companies: list[str | None]):
    """Build one 10-ton load per entry in `companies`, with delivery dates decreasing by ID in a 28-day cycle."""
    rows = [
        load(
            n,
            1,
            f"2025-03-{28 - n % 28:02}",
            "2025-03-30",
            "Quarry A > Plant 1",
            "10.00",
            company_name=company,
        )
        for n, company in enumerate(companies)
    ]
    return make_df(spark, LOADS, rows)


def test_statement_documents_match_reference_sql(spark, data_dir):
    actual = statements.deliver_statements(spark, data_dir).toArrow()
    assert len(set(actual["location"].to_pylist()) - {None}) == actual.num_rows
    expected = (
        connect_duckdb(data_dir).sql(sql_for("statement_documents")).to_arrow_table()
    )
    assert_same_table(actual.drop_columns("location"), expected)


def test_each_recipient_gets_separate_document_and_large_documents_span_tasks(
    spark, database, tmp_path
):
    output_dir = tmp_path / "out box"
    price_book = PriceBook.read(database)
    with patch("haulbook.operators.numbering.BYTES_WORTH_A_TASK", 1):
        manifest_df = delivery.deliver_statements(
            make_company_loads(spark, [*EDGE_CASE_NAMES, None, *["Big"] * 300]),
            price_book,
            str(output_dir),
        )

    def read_records(location: str) -> list[dict]:
        files = sorted((output_dir / location).glob("*.csv"))
        return [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines(keepends=True))
        ]

    locations = dict(collect_rows(manifest_df, "statement_recipient", "location"))
    assert sorted(locations) == sorted([*EDGE_CASE_NAMES, "Big"])
    assert len({location.lower() for location in locations.values()}) == len(locations)
    for name in EDGE_CASE_NAMES:
        types_and_recipients = [
            (row["record"], row["statement_recipient"])
            for row in read_records(locations[name])
        ]
        assert types_and_recipients == [
            ("header", name),
            ("line", name),
            ("totals", name),
        ]

    header, *lines, totals = read_records(locations["Big"])
    assert len(list((output_dir / locations["Big"]).glob("*.csv"))) > 3
    assert (header["title"], header["period"]) == ("BIG", "03/30/2025 to 03/30/2025")
    assert (totals["line_count"], totals["subtotal"], totals["fsc_amount"]) == (
        "300",
        "30000.00",
        "3750.00",
    )
    assert [int(line["line_no"]) for line in lines] == [*range(1, 301)]
    assert lines == sorted(
        lines, key=lambda line: (line["delivery_date"], int(line["load_id"]))
    )

    sections = delivery.fetch_statement(spark, str(output_dir), "")
    assert collect_rows(sections["header"]) == [("", "", "03/30/2025 to 03/30/2025")]
    assert collect_rows(
        sections["lines"], "line_no", "load_id", "truck", "material"
    ) == [(1, 0, "TRK11", None)]
    assert collect_rows(sections["totals"]) == [(1, "100.00", "12.50", None, None)]
    assert [locations[""] in path for path in sections["lines"].inputFiles()] == [True]

    manifest_df = delivery.deliver_statements(
        make_company_loads(spark, ["Ab"]), price_book, str(output_dir)
    )
    assert (
        collect_values(manifest_df, "statement_recipient") == ["Ab"]
        and not (output_dir / locations["aB"]).exists()
    )
    assert (
        delivery.fetch_statement(spark, str(output_dir), "aB")["lines"].collect() == []
    )


def test_failure_between_renames_leaves_readable_edition(spark, tmp_path):
    move_to = SharedPath.move_to

    def publish(text: str) -> None:
        with new_edition(spark, str(tmp_path)) as staging_dir:
            SharedPath(spark, f"{staging_dir}/note").create_text(text)

    def fail_on_final_rename(path: SharedPath, target: str) -> None:
        if target.endswith("/current"):
            raise OSError("power cut")
        move_to(path, target)

    publish("first")
    with patch.object(SharedPath, "move_to", fail_on_final_rename), pytest.raises(
        OSError, match="power cut"
    ):
        publish("second")
    assert (
        Path(get_current_edition_path(spark, str(tmp_path)), "note").read_text()
        == "second"
    )
    publish("third")
    assert (tmp_path / "current" / "note").read_text() == "third"
