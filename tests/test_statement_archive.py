"""Tests for incremental statement revisions as loads and prices change."""

from pathlib import Path
from unittest.mock import patch

import pytest

from haulbook.jobs import delivery, statement_archive, upkeep
from haulbook.jobs.statement_archive import StatementArchive
from haulbook.plans.pricing import PriceBook
from haulbook.sources.schemas import LOAD_CORRECTIONS, LOADS, PRICE_EDITS
from tests.fleet import RIDGE, make_correction, make_price_edit
from tests.support import make_df, collect_rows, stopped_before_commit, collect_values

MARCH = "2025-03-01", "2025-03-31"
SUMMARY_COLUMNS = (
    "statement_recipient",
    "revision",
    "status",
    "lines_added",
    "lines_withdrawn",
    "line_count",
)


def apply_corrections(database, *corrections: dict) -> None:
    upkeep.apply_load_corrections(
        database, make_df(database.spark, LOAD_CORRECTIONS, corrections)
    )


def read_documents(folder: Path) -> dict[str, str]:
    """Return the CSV text of each document under `folder`, keyed by partition directory name."""
    partitions = folder.glob("current/documents/*/document=*")
    return {
        path.name: "".join(file.read_text() for file in sorted(path.glob("*.csv")))
        for path in partitions
    }


def test_catch_up_reprices_only_changed_loads_and_reissues_only_changed_statements(
    spark, database, tmp_path, either_scale
):
    archive = StatementArchive(spark, str(tmp_path / "archive"))
    assert archive.catch_up(database, *MARCH) == 1
    first_issue = read_documents(tmp_path / "archive/issues/000001")

    priced_ids = []

    def spy_printed_lines(loads_df, *args):
        priced_ids.extend(collect_values(loads_df, "load_id"))
        return delivery.printed_lines(loads_df, *args)

    apply_corrections(
        database,
        make_correction(1, 5, company_name="House Fleet", driver_name="Ana Pena"),
    )
    with patch.object(statement_archive, "printed_lines", spy_printed_lines):
        assert archive.catch_up(database, *MARCH) == 2
        assert archive.catch_up(database, *MARCH) is None
    assert priced_ids == [5]
    assert collect_rows(
        archive.register().where("issue = 2"), *SUMMARY_COLUMNS, "payout_change"
    ) == [
        ("House Fleet", 2, "revised", 1, 0, 2, "100.00"),
        ("Unknown", 2, "withdrawn", 0, 1, 0, "0.00"),
    ]

    delivery.deliver_statements(
        database.read(LOADS), PriceBook.read(database), str(tmp_path / "fresh"), *MARCH
    )
    (revised,) = read_documents(tmp_path / "archive/issues/000002").items()
    assert revised in read_documents(tmp_path / "fresh").items()
    assert (
        len(first_issue) == 5
        and read_documents(tmp_path / "archive/issues/000001") == first_issue
    )


def test_uncommitted_issue_is_ignored_and_every_revision_can_be_fetched(
    spark, database, tmp_path
):
    location = str(tmp_path / "archive")
    StatementArchive(spark, location).catch_up(database, *MARCH)
    apply_corrections(
        database,
        make_correction(1, 3, tons="99.00"),
        make_correction(2, 4, statement_date="2025-04-06"),
    )
    with stopped_before_commit("journal"):
        StatementArchive(spark, location).catch_up(database, *MARCH)
    archive = StatementArchive(spark, location)
    assert set(collect_values(archive.register(), "issue")) == {1}

    apply_corrections(database, make_correction(3, 3, tons="26.00"))
    assert archive.catch_up(database, *MARCH) == 2
    assert collect_rows(archive.fetch("House Fleet", 1)["lines"], "tons") == [
        ("25.00",)
    ]
    assert collect_rows(archive.fetch("House Fleet")["lines"], "tons") == [("26.00",)]
    assert collect_rows(archive.amendments("House Fleet"), "tons", "sign") == [
        ("25.00", -1),
        ("26.00", 1),
    ]
    assert archive.fetch("Delta Freight")["lines"].collect() == []
    document_paths = collect_values(
        archive.register().where("status != 'withdrawn'"), "location"
    )
    assert len(document_paths) == 6 and all(
        Path(location, path).is_dir() for path in document_paths
    )
    with pytest.raises(LookupError):
        archive.fetch(RIDGE, 2)

    # Widening the window reprices it in full. Delta Freight's load is included again; two recipients are unchanged.
    assert archive.catch_up(database, "2025-03-01", "2025-04-30") == 3
    assert collect_rows(archive.register().where("issue = 3"), *SUMMARY_COLUMNS) == [
        ("Delta Freight", 3, "issued", 1, 0, 1),
        (RIDGE, 2, "revised", 2, 0, 4),
    ]


def test_overlapping_fsc_rate_duplicates_statement_line(spark, database, tmp_path):
    archive = StatementArchive(spark, str(tmp_path / "archive"))
    window = ("2025-03-02", "2025-03-02")
    archive.catch_up(database, *window)
    apply_corrections(database, make_correction(1, 1, tons="1.00"))
    assert archive.catch_up(database, *window) is None

    fsc_edit = make_price_edit(
        1,
        "fsc_rates",
        None,
        fsc_percentage="12.50",
        start_date="2025-03-01",
        end_date="2025-03-01",
    )
    upkeep.merge_price_edits(database, make_df(spark, PRICE_EDITS, [fsc_edit]))
    assert archive.catch_up(database, *window) == 2
    assert collect_rows(archive.register().where("issue = 2"), *SUMMARY_COLUMNS) == [
        ("Jose Munoz Jr.", 2, "revised", 1, 0, 2)
    ]
    assert collect_rows(
        archive.fetch("Jose Munoz Jr.")["lines"], "line_no", "load_id"
    ) == [(1, 2), (2, 2)]


def test_revision_nets_only_loads_with_withdrawn_lines(spark, database, tmp_path):
    archive = StatementArchive(spark, str(tmp_path / "archive"))
    archive.catch_up(database, *MARCH)
    apply_corrections(
        database,
        make_correction(1, 5, company_name="House Fleet", driver_name="Ana Pena"),
    )
    netted_ids = set()
    original_net = statement_archive.net

    def spy_net(lines_df):
        netted_ids.update(collect_values(lines_df, "load_id"))
        return original_net(lines_df)

    with patch.object(statement_archive, "net", spy_net):
        archive.catch_up(database, *MARCH)
    assert netted_ids == {5}
    assert collect_values(archive.fetch("House Fleet")["lines"], "load_id") == [3, 5]
