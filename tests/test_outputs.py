"""Test the published outputs: statements, the SQL view, dashboard tables and table dumps."""

import csv
from contextlib import closing
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import pytest

from haulbook.jobs import statement_files
from haulbook.jobs.dashboard import read_panel, refresh_dashboard
from haulbook.jobs.statements_view import StatementsView
from haulbook.jobs.table_files import dump_tables, load_tables, restore_tables
from haulbook.operators import numbering
from haulbook.plans.pricing import (
    STATEMENT_COLUMNS,
    read_ledger_and_book,
    read_statements,
)
from haulbook.plans.reports import apply_dashboard_filters
from haulbook.plans.statements import filter_statement
from haulbook.queries.pricing import publish_statements
from haulbook.sources.paths import SharedPath
from haulbook.sources.schemas import (
    BILLING_TABLES,
    LEDGER,
    LOADS,
    RATES,
    RAW_TICKETS,
    STATEMENT_REQUESTS,
)
from haulbook.sources.scratch import materialize
from haulbook.sources.stored import StoredTable, unregister_commit_listener
from haulbook.sources.text_files import FORMATS
from tests.fleet import RIDGE, load
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import make_df, collect_rows, collect_values, write_table


@pytest.fixture
def lines(database):
    return materialize(read_statements(database))


@pytest.fixture
def ledger(database):
    return read_ledger_and_book(database)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def to_local_path(uri: str) -> Path:
    return Path(urlsplit(uri).path)


def add_loads(database, *rows) -> None:
    database.stored(LOADS).append(make_df(database.spark, LEDGER, rows))


def test_statement_has_header_numbered_lines_and_totals(ledger, output):
    parts = statement_files.generate_statement(
        *ledger, output, RIDGE, truck_prefix="R-"
    )
    assert collect_rows(parts["header"]) == [
        (RIDGE, "RIDGE HAULERS, LLC", "03/16/2025 to 04/06/2025")
    ]
    assert collect_rows(
        parts["lines"], "line_no", "load_id", "truck", "fsc_fraction"
    ) == [
        (1, 6, "R-11", "0.0000"),
        (2, 8, "R-11", "0.1250"),
        (3, 1, "R-11", "0.1250"),
        (4, 7, "R-11", "0.0000"),
    ]
    assert collect_rows(parts["totals"]) == [(4, "960.71", "31.34", "79.36", "912.68")]


def test_empty_recipient_does_not_match_unknown_recipient(ledger, output):
    parts = statement_files.generate_statement(*ledger, output, recipient="")
    assert [part.count() for part in parts.values()] == [0, 0, 0]


def test_dashboard_and_statement_date_filters_apply_only_with_both_bounds(
    ledger, lines
):
    assert collect_values(
        filter_statement(*ledger, RIDGE, "2025-03-01", "2025-03-16"), "load_id"
    ) == [6, 8]
    assert collect_values(
        filter_statement(*ledger, RIDGE, "2025-04-01", ""), "load_id"
    ) == [1, 6, 7, 8]
    assert collect_values(
        apply_dashboard_filters(lines, [RIDGE], None, "2025-03-01"), "load_id"
    ) == [1, 2, 6, 7, 8, 9]
    assert collect_values(
        apply_dashboard_filters(
            lines, None, "2025-03-31", "2025-03-31", "delivery_date"
        ),
        "load_id",
    ) == [1]
    with pytest.raises(ValueError):
        filter_statement(*ledger, RIDGE, "2025-02-30", "2025-03-16")


def test_export_is_sorted_and_replaces_previous_export(spark, ledger, output, at_scale):
    with patch.object(numbering, "BYTES_WORTH_A_TASK", 1):
        manifest = statement_files.export_statements(*ledger, output)["manifest"]
    exported_rows = []
    for path in sorted(to_local_path(output).glob("current/lines/*.csv")):
        with path.open(newline="") as file:
            exported_rows += [
                (row["statement_recipient"], int(row["line_no"]), path.name)
                for row in csv.DictReader(file)
            ]
    assert len(exported_rows) == 9
    assert len({name for *_, name in exported_rows}) > 3
    assert exported_rows == sorted(exported_rows)
    manifest_entries = collect_rows(
        manifest, "statement_recipient", "explode(split(files, ' '))"
    )
    assert manifest_entries == sorted(
        {(recipient, name) for recipient, _, name in exported_rows}
    )

    with patch.object(
        SharedPath, "move_to", side_effect=OSError("power cut")
    ), pytest.raises(OSError):
        statement_files.export_statements(*ledger, output, "2025-04-01", "2025-04-30")
    assert (
        statement_files.read_parts(spark, statement_files.EXPORT_PARTS, output)[
            "lines"
        ].count()
        == 9
    )

    april_export = statement_files.export_statements(
        *ledger, output, "2025-04-01", "2025-04-30"
    )
    assert collect_values(april_export["lines"], "load_id") == [1, 7]
    assert collect_values(
        spark.read.csv(f"{output}/current/lines", header=True), "load_id"
    ) == ["1", "7"]
    manifest = collect_rows(
        april_export["manifest"], "title", "period", "line_count", "subtotal"
    )
    assert manifest == [("RIDGE HAULERS, LLC", "04/06/2025 to 04/06/2025", 2, "470.71")]


def test_all_requests_get_status_and_valid_requests_get_lines(spark, lines, output):
    request_params = [
        (RIDGE, "2025-04-01", "2025-04-30"),
        (RIDGE, "2025-04-01", "2025-04-30"),
        (RIDGE, "2025-04-31", "2025-05-31"),
        ("Unknown", "soon", None),
        (None, None, None),
    ]
    requests = make_df(
        spark,
        STATEMENT_REQUESTS,
        [(n, "2025-05-01", *row) for n, row in enumerate(request_params, 1)],
    )
    responses = statement_files.answer_statement_requests(requests, lines, output)
    assert collect_rows(responses.statuses, "request_id", "recipient", "status") == [
        (1, RIDGE, "ok"),
        (2, RIDGE, "ok"),
        (3, RIDGE, "bad_dates"),
        (4, "Unknown", "ok"),
        (5, "Unknown Company", "empty"),
    ]
    response_lines = collect_rows(
        responses.lines_by_request(), "request_id", "line_no", "load_id"
    )
    assert response_lines == [(1, 1, 1), (1, 2, 7), (2, 1, 1), (2, 2, 7), (4, 1, 5)]


def test_view_refreshes_when_source_tables_change(spark, database):
    query = "SELECT load_id FROM statements WHERE statement_recipient = :who AND statement_date >= :since"
    with closing(StatementsView(database)) as view:
        assert tuple(spark.table("statements").columns) == STATEMENT_COLUMNS
        assert (
            collect_values(
                view.sql(query, who="x' OR true --", since="2025-04-01"), "load_id"
            )
            == []
        )

        add_loads(
            database,
            load(11, 1, "2025-04-02", "2025-04-06", "Quarry B > Plant 1", "20.00"),
        )
        assert collect_values(
            spark.sql(query, {"who": RIDGE, "since": "2025-04-01"}), "load_id"
        ) == [1, 7, 11]

        # Unregister the listener to simulate a commit from another application.
        unregister_commit_listener((spark, "statements"))
        database.stored(RATES).replace(database.read(RATES).where("rate_id != 2"))
        assert collect_values(
            view.sql(query, who=RIDGE, since="2025-04-01"), "load_id"
        ) == [1, 11]
    assert not spark.catalog.tableExists("statements")


def test_dashboard_panels_are_separate_tables_refreshed_together(spark, lines, output):
    refresh_dashboard(lines, output)
    refresh_dashboard(lines.where("load_id > 5"), output)
    for panel, group_count in {"scorecard": 1, "month": 2, "route": 4}.items():
        all_companies_df = read_panel(spark, output, panel).where("all_companies")
        assert collect_rows(
            all_companies_df, "count(*)", "sum(loads)", "sum(subtotal)"
        ) == [(group_count, 4, "710.00")]
    assert "pick_up" not in read_panel(spark, output, "month").columns


@pytest.mark.parametrize("file_format", FORMATS)
def test_dump_and_load_round_trip(spark, database, output, tmp_path, file_format):
    edge_case_loads = [
        load(
            n,
            1,
            "0987-06-05",
            None,
            "A > B",
            "-0.10",
            material=text,
            created_at="1900-01-01 00:00:00.000001",
        )
        for n, text in enumerate([None, *EDGE_CASE_TEXTS, 'long "note"\n' * 20_000], 11)
    ]
    add_loads(database, *edge_case_loads)
    dump_dir = dump_tables(database, output, [file_format])
    loaded = load_tables(
        spark, f"{dump_dir}/{file_format}", file_format, str(tmp_path / "report")
    )
    assert collect_rows(loaded.problems) == []
    for spec in BILLING_TABLES:
        assert collect_rows(loaded.tables[spec]) == collect_rows(database.read(spec))


def test_invalid_rows_are_reported_and_block_restore(spark, database, output, tmp_path):
    dump_dir = f"{dump_tables(database, output, ['csv'])}/csv"
    # Synthetic rows: a non-numeric percentage, too few columns, a duplicate id and a missing date.
    (to_local_path(dump_dir) / "fsc_rates" / "extra.csv").write_text(
        "id,fsc_percentage,start_date,end_date\n7,high,2025-01-01,2025-01-31\n8,1.00\n1,2.00,2025-01-01,\n"
    )
    with pytest.raises(ValueError, match="not restored"):
        restore_tables(database, dump_dir, "csv", str(tmp_path / "report"))
    assert collect_rows(
        StoredTable(spark, str(tmp_path / "report")).read(), "row_id", "reason", "value"
    ) == [
        (1, "null", None),
        (1, "repeated", "1"),
        (7, "misfit", "7,high,2025-01-01,2025-01-31"),
        (8, "misfit", "8,1.00"),
    ]


def test_publish_statements_preserves_existing_view(spark, database):
    write_table(Path(database.folder), RAW_TICKETS, [])
    with closing(StatementsView(database)):
        publish_statements(spark, database.folder)
        assert spark.table("statements").count() == 9


def test_job_cleans_up_scratch_tables(ledger, output, tmp_path):
    with patch(
        "haulbook.sources.scratch._checkpoint_folder",
        return_value=str(tmp_path / "scratch"),
    ):
        parts = statement_files.generate_statement(*ledger, output, RIDGE)
    assert list((tmp_path / "scratch").iterdir()) == [] and parts["lines"].count() == 4


@pytest.mark.parametrize(
    ("options", "suffix"), [({}, ".gz"), ({"gzip": False}, ".json")]
)
def test_dump_is_compressed_unless_gzip_is_disabled(database, output, options, suffix):
    dump_dir = to_local_path(dump_tables(database, output, ["json"], **options))
    assert {file.suffix for file in dump_dir.glob("json/*/part-*")} == {suffix}
