from datetime import date

import pytest

from haulbook.cli import main
from haulbook.jobs.dashboard import read_panel
from haulbook.jobs.priced_table import PricedTable
from haulbook.sources.database import Database
from haulbook.sources.schemas import DRIVER_EDITS, LOADS, PRICE_EDITS, RAW_TICKETS
from haulbook.sources.stored import StoredTable
from tests.fleet import RIDGE, make_driver_edit, make_price_edit, make_ticket
from tests.support import collect_rows, write_table


def test_end_to_end_from_empty_database_to_statement(spark, tmp_path, capsys):
    def run_cli(*args: object) -> str:
        main([str(tmp_path / "books"), *map(str, args)])
        return capsys.readouterr().out.strip()

    price_edits = [
        make_price_edit(
            1, "rates", None, pick_up="Quarry A", drop_off="Plant 1", rate_per_ton=10
        ),
        make_price_edit(2, "dispatch_rates", None, company_name=RIDGE),
    ]
    driver_edits = [make_driver_edit(1, driver_name="Jose Munoz", company_name=RIDGE)]
    write_table(
        tmp_path / "inbox", RAW_TICKETS, [make_ticket(1, "N1"), make_ticket(2, "N1")]
    )

    run_cli("create")
    run_cli("merge-drivers", write_table(tmp_path, DRIVER_EDITS, driver_edits))
    run_cli("merge-prices", write_table(tmp_path, PRICE_EDITS, price_edits))
    run_cli("stream", "tickets", tmp_path / "inbox", tmp_path / "progress")

    statement_dir = run_cli("statement", tmp_path / "statement", "--recipient", RIDGE)
    assert collect_rows(spark.read.csv(f"{statement_dir}/totals", header=True)) == [
        ("1", "200.00", "0.00", "16.00", "184.00")
    ]
    assert "184.00" in run_cli(
        "sql",
        "SELECT final_total FROM statements WHERE ticket_number = :n",
        "--bind",
        "n=N1",
    )
    run_cli("query", "scorecards", "--output", tmp_path / "scorecards")
    assert collect_rows(
        StoredTable(spark, str(tmp_path / "scorecards")).read(), "loads", "final_total"
    ) == [(1, "184.00")]


def test_dump_and_restore_into_new_database(spark, database, tmp_path, capsys):
    main([database.folder, "dump", str(tmp_path / "dump"), "--file-format", "json"])
    dump_dir = capsys.readouterr().out.strip()
    main(
        [
            str(tmp_path / "copy"),
            "restore",
            dump_dir,
            str(tmp_path / "report"),
            "--file-format",
            "json",
        ]
    )
    assert collect_rows(
        Database(spark, str(tmp_path / "copy")).read(LOADS)
    ) == collect_rows(database.read(LOADS))


def test_exempt_option_is_applied_or_rejected_if_query_does_not_support_it(
    spark, database, tmp_path
):
    main(
        [
            "--exempt",
            RIDGE,
            database.folder,
            "query",
            "statements",
            "--output",
            str(tmp_path / "lines"),
        ]
    )
    lines_df = (
        StoredTable(spark, str(tmp_path / "lines")).read().where("load_id IN (2, 3)")
    )
    assert collect_rows(lines_df, "company_name", "active_fsc_rate") == [
        ("House Fleet", "12.50"),
        (RIDGE, "0.00"),
    ]
    with pytest.raises(SystemExit, match="exempt_companies"):
        main(["--exempt", RIDGE, database.folder, "query", "rank_rates"])


def test_builds_documents_dashboard_windows_and_priced_table_from_clustered_ledger(
    spark, database, tmp_path, capsys
):
    def run_cli(*args: object) -> str:
        main([database.folder, *map(str, args)])
        return capsys.readouterr().out

    assert "share_read" in run_cli("cluster", "--rows-per-file", 4)
    assert "T3" in run_cli("company-month", "House Fleet", "2025-03-01")
    run_cli("deliver", tmp_path / "documents")
    assert "HOUSE FLEET" in run_cli("fetch", tmp_path / "documents", "House Fleet")
    run_cli("windows", tmp_path / "windows", "--companies", "House Fleet")
    assert (
        collect_rows(
            read_panel(spark, str(tmp_path / "windows"), "panels"), "final_total"
        )
        == [("250.00",)] * 3
    )

    run_cli("follow-ledger", tmp_path / "progress", tmp_path / "priced")
    run_cli("compact", "--priced-table", tmp_path / "priced")
    assert collect_rows(
        PricedTable(spark, str(tmp_path / "priced")).read_month(date(2025, 4, 1)),
        "load_id",
    ) == [(7,)]
