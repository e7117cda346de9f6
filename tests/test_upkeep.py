from datetime import date

from haulbook.jobs import upkeep
from haulbook.jobs.priced_table import PricedTable
from haulbook.jobs.table_files import dump_tables, restore_tables
from haulbook.plans.pricing import PriceBook, read_statements
from haulbook.sources.schemas import (
    DRIVER_EDITS,
    DRIVERS,
    FSC_RATES,
    LOAD_CORRECTIONS,
    LOADS,
    PRICE_EDITS,
    RATES,
)
from tests.fleet import RIDGE, make_correction, make_driver_edit, make_price_edit
from tests.support import make_df, collect_rows, stopped_before_commit, collect_values


def test_driver_edits_merge_idempotently_and_release_queued_loads(spark, database):
    rows = [
        make_driver_edit(1, driver_name="Kim Lee", company_name="Delta Freight"),
        make_driver_edit(2, driver_name="Al Ames", company_name=RIDGE),
        make_driver_edit(3, driver_name="Kim Lee", company_name=RIDGE, truck_number=9),
        make_driver_edit(4, driver_name="Li Chen", company_name=RIDGE),
        make_driver_edit(
            5, driver_name="Li Chen", company_name="Refused", statement_type="both"
        ),
    ]
    edits_df = make_df(spark, DRIVER_EDITS, rows)
    with stopped_before_commit("drivers"):
        upkeep.merge_driver_edits(database, edits_df)
    assert database.read(DRIVERS).count() == 8

    for _ in range(2):
        upkeep.merge_driver_edits(database, edits_df)
        assert collect_rows(
            database.read(DRIVERS).where("driver_id = 4 OR driver_id > 7")
        ) == [
            (4, RIDGE, "Li Chen", None, True, "company"),
            (8, RIDGE, "Kim Lee", "9", True, "company"),
            (9, RIDGE, "Al Ames", None, True, "company"),
        ]
    assert collect_rows(
        database.quarantine(DRIVER_EDITS).read(), "edit_id", "problem"
    ) == [(5, "statement_type")]

    assert collect_rows(upkeep.release_unknown_loads(database)) == [
        (5, "T5", RIDGE, "Kim Lee", True)
    ]
    released_df = database.read(LOADS).where("load_id = 5")
    assert collect_rows(
        released_df, "driver_name", "company_name", "raw_driver_name"
    ) == [("Kim Lee", RIDGE, "kim")]


def test_stale_driver_edit_does_not_overwrite_newer_edit(spark, database):
    for edit_id, company in ((5, "Old"), (10, "New"), (5, "Old")):
        edit = make_driver_edit(edit_id, driver_name="Li Chen", company_name=company)
        upkeep.merge_driver_edits(database, make_df(spark, DRIVER_EDITS, [edit]))
    assert collect_values(
        database.read(DRIVERS).where("driver_id = 4"), "company_name"
    ) == ["New"]


def test_price_edits_are_applied_exactly_once_after_partial_commit(spark, database):
    rows = [
        make_price_edit(
            1, "rates", None, pick_up="Pit", drop_off="Yard", rate_per_ton="7.755"
        ),
        make_price_edit(2, "rates", 6),
        make_price_edit(3, "rates", 20),
        make_price_edit(4, "fsc_rates", None, fsc_percentage=9),
        make_price_edit(5, "fsc_rates", 1, fsc_percentage="1000"),
    ]
    edits_df = make_df(spark, PRICE_EDITS, rows)
    with stopped_before_commit("fsc_rates"):
        upkeep.merge_price_edits(database, edits_df)
    for _ in range(2):
        upkeep.merge_price_edits(database, edits_df)

    assert collect_rows(database.read(RATES).where("rate_id > 5")) == [
        (21, "Pit", "Yard", None, "7.76", "per_ton", True, "2025-01-01", "2099-12-31")
    ]
    assert collect_rows(database.read(FSC_RATES), "id", "fsc_percentage") == [
        (1, "12.50"),
        (2, "15.00"),
        (3, "9.00"),
    ]
    assert collect_rows(
        database.quarantine(PRICE_EDITS).read(), "edit_id", "problem"
    ) == [(5, "amount")]


def test_late_price_edit_is_applied_or_quarantined_as_superseded(spark, database):
    upkeep.merge_price_edits(
        database,
        make_df(
            spark, PRICE_EDITS, [make_price_edit(10, "fsc_rates", 1, fsc_percentage=10)]
        ),
    )
    late = [
        make_price_edit(5, "fsc_rates", 2, fsc_percentage=5),
        make_price_edit(6, "fsc_rates", 1, fsc_percentage=6),
    ]
    upkeep.merge_price_edits(database, make_df(spark, PRICE_EDITS, late))
    assert collect_rows(database.read(FSC_RATES), "id", "fsc_percentage") == [
        (1, "10.00"),
        (2, "5.00"),
    ]
    assert collect_rows(
        database.quarantine(PRICE_EDITS).read(), "edit_id", "problem"
    ) == [(6, "superseded")]


def test_price_edit_history_is_preserved_by_sandbox_and_reset_by_restore(
    spark, database, tmp_path
):
    edits_df = make_df(
        spark, PRICE_EDITS, [make_price_edit(1, "fsc_rates", None, fsc_percentage=9)]
    )
    dump = dump_tables(database, str(tmp_path / "dump"), ["json"])
    upkeep.merge_price_edits(database, edits_df)
    sandbox = database.sandbox()
    restore_tables(database, f"{dump}/json", "json", str(tmp_path / "report"))
    for db in (sandbox, database):
        upkeep.merge_price_edits(db, edits_df)
        assert collect_values(db.read(FSC_RATES), "id") == [1, 2, 3]


def test_corrections_propagate_to_ledger_and_priced_table(spark, database, tmp_path):
    rows = [
        make_correction(1, 10, pick_up="Quarry A", tons="1.00"),
        make_correction(2, 10, tons="2.00"),
        make_correction(3, 10, tons="3.00", driver_name="jose munoz"),
        make_correction(4, 6, drop_off="Nowhere"),
        make_correction(5, 99, tons="1.00"),
    ]
    corrections_df = make_df(spark, LOAD_CORRECTIONS, rows)
    priced_table = PricedTable(spark, str(tmp_path / "priced"))
    priced_table.rebuild(database.read(LOADS), PriceBook.read(database))

    with stopped_before_commit("loads"):
        upkeep.apply_load_corrections(database, corrections_df)
    changed_df = upkeep.apply_load_corrections(database, corrections_df)
    assert collect_rows(changed_df) == [(6, 1), (10, 2)]
    assert collect_values(database.read(LOADS), "load_id") == list(range(1, 11))
    quarantined = collect_rows(
        database.quarantine(LOAD_CORRECTIONS).read(), "correction_id", "reason"
    )
    assert quarantined == [(3, "unregistered_driver"), (5, "unknown_load")]

    # Without exemptions, the house company's line would change if the refresh repriced that unchanged load.
    no_exemptions = PriceBook.read(database, exempt_companies=[])
    for _ in range(2):
        priced_table.refresh(database.read(LOADS), no_exemptions, changed_df)
    assert collect_rows(priced_table.read()) == collect_rows(read_statements(database))
    assert collect_rows(
        priced_table.read().where("load_id IN (6, 10)"), "load_id", "subtotal"
    ) == [(10, "24.70")]

    april_df = priced_table.read_month(date(2025, 4, 17))
    assert collect_values(april_df, "load_id") == [7]
    assert len(april_df.inputFiles()) == 1
