import random
import re
from decimal import ROUND_HALF_UP, Decimal

from haulbook.operators.sizing import input_bytes
from haulbook.plans import audits, reports
from haulbook.plans.price_analysis import find_affected_loads
from haulbook.plans.pricing import (
    STATEMENT_COLUMNS,
    PriceBook,
    read_ledger_and_book,
    priced_lines,
    statements,
    surcharge_lookup,
)
from haulbook.plans.statements import filter_statement
from haulbook.queries import reports as panels
from haulbook.sources.database import Database
from haulbook.sources.schemas import DISPATCH_RATES, DRIVERS, FSC_RATES, LOADS, RATES
from haulbook.sources.scratch import materialize
from haulbook.streaming.batches import read_inbox
from tests import fleet
from tests.fleet import RIDGE
from tests.support import make_df, collect_rows, settings, collect_values, write_table

MONEY_COLUMNS = (
    "rate",
    "subtotal",
    "active_dispatch_rate",
    "active_fsc_rate",
    "fsc_amount",
    "dispatch_fee_total",
    "final_total",
)


def book(spark, drivers=(), rates=(), fsc=(), fees=(), **options) -> PriceBook:
    extra_rows = {DRIVERS: drivers, RATES: rates, FSC_RATES: fsc, DISPATCH_RATES: fees}
    return PriceBook.of(
        *(
            make_df(spark, spec, [*fleet.TABLES[spec], *rows])
            for spec, rows in extra_rows.items()
        ),
        **options,
    )


def price_test_loads(spark, loads=fleet.LOAD_ROWS, **book_kwargs):
    return statements(make_df(spark, LOADS, loads), book(spark, **book_kwargs))


def test_amounts_match_hand_calculated_values(spark, either_scale):
    lines = price_test_loads(spark)
    assert tuple(lines.columns) == STATEMENT_COLUMNS
    assert collect_rows(lines, "load_id", "statement_recipient", *MONEY_COLUMNS) == [
        (1, RIDGE, "12.35", "250.71", "8.00", "12.50", "31.34", "22.56", "259.48"),
        (
            2,
            "Jose Munoz Jr.",
            "12.35",
            "271.70",
            "5.00",
            "12.50",
            "33.96",
            "15.28",
            "290.38",
        ),
        (3, "House Fleet", "10.00", "250.00", "0.00", "0.00", "0.00", "0.00", "250.00"),
        (4, "Delta Freight", "10.00", "180.00", None, "12.50", "22.50", None, None),
        (5, "Unknown", "10.00", "100.00", None, "12.50", "12.50", None, None),
        (6, RIDGE, None, "300.00", "8.00", "0.00", "0.00", "24.00", "276.00"),
        (7, RIDGE, "11.00", "220.00", "8.00", "0.00", "0.00", "17.60", "202.40"),
        (8, RIDGE, "9.50", "190.00", "8.00", "12.50", "0.00", "15.20", "174.80"),
        (9, "Jose Munoz Jr.", None, None, "5.00", "12.50", None, None, None),
    ]


def test_amounts_are_exact_across_decimal_range(spark):
    rng = random.Random(1)

    def random_amount(max_digits: int) -> Decimal:
        bound = 10 ** rng.randint(1, max_digits)
        return Decimal(rng.randrange(1 - bound, bound)).scaleb(-2)

    loads = []
    rates = []
    fsc = []
    fees = []
    expected = []
    for n in range(100, 400):
        tons = random_amount(10)
        price = random_amount(7)
        surcharge = random_amount(5)
        fee = random_amount(5)
        day = f"{2000 + n}-06-01"
        loads.append(fleet.load(n, 4, day, None, "X > Y", tons))
        rates.append((n, "X", "Y", None, price, "per_ton", True, day, day))
        fsc.append((n, surcharge, day, day))
        fees.append((n, "Delta Freight", None, fee, day, day))
        subtotal = (tons * price).quantize(Decimal("0.01"), ROUND_HALF_UP)
        gross = subtotal * (1 + surcharge / 100)
        exact_amounts = (
            subtotal,
            gross - subtotal,
            gross * fee / 100,
            gross - gross * fee / 100,
        )
        expected.append(
            (
                n,
                *(
                    str(amount.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0)
                    for amount in exact_amounts
                ),
            )
        )
    lines = price_test_loads(spark, loads, rates=rates, fsc=fsc, fees=fees)
    assert (
        collect_rows(
            lines,
            "load_id",
            "subtotal",
            "fsc_amount",
            "dispatch_fee_total",
            "final_total",
        )
        == expected
    )


def test_overlapping_surcharges_and_duplicate_drivers_fan_out_loads(spark):
    duplicate_driver = (8, "Delta Freight", "LI CHEN", None, True, None)
    lines = price_test_loads(
        spark,
        drivers=[duplicate_driver],
        fsc=[(3, "20.00", "2025-03-31", "2025-03-31")],
    )
    assert collect_values(lines, "load_id") == [1, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9]


def test_rate_precedence_is_contract_then_latest_generic(spark):
    march_rate = (
        "Quarry A",
        "Plant 1",
        None,
        "10.50",
        "per_ton",
        True,
        "2025-03-01",
        "2025-03-31",
    )
    lines = price_test_loads(spark, rates=[(0, *march_rate)]).where("load_id <= 5")
    assert collect_rows(lines, "load_id", "rate") == [
        (1, "12.35"),
        (2, "12.35"),
        (3, "10.50"),
        (4, "10.50"),
        (5, "10.50"),
    ]


def test_exempt_companies_are_configurable(spark):
    lines = price_test_loads(spark, exempt_companies=[RIDGE]).where("load_id IN (1, 3)")
    assert collect_rows(lines, "load_id", "fsc_amount") == [(1, "0.00"), (3, "31.25")]


def test_scorecards_and_audits_on_sample_data(spark):
    lines = price_test_loads(spark)
    assert collect_rows(reports.scorecards(lines)) == [
        (9, 9, "179.30", "1762.41", "100.30", "94.64", "1453.06")
    ]
    assert collect_rows(
        audits.reconcile_payouts(lines), "load_id", "issue", "amount"
    ) == [
        (1, "rounding", "-0.01"),
        (4, "null_payout", None),
        (5, "null_payout", None),
        (9, "null_payout", None),
    ]
    unpriced_df = audits.unpriced_loads(
        make_df(spark, LOADS, fleet.LOAD_ROWS), make_df(spark, RATES, fleet.RATE_ROWS)
    )
    assert collect_rows(unpriced_df, "load_id", "reason") == [(10, "unknown_lane")]


def test_ledger_is_scanned_once_with_pushdown_and_no_shuffle(database, capsys):
    filter_statement(
        *read_ledger_and_book(database), RIDGE, "2025-03-01", "2025-03-31"
    ).explain("formatted")
    plan = capsys.readouterr().out
    (ledger_scan,) = [node for node in plan.split("\n\n") if "loads.parquet" in node]
    assert "GreaterThanOrEqual(statement_date,2025-03-01)" in ledger_scan
    assert f"EqualTo(company_name,{RIDGE})" in ledger_scan
    assert "ticket_image_url" not in ledger_scan
    plan_above_scan = plan[: plan.index("Scan parquet")]
    assert "Exchange" not in plan_above_scan
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_ledger_is_shuffled_twice_when_only_surcharge_lookup_is_broadcast(
    spark, data_dir, capsys
):
    database = Database(spark, data_dir)
    fsc_lookup = surcharge_lookup(
        database.read(FSC_RATES).where("id < 3")
    ).materialized()
    *large_lookups, _ = PriceBook.read(database).lookups
    price_book = PriceBook([*large_lookups, fsc_lookup])
    expected = collect_rows(statements(database.read(LOADS), price_book))

    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": str(input_bytes(fsc_lookup.table))},
    ):
        lines = statements(database.read(LOADS), price_book)
        lines.explain()
        assert collect_rows(lines) == expected
    plan = capsys.readouterr().out
    plan_above_scan = plan[: plan.index("FileScan parquet")]
    assert (
        plan_above_scan.count("SortMergeJoin"),
        plan_above_scan.count("Exchange"),
    ) == (5, 2)


def test_stream_can_be_priced_without_foreach_batch(spark, tmp_path):
    write_table(tmp_path / "inbox", LOADS, fleet.LOAD_ROWS)
    lines = statements(read_inbox(spark, LOADS, str(tmp_path / "inbox")), book(spark))
    writer = lines.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "lines")).awaitTermination()
    assert collect_rows(spark.read.parquet(str(tmp_path / "lines"))) == collect_rows(
        price_test_loads(spark)
    )


def test_maximum_amounts_sum_without_precision_loss(spark, database):
    max_value = "99999999.99"
    database.stored(RATES).append(
        make_df(
            spark,
            RATES,
            [(9, "A", "B", None, max_value, "per_ton", False, *fleet.DEFAULT_VALIDITY)],
        )
    )
    loads = make_df(
        spark,
        LOADS,
        [
            fleet.load(n, 3, "2025-03-10", None, "A > B", max_value)
            for n in range(-5, 5)
        ],
    )
    totals = reports.scorecards(statements(loads, PriceBook.read(database)))
    assert collect_rows(totals, "distinct_loads", "final_total") == [
        (10, "99999999980000000.00")
    ]


def test_double_billing_counts_load_once_and_lists_all_overlapping_rows(
    spark, database
):
    database.stored(FSC_RATES).append(
        make_df(spark, FSC_RATES, [(n, n, "2025-03-01", "2025-03-01") for n in (5, 30)])
    )
    march_fee = (4, RIDGE, None, 9, "2025-03-01", "2025-03-31")
    database.stored(DISPATCH_RATES).append(make_df(spark, DISPATCH_RATES, [march_fee]))
    lines = materialize(priced_lines(*read_ledger_and_book(database)))
    causes = audits.double_billing_causes(lines)
    overlaps = collect_rows(causes, "surcharge_overlap", "company_fee_overlap", "loads")
    assert overlaps == [("1,5,30", "1,4", 1), (None, "1,4", 4)]
    duplicate_payouts = audits.reconcile_payouts(lines).where("issue = 'repeated'")
    assert collect_values(causes, "sum(paid_again)") == collect_values(
        duplicate_payouts, "sum(amount)"
    )


def test_backfilling_fees_for_held_payouts_does_not_duplicate_loads(spark, database):
    fees = database.stored(DISPATCH_RATES)
    fees.replace(
        make_df(
            spark, DISPATCH_RATES, [(1, RIDGE, None, 8, "2025-03-31", "2025-03-31")]
        )
    )
    held_df = materialize(
        audits.held_payouts(priced_lines(*read_ledger_and_book(database)), fees.read())
    )
    assert collect_rows(
        held_df.where("cause = 'no_price'"), "rate_id", "line_count"
    ) == [(6, 1)]

    missing_fees = collect_rows(
        held_df.where("cause = 'no_fee'"),
        "company_name",
        "first_delivery",
        "last_delivery",
    )
    fees.append(
        make_df(
            spark,
            DISPATCH_RATES,
            [
                (n, company, None, 8, *date_range)
                for n, (company, *date_range) in enumerate(missing_fees, 2)
            ],
        )
    )
    paid_df = statements(*read_ledger_and_book(database)).where(
        "final_total IS NOT NULL"
    )
    assert collect_values(paid_df, "load_id") == [*range(1, 9)]


def test_only_loads_affected_by_changed_rows_are_repriced(database):
    drivers, rates, *other_tables = (
        database.read(spec) for spec in (DRIVERS, RATES, FSC_RATES, DISPATCH_RATES)
    )
    updated_book = PriceBook.of(
        drivers.where("driver_id != 3"), rates.where("rate_id != 2"), *other_tables
    )
    assert collect_values(
        find_affected_loads(*read_ledger_and_book(database), updated_book), "load_id"
    ) == [3, 7]


def test_filtered_panel_totals_match_statements_for_date_range(spark, database):
    for panel in (panels.scorecards, panels.monthly_trend, panels.route_performance):
        april_df = panel(spark, database.folder, "2025-04-01", "2025-04-30")
        assert collect_rows(april_df, "sum(loads)", "sum(subtotal)") == [(2, "470.71")]


def test_salting_with_precomputed_hot_keys_scans_ledger_once(
    database, at_scale, capsys
):
    loads, price_book = read_ledger_and_book(database)
    lines = statements(loads, price_book.materialized().salted_for(loads))
    lines.explain()
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema: struct<load_id") == 1 and "map(keys" in plan
    assert collect_values(lines, "load_id") == [*range(1, 10)]
