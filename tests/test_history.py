"""Tests for booking against point-in-time driver registry state and for month-end restatements."""

import json
import random
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from haulbook.jobs.intake import replay_booking_history
from haulbook.jobs.restatements import balances_as_of, read_restatements
from haulbook.operators.joins import Lookup, lookup_all
from haulbook.operators.temporal import as_of_join
from haulbook.plans.edits import check_driver_edits
from haulbook.plans.registry_history import RegistryHistory
from haulbook.plans.restatements import _deduplicate_across_epochs
from haulbook.queries.sql_definitions import sql_for
from haulbook.queries.statements import payout_restatements
from haulbook.sources.schemas import (
    DRIVER_EDITS,
    DRIVERS,
    LOAD_CORRECTIONS,
    LOADS,
    PRICE_EDITS,
    TICKET_PAYLOADS,
)
from tests.fleet import (
    DRIVER_ROWS,
    RIDGE,
    TABLES,
    make_correction,
    make_driver_edit,
    load,
    make_price_edit,
    make_submission,
)
from tests.support import (
    connect_duckdb,
    make_df,
    collect_rows,
    collect_values,
    write_table,
)

TIMESTAMP_COLUMNS = {
    "loads": "created_at",
    "load_corrections": "corrected_at",
} | dict.fromkeys(("driver_edits", "price_edits"), "edited_at")


def with_timestamp(edit: tuple, edited_at: str) -> tuple:
    return edit[0], edited_at, *edit[2:]


def test_as_of_join_matches_brute_force_on_skewed_key(spark, at_scale):
    rng = random.Random(0)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [(n, rng.choice([*keys, "lone"]), rng.randint(0, 30)) for n in range(300)]
    history = [
        (rng.choice(keys), since, since + rng.randint(-5, 5))
        for since in rng.choices(range(3, 30), k=90)
    ]
    events_df = make_df(spark, "id bigint, k string, t bigint", rows)
    history_df = make_df(spark, "k string, s bigint, v bigint", history)
    expected = [
        (n, max((v for k, s, v in history if k == key and s <= t), default=None))
        for n, key, t in rows
    ]
    assert (
        collect_rows(
            as_of_join(events_df, history_df, ["k"], "t", "s", "v", "id"), "id", "v"
        )
        == expected
    )


def compute_expected_bookings(edits: list[tuple], payloads: list[tuple]) -> list[tuple]:
    def normalize(name: str) -> str:
        return re.sub("[^A-Za-z0-9]", "", name)

    parsed_edits = sorted((edit_id, ts, json.loads(row)) for edit_id, ts, row in edits)
    driver_ids = {name: driver_id for driver_id, _, name, *_ in DRIVER_ROWS}
    for *_, row in parsed_edits:
        driver_ids.setdefault(row["driver_name"], max(driver_ids.values()) + 1)

    bookings = []
    for submission_id, received_at, payload in payloads:
        registry = {name: (company, None) for _, company, name, *_ in DRIVER_ROWS}
        registry |= {
            row["driver_name"]: (row["company_name"], n)
            for n, ts, row in parsed_edits
            if ts <= received_at
        }
        driver_key, company_key = (
            normalize(json.loads(payload)[field])
            for field in ("driver_name", "company_name")
        )
        candidates = [
            (
                normalize(name) != driver_key,
                len(name),
                driver_ids[name],
                name,
                company,
                edit_id,
            )
            for name, (company, edit_id) in registry.items()
            if driver_key.lower() in normalize(name).lower()
            and company_key.lower() in normalize(company).lower()
        ]
        bookings.append(
            (
                submission_id,
                *(
                    min(candidates)[2:]
                    if candidates
                    else (None, "Unknown", "Unknown", None)
                ),
            )
        )
    return bookings


def test_replay_matches_sequential_booking_with_out_of_order_timestamps(
    spark, database
):
    rng = random.Random(1)
    days = [f"2025-06-{day:02}" for day in range(1, 13)]
    drivers = ["Li Chen", "Li", "Al", "Kim Lee", "kim lee", "Jose Munoz"]
    companies = [RIDGE, "Delta Freight", "Acme"]
    edits = [
        with_timestamp(
            make_driver_edit(
                n, driver_name=rng.choice(drivers), company_name=rng.choice(companies)
            ),
            rng.choice(days),
        )
        for n in range(30)
    ]
    raw_names = {
        "driver_name": [*drivers, "", "l", "munoz"],
        "company_name": ["", "ridge", "delta", "acme"],
    }
    payloads = [
        make_submission(
            n,
            f"N{n}",
            rng.choice(days),
            **{field: rng.choice(values) for field, values in raw_names.items()},
        )
        for n in range(300)
    ]
    duplicate_or_invalid = [
        payloads[0],
        make_submission(300, "T1"),
        make_submission(301, "N1"),
        make_submission(302, None),
    ]
    history = (
        database.read(DRIVERS),
        make_df(spark, DRIVER_EDITS, [*edits, make_driver_edit(99, driver_name="A")]),
        make_df(spark, TICKET_PAYLOADS, payloads + duplicate_or_invalid),
    )
    accepted = replay_booking_history(database, *history).where("outcome = 'accepted'")
    expected = compute_expected_bookings(edits, payloads)
    assert (
        collect_rows(
            accepted,
            "ingest_seq",
            "driver_id",
            "driver_name",
            "company_name",
            "edit_id",
        )
        == expected
    )

    assert (
        replay_booking_history(database, *history)
        .where("outcome = 'accepted'")
        .isEmpty()
    )
    new_loads = database.stored(LOADS).read().where("load_id > 10")
    assert collect_rows(new_loads, "ingest_seq", "driver_name", "company_name") == [
        (row[0], *row[2:4]) for row in expected
    ]
    assert set(collect_values(new_loads, "driver_name")) <= set(
        collect_values(database.read(DRIVERS), "driver_name")
    )
    assert collect_rows(
        database.quarantine(TICKET_PAYLOADS).read(), "ingest_seq", "reason"
    ) == [(302, "ticket_number")]
    assert collect_rows(
        database.quarantine(DRIVER_EDITS).read(), "edit_id", "problem"
    ) == [(99, "company_name")]


def test_blank_name_prunes_candidates_that_can_never_rank_first(spark, database):
    edits = [
        make_driver_edit(n, driver_name=name, company_name=RIDGE)
        for n, name in enumerate(["Bo", "A Long Name"])
    ]
    history = RegistryHistory.of(
        database.read(DRIVERS), check_driver_edits(make_df(spark, DRIVER_EDITS, edits))
    )
    candidates = history.contenders(
        make_df(spark, "driver_key string, company_key string", [("", "")])
    )
    assert collect_values(candidates, "driver_name") == ["Bo", "Unknown"]


def compute_expected_journal(data_dir: str) -> list[tuple]:
    """Compute the expected restatement journal in DuckDB by fully repricing the ledger as of each month end."""
    connection = connect_duckdb(data_dir)
    connection.sql("SET TimeZone = 'UTC'")
    months_sql = " UNION ".join(
        f"SELECT date_trunc('month', {ts_col})::DATE FROM {table}"
        for table, ts_col in TIMESTAMP_COLUMNS.items()
    )
    select_list = "statement_recipient, date_trunc('month', statement_date)::DATE, count(*), coalesce(sum(final_total), 0)"
    journal, previous = [], defaultdict(lambda: (0, Decimal("0.00")))
    for month in sorted(
        month for (month,) in connection.sql(months_sql).fetchall() if month
    ):
        for table, ts_col in TIMESTAMP_COLUMNS.items():
            as_of_filter = (
                f"coalesce(date_trunc('month', {ts_col})::DATE <= '{month}', true)"
            )
            connection.read_parquet(f"{data_dir}/{table}.parquet").filter(
                as_of_filter
            ).create_view(table)
        groups = connection.sql(
            f"SELECT {select_list} FROM ({sql_for('lines_after_corrections')}) GROUP BY ALL"
        ).fetchall()
        current = defaultdict(
            previous.default_factory, {row[:2]: row[2:] for row in groups}
        )
        for group in [
            group
            for group in current.keys() | previous.keys()
            if current[group] != previous[group]
        ]:
            journal.append(
                (
                    month,
                    *group,
                    *current[group],
                    *(new - old for new, old in zip(current[group], previous[group])),
                )
            )
        previous = current
    connection.close()
    return journal


def test_sample_data_restatements_match_full_monthly_recompute(spark, data_dir):
    journal = map(tuple, payout_restatements(spark, data_dir).collect())
    assert sorted(journal, key=repr) == sorted(
        compute_expected_journal(data_dir), key=repr
    )


@pytest.mark.usefixtures("at_scale")
def test_restatements_match_hand_computed_values(spark, tmp_path):
    def make_flat_rate_edit(
        edit_id: int, edited_at: str, amount: int, row_id: int | None = 4
    ) -> tuple:
        terms = {
            "pick_up": "Quarry B",
            "drop_off": "Plant 1",
            "rate_type": "flat",
            "apply_fsc": False,
        }
        return with_timestamp(
            make_price_edit(edit_id, "rates", row_id, rate_per_ton=amount, **terms),
            edited_at,
        )

    trip = "2025-03-12", "2025-03-16", "Quarry B > Plant 1", "24.00"
    new_driver_edit = make_driver_edit(
        1, driver_name="Kim", company_name=RIDGE, statement_type="individual"
    )
    tables = TABLES | {
        LOADS: [load(1, 3, *trip), load(2, 3, *trip, created_at="2025-04-30 23:59")],
        LOAD_CORRECTIONS: [
            make_correction(1, 2, driver_name="Kim", corrected_at="2025-03-31")
        ],
        DRIVER_EDITS: [with_timestamp(new_driver_edit, "2025-07-01")],
        PRICE_EDITS: [
            make_flat_rate_edit(2, "2025-05-01", 310),
            make_flat_rate_edit(1, "2025-06-01", 999),
            with_timestamp(make_price_edit(3, "rates", 4), "2025-08-01"),
            make_flat_rate_edit(4, "2025-10-01", 5, row_id=None),
        ],
    }
    for spec, rows in tables.items():
        write_table(tmp_path / "books", spec, rows)
    output = str(tmp_path / "journal")
    journal = payout_restatements(spark, str(tmp_path / "books"), output).drop(
        "statement_month"
    )
    assert collect_rows(journal) == [
        ("2025-03-01", "House Fleet", 1, "300.00", 1, "300.00"),
        ("2025-04-01", "House Fleet", 2, "600.00", 1, "300.00"),
        ("2025-05-01", "House Fleet", 2, "620.00", 0, "20.00"),
        ("2025-07-01", "House Fleet", 1, "310.00", -1, "-310.00"),
        ("2025-07-01", "Kim", 1, "310.00", 1, "310.00"),
        ("2025-08-01", "House Fleet", 0, "0.00", -1, "-310.00"),
        ("2025-08-01", "Kim", 0, "0.00", -1, "-310.00"),
        ("2025-10-01", "House Fleet", 1, "5.00", 1, "5.00"),
        ("2025-10-01", "Kim", 1, "5.00", 1, "5.00"),
    ]
    assert collect_rows(balances_as_of(spark, output, date(2025, 6, 30))) == [
        ("House Fleet", "2025-03-01", 2, "620.00")
    ]
    assert collect_values(
        read_restatements(spark, output, date(2025, 5, 31)), "payout_change"
    ) == ["20.00"]


def test_deduplicates_price_rows_across_epochs_but_not_within_an_epoch(spark):
    rows = [
        *((epoch, "ana", "company") for epoch in range(50)),
        (7, "ana", "company"),
        (50, "ana", None),
    ]
    deduplicated_lookup = _deduplicate_across_epochs(
        Lookup(
            make_df(spark, "epoch bigint, payee string, kind string", rows),
            ["epoch", "payee"],
        )
    )
    assert deduplicated_lookup.table.count() == 4
    join_keys = make_df(
        spark, "epoch bigint, payee string", [(epoch, "ana") for epoch in range(51)]
    )
    assert collect_rows(lookup_all(join_keys, [deduplicated_lookup])) == sorted(rows)
