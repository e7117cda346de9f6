"""Tests for dashboard panels aggregated over multiple date windows."""

import random
from collections import Counter
from datetime import date, timedelta

from haulbook.jobs.dashboard import answer_windows, read_panel, build_window_request
from haulbook.operators.range_sums import range_sums
from haulbook.plans.pricing import read_ledger_and_book
from haulbook.sources.schemas import STATEMENT_REQUESTS
from tests.support import make_df, collect_rows


def test_range_sums_match_brute_force(spark, either_scale):
    rng = random.Random(0)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(25)] + [date.min, date.max]
    rows = [
        (rng.choice(["busy"] * 9 + ["rare", None]), rng.choice([*days, None]), n)
        for n in range(-40, 60)
    ]
    ranges = {(rng.choice(days), rng.choice(days)) for _ in range(25)} | {
        (None, None),
        (days[3], days[3]),
    }

    counts, sums = Counter(), Counter()
    for start, end in ranges:
        for key, day, value in rows:
            if start is None or (day and start <= day <= end):
                counts[start, end, key] += 1
                sums[start, end, key] += value

    daily_df = make_df(spark, "k string, dated date, v bigint", rows).selectExpr(
        "*", "1L AS n"
    )
    result_df = range_sums(
        daily_df,
        make_df(spark, "first_day date, last_day date", ranges),
        ["k"],
        "dated",
        ["n", "v"],
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*group, n, sums[group]) for group, n in counts.items()
    )


def test_window_panels_match_hand_calculated_results(spark, database, tmp_path):
    bounds = [
        ("2025-03-16", "2025-03-16"),
        ("2025-03-16", "2025-03-16"),
        ("2025-03-03", "2025-04-06"),
    ]
    bounds += [
        ("2025-04-06", "2025-03-02"),
        ("2024-01-01", "2024-12-31"),
        ("2025-02-30", "2025-12-31"),
        ("soon", ""),
    ]
    requests_df = make_df(
        spark,
        STATEMENT_REQUESTS,
        [(n, "2025-06-01", "Any", *window) for n, window in enumerate(bounds)],
    )
    output = str(tmp_path / "windows")
    panels_df = answer_windows(requests_df, *read_ledger_and_book(database), output)

    assert collect_rows(
        panels_df.where("panel = 'scorecard'"),
        "window_start",
        "window_end",
        "loads",
        "subtotal",
    ) == [
        ("2025-03-03", "2025-04-06", 8, "1490.71"),
        ("2025-03-16", "2025-03-16", 6, "1020.00"),
        (None, None, 9, "1762.41"),
    ]
    sums_df = (
        panels_df.groupBy("window_start", "panel")
        .sum("loads", "tons", "final_total")
        .drop("panel")
    )
    assert sorted(Counter(collect_rows(sums_df)).values()) == [3, 3, 3]
    assert (
        collect_rows(
            panels_df.where("pick_up = 'quarry c'"), "loads", "tons", "subtotal"
        )
        == [(1, "20.00", None)] * 3
    )
    assert collect_rows(read_panel(spark, output, "refused")) == [(5, "bad_dates")]

    march_request_df = build_window_request(spark, date(2025, 3, 1), "2025-03-31")
    filtered_df = answer_windows(
        march_request_df,
        *read_ledger_and_book(database),
        output,
        companies=["Delta Freight"]
    )
    assert (
        collect_rows(filtered_df, "loads", "subtotal", "final_total")
        == [(1, "180.00", None)] * 3
    )
