"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

from haulbook.plans.sketches import (
    HEAVY_HITTER_DIMENSIONS,
    QUANTILES,
    active_counts,
    heavy_hitters,
)
from haulbook.queries.reports import (
    approx_active_counts,
    approx_heavy_hitters,
    approx_payout_quantiles,
)
from haulbook.queries.sql_definitions import sql_for
from tests.support import connect_duckdb, collect_rows


def make_distinct_loads(spark, num_rows: int):
    """Build loads with unique dimension values, except for a null company and a shared material in the last 1%."""
    return spark.range(0, num_rows, numPartitions=4).selectExpr(
        "DATE '2025-01-01' + int(id % 59) AS delivery_date",
        "string(NULL) AS company_name",
        *(
            f"string(id) AS {name}"
            for name in ("driver_name", "truck_number", "pick_up", "drop_off")
        ),
        f"if(id >= 0.99 * {num_rows}, 'Salt', string(id)) AS material",
    )


def test_active_counts_are_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT period, count(*), count(DISTINCT driver_name), count(DISTINCT (company_name, truck_number)),
               count(DISTINCT (lower(pick_up), lower(drop_off)))
        FROM loads, unnest([strftime(delivery_date, '%Y-%m'), strftime(delivery_date, '%Y'), 'all']) AS _(period)
        GROUP BY period ORDER BY period
    """)
    for actual, expected in zip(
        collect_rows(approx_active_counts(spark, data_dir)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(a - b) <= max(2, 0.05 * b)
            for a, b in zip(actual[2:], expected[2:], strict=True)
        )


def test_active_counts_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    for _, load_count, *estimates in collect_rows(
        active_counts(make_distinct_loads(spark, 200_000))
    ):
        assert all(
            abs(estimate - load_count) <= 0.05 * load_count for estimate in estimates
        )


def test_payout_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    from_clause = f"FROM ({sql_for('statements')}) WHERE final_total IS NOT NULL"
    query = f"SELECT company_name, list(final_total ORDER BY final_total) {from_clause} GROUP BY ALL"
    payouts_by_company = dict(connect_duckdb(data_dir).sql(query).fetchall())
    actual = approx_payout_quantiles(spark, data_dir).collect()
    assert len(actual) == len(payouts_by_company)
    for row in actual:
        payouts = payouts_by_company[row.company_name]
        assert (row.line_count, row.least_payout, row.greatest_payout) == (
            len(payouts),
            payouts[0],
            payouts[-1],
        )
        for name, probability in QUANTILES.items():
            min_rank = bisect_left(payouts, row[name]) + 1
            max_rank = bisect_right(payouts, row[name])
            tolerance = 0.01 * len(payouts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * len(payouts)
                <= max_rank + tolerance
            )


def test_heavy_hitters_match_exact_frequent_values(spark, data_dir):
    query = " UNION ALL ".join(
        f"""SELECT '{name}', {expr}, count(*) FROM loads WHERE {expr} IS NOT NULL
            GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM loads)"""
        for name, expr in HEAVY_HITTER_DIMENSIONS.items()
    )
    assert collect_rows(approx_heavy_hitters(spark, data_dir)) == sorted(
        connect_duckdb(data_dir).sql(query).fetchall()
    )


def test_heavy_hitter_at_threshold_is_detected_in_high_cardinality_data(spark):
    assert collect_rows(heavy_hitters(make_distinct_loads(spark, 20_000))) == [
        ("material", "salt", 200)
    ]
