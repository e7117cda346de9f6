"""Tests for data skipping (ledger clustering, Bloom filters on ticket numbers) and name matching."""

import random
from collections import Counter
from itertools import groupby, product
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from haulbook.jobs import clustering
from haulbook.jobs.intake import Intake
from haulbook.jobs.upkeep import apply_load_corrections
from haulbook.operators import containment
from haulbook.operators.minhash import Banding, find_similar_names_approx
from haulbook.queries import audits, upkeep
from haulbook.queries.sql_definitions import sql_for
from haulbook.sources.buckets import BucketedKeyIndex
from haulbook.sources.changes import read_changes
from haulbook.sources.schemas import LOAD_CORRECTIONS, LOADS, RAW_TICKETS
from haulbook.sources.stored import StoredTable
from tests.fleet import RIDGE, make_correction, make_ticket
from tests.support import (
    assert_same_table,
    connect_duckdb,
    make_df,
    collect_rows,
    stopped_before_commit,
    collect_values,
)


def count_scanned_rows(df: DataFrame) -> int:
    """Return the Parquet scan's output row count. `df` must already be collected and have no shuffle."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_clustering_preserves_rows_and_writes_contiguous_ranges(spark, data_dir):
    clustered = upkeep.cluster_ledger(spark, data_dir).toArrow()
    loads = clustered.drop_columns("location")
    assert_same_table(
        loads, pq.read_table(f"{data_dir}/loads.parquet").cast(loads.schema)
    )

    def sort_key(load: dict) -> list[tuple]:
        month = load["statement_date"] and load["statement_date"].replace(day=1)
        key_values = month, load["company_name"], load["delivery_date"], load["load_id"]
        return [(value is not None, value) for value in key_values]

    locations = [
        load["location"] for load in sorted(clustered.to_pylist(), key=sort_key)
    ]
    row_counts = Counter(locations)
    assert (
        len(list(groupby(locations))) == len(row_counts) <= 20
        and max(row_counts.values()) <= loads.num_rows / 10
    )


def test_clustered_ledger_skips_files_and_supports_later_writes(spark, database):
    ledger = database.stored(LOADS)
    loads = collect_rows(database.read(LOADS))
    write = StoredTable._write
    with stopped_before_commit("loads"):
        clustering.cluster_ledger(ledger, rows_per_file=2)
    with patch.object(
        StoredTable,
        "_write",
        lambda table, df, **_: write(table, df.fillna({"material": ""})),
    ):
        with pytest.raises(clustering.ReorganizationError):
            clustering.cluster_ledger(ledger, rows_per_file=2)
    assert database.stored(LOADS).version.number == 1

    before, after = clustering.cluster_ledger(ledger, rows_per_file=2)
    assert (
        before == clustering.LayoutStats(1, 1.0)
        and after.files >= 5
        and after.share_read < 0.4
    )
    assert (
        collect_rows(database.read(LOADS)) == loads
        and read_changes(ledger, 1, 2).isEmpty()
    )
    house_df = clustering.read_company_month(ledger, "House Fleet", "2025-03-31")
    assert (collect_values(house_df, "load_id"), len(house_df.inputFiles())) == ([3], 1)
    assert (
        clustering.read_company_month(ledger, "Echo Freight", "2025-03-31").inputFiles()
        == []
    )

    apply_load_corrections(
        database,
        make_df(
            spark,
            LOAD_CORRECTIONS,
            [make_correction(1, 2, statement_date="2025-04-20")],
        ),
    )
    Intake.of(database, RAW_TICKETS).admit(
        make_df(spark, RAW_TICKETS, [make_ticket(1, "N1", statement_date="2025-04-01")])
    )
    april_df = clustering.read_company_month(
        database.stored(LOADS), RIDGE, "2025-04-01"
    )
    assert collect_values(april_df, "load_id") == [1, 2, 7, 11]


def test_probing_a_thousand_keys_scans_a_small_fraction_of_the_index(spark, tmp_path):
    def make_ticket_numbers(*bounds: int) -> DataFrame:
        return spark.range(*bounds).selectExpr("concat('T', id) AS number")

    index = BucketedKeyIndex(
        spark, str(tmp_path), "number", buckets=4, keys_per_filter=2000
    )
    index.append(index.entries(make_ticket_numbers(400_000)))
    batch_df = make_ticket_numbers(399_997, 400_997)
    matches_df = index.probe(batch_df)
    assert sorted(row.number for row in matches_df.collect()) == [
        "T399997",
        "T399998",
        "T399999",
    ]
    assert count_scanned_rows(matches_df) <= 0.03 * 400_000
    with patch("haulbook.sources.buckets.MOST_PROBES", 10):
        assert index.probe(batch_df).join(batch_df, "number").count() == 3


def test_first_containing_finds_first_match_at_any_probe_depth(spark):
    texts = [
        (n, "".join(letters)) for n, letters in enumerate(product("abc", repeat=4))
    ]
    queries = [
        (fragment, exact)
        for fragment in ("", "a", "c", "cc", "ccb", "cccc", "x")
        for exact in (None, "ccba")
    ]
    with patch.object(containment, "PROBE_DEPTHS", (1, 4)):
        matches_df = containment.first_containing(
            make_df(spark, "part string, exactly string", queries),
            make_df(spark, "id bigint, whole string", texts).selectExpr(
                "*", "id AS standing"
            ),
            {"part": "whole"},
            ("exactly", "whole"),
            "id",
            "standing",
        )
    expected = {
        q: n
        for n, text in reversed(texts)
        for q in queries
        if q[0] in text and q[1] in (None, text)
    }
    assert {
        row[:2]: row[2] for row in matches_df.collect()
    } == expected and matches_df.count() == len(expected)


def test_minhash_has_high_recall_and_no_false_positives(spark):
    rng = random.Random(0)
    stems = ["".join(rng.choices("abcdefghijklmnop", k=18)) for _ in range(150)]
    names = {
        stem[:i] + "z" + stem[i + 1 :]
        for stem in stems
        for i in rng.sample(range(18), 3)
    } | set(stems)
    ngrams = {
        name: {f"  {name} "[i : i + 3] for i in range(len(name) + 1)} for name in names
    }
    jaccard = {
        (a, b): len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b])
        for a in names
        for b in names
        if a < b
    }
    expected = {
        (*pair, similarity) for pair, similarity in jaccard.items() if similarity >= 0.7
    }

    matches_df = find_similar_names_approx(
        make_df(spark, "words string", [(name,) for name in [*names, "", None]]), 0.7
    )
    actual = [(*sorted(row[:2]), row[2]) for row in matches_df.collect()]
    assert (
        set(actual) <= expected
        and len(set(actual)) == len(actual) >= 0.97 * len(expected) > 300
    )


def test_approx_similar_drivers_returns_subset_of_exact_pairs(spark, data_dir):
    exact_pairs = set(
        connect_duckdb(data_dir).sql(sql_for("similar_drivers")).fetchall()
    )
    approx_pairs = set(collect_rows(audits.approx_similar_drivers(spark, data_dir)))
    assert {pair for pair in exact_pairs if pair[2] == 1} <= approx_pairs <= exact_pairs
    assert len(approx_pairs) >= int(0.9 * len(exact_pairs))


def test_banding_meets_recall_target_and_bounds_false_candidates_at_scale():
    for num_names in (10**3, 10**6, 10**9):
        banding = Banding.suited_to(num_names, 0.7, 0.95)
        assert (
            banding.chance_to_meet(0.7) >= 0.95
            and num_names * banding.chance_to_meet(0.25) <= banding.bands
        )
