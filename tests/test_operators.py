"""Test the generic operators against brute-force results on random, skewed data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby, product
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr

from haulbook.operators import intervals, numbering
from haulbook.operators.components import connected_components
from haulbook.operators.containment import containment_join
from haulbook.operators.edit_distance import candidate_pairs, edit_distance_join
from haulbook.operators.joins import lookup
from haulbook.operators.numbering import (
    assign_ids,
    number_rows,
    rank_rows,
    running_totals,
    sort_and_number,
)
from haulbook.operators.similarity import similar_names
from haulbook.operators.sizing import fits_broadcast
from haulbook.sources.scratch import materialize
from tests.support import make_df, collect_rows, settings, collect_values


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


def skewed_key(rng: random.Random) -> str | None:
    return "hot" if rng.random() < 0.5 else rng.choice([None, "", *"abcdefghijklmnop"])


def random_text(rng: random.Random, max_length: int, alphabet: str = "abc") -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


def mistype(rng: random.Random, text: str) -> str:
    pos = rng.randint(0, len(text))
    return text[:pos] + rng.choice(["", "a", "z"]) + text[pos + rng.randint(0, 1) :]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, draw, how):
    df = make_df(
        spark, "id bigint, key string", [(n, skewed_key(draw)) for n in range(500)]
    )
    lookup_df = make_df(
        spark,
        "key string, low bigint",
        [("hot", 100), ("hot", 300), (None, 0), ("a", 0), ("unused", 0)],
    )
    actual = lookup(
        df, lookup_df, ["key"], how, spread_by="id", where="id >= low", null_safe=True
    )
    expected = df.join(
        lookup_df.toDF("other", "low"), expr("key <=> other AND id >= low"), how
    ).drop("other")
    assert collect_rows(actual) == collect_rows(expected)


def test_salted_lookup_spreads_hot_key_across_partitions(spark, at_scale):
    df = spark.range(30_000).selectExpr("id", "if(id < 15000, 0, id) AS key")
    joined_df = lookup(
        df, spark.range(30_000).toDF("key"), ["key"], "inner", spread_by="id"
    )
    partition_sizes = Counter(collect_values(joined_df, "spark_partition_id()"))
    assert partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 30_000 / 4


def test_lookup_with_small_input_prunes_large_table_for_broadcast(spark, capsys):
    df = make_df(spark, "id bigint, key bigint", [(1, 7), (2, 7), (3, None), (4, -1)])
    lookup_df = spark.range(50_000).selectExpr(
        "id AS key", "md5(string(id)) AS filler", "2 * id AS value"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        joined_df = lookup(df, lookup_df, ["key"], spread_by="id")
        joined_df.explain()
        assert collect_rows(joined_df, "id", "value") == [
            (1, 14),
            (2, 14),
            (3, None),
            (4, None),
        ]
    assert "hashpartitioning" not in capsys.readouterr().out


def test_broadcast_requires_known_size_within_threshold(spark):
    df = spark.range(1000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert fits_broadcast(df)
        assert not fits_broadcast(df, growth=2)
        assert not fits_broadcast(df.union(df))
    assert not fits_broadcast(spark.createDataFrame([(1,)], "id bigint"))


def test_row_numbers_ranks_and_running_totals_span_partitions(spark, at_scale, draw):
    rows = [
        (n, skewed_key(draw), draw.choice([None, 1, 1, 1, 2, 30])) for n in range(400)
    ]
    df = make_df(
        spark, "id bigint, key string, value bigint", draw.sample(rows, len(rows))
    )
    row_numbers, ranks, totals = {}, {}, {}
    for key in {row[1] for row in rows}:
        ids, values = zip(
            *((n, value) for n, row_key, value in rows if row_key == key), strict=True
        )
        row_numbers |= {n: row_number for row_number, n in enumerate(ids, 1)}
        ranks |= {
            n: 1 + sum((v or 0) > (value or 0) for v in values)
            for n, value in zip(ids, values, strict=True)
        }
        totals |= {
            n: total or None
            for n, total in zip(ids, accumulate(v or 0 for v in values), strict=True)
        }

    assert (
        dict(collect_rows(number_rows(df, ["key"], ["id"], "n"), "id", "n"))
        == row_numbers
    )
    assert (
        dict(collect_rows(rank_rows(df, ["key"], "value", "id", "n"), "id", "n"))
        == ranks
    )
    assert (
        dict(
            collect_rows(running_totals(df, ["key"], ["id"], {"n": "value"}), "id", "n")
        )
        == totals
    )
    assert collect_rows(assign_ids(df, "n", ["id"], after=-5), "id", "n") == [
        (n, n - 4) for n in range(400)
    ]


@pytest.mark.parametrize("count", [0, 3, 2000])
def test_sort_and_number_uses_one_shuffle_and_one_sort(spark, draw, count):
    rows = [
        (skewed_key(draw), draw.choice([None, 5, draw.randrange(-(10**7), 10**7)]))
        for _ in range(count)
    ]
    df = make_df(spark, "key string, days bigint", rows).selectExpr(
        "key", "date_from_unix_date(int(days)) AS day"
    )
    with patch.object(numbering, "BYTES_WORTH_A_TASK", 1):
        numbered_df = sort_and_number(materialize(df), "key", ["day"], "n")
    plan = numbered_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)

    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    expected = [
        (*row, n)
        for _, group in groupby(rows, lambda row: row[0])
        for n, row in enumerate(group, 1)
    ]
    actual = numbered_df.selectExpr(
        "key", "unix_date(day)", "n", "spark_partition_id() AS task"
    ).collect()
    assert [row[:3] for row in actual] == expected
    assert count < 100 or len({row.task for row in actual if row.key == "hot"}) >= 3


def test_interval_operators_match_brute_force(spark, draw):
    def to_iso_date(offset: int) -> str:
        return str(date(1969, 12, 1) + timedelta(offset))

    rows = [
        (
            n,
            skewed_key(draw),
            start := draw.randrange(300),
            start + draw.randint(-2, 12),
        )
        for n in range(150)
    ]
    rows += [(150, "hot", 20, 120), (151, "hot", 20, 120)]
    dated_rows = [
        (n, key, to_iso_date(start), to_iso_date(end)) for n, key, start, end in rows
    ]
    df = make_df(
        spark, "id bigint, key string, start_date date, end_date date", dated_rows
    )

    effective_ids = defaultdict(dict)
    for n, key, start, end in sorted(rows, key=lambda row: (row[2], row[0])):
        effective_ids[key] |= dict.fromkeys(range(start, end + 1), n)
    flattened_df = intervals.flatten_intervals(
        df.selectExpr("*", "struct(start_date, id) AS claim"), ["key"], "claim"
    )
    daily_rows = collect_rows(
        flattened_df, "key", "explode(sequence(start_date, end_date))", "claim.id"
    )
    assert Counter(daily_rows) == Counter(
        (key, to_iso_date(d), n)
        for key, days in effective_ids.items()
        for d, n in days.items()
    )

    runs = {True: set(), False: set()}
    for key, days in effective_ids.items():
        for is_covered, run in groupby(
            range(min(days, default=0), max(days, default=-1) + 1), days.__contains__
        ):
            offsets = list(run)
            runs[is_covered].add(
                (key, to_iso_date(offsets[0]), to_iso_date(offsets[-1]))
            )
    assert set(collect_rows(intervals.merge_intervals(df, ["key"]))) == runs[True]
    assert (
        set(collect_rows(intervals.find_gaps(df, ["key"]).drop("gap_days")))
        == runs[False]
    )

    assert collect_rows(intervals.find_overlaps(df, ["key"], "id").drop("key")) == [
        (a[0], b[0], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(dated_rows, 2)
        if a[1] == b[1] and max(a[2], b[2]) <= min(a[3], b[3])
    ]


def test_containment_join_matches_brute_force(spark, either_scale, draw):
    texts = [
        (n, random_text(draw, 40), "hot" if n % 2 else random_text(draw, 8))
        for n in range(80)
    ]
    substrings = {
        (random_text(draw, 6), draw.choice(["", "o", "hot", "ab", None]))
        for _ in range(150)
    }
    substrings |= {(text[3:], "") for _, text, _ in texts} | {
        (text + "a", "") for _, text, _ in texts
    }
    actual = containment_join(
        make_df(spark, "x string, y string", substrings),
        make_df(spark, "id bigint, a string, b string", texts),
        {"x": "a", "y": "b"},
        text_id="id",
    )
    expected = [
        (x, y, n)
        for (x, y), (n, a, b) in product(substrings, texts)
        if y is not None and x in a and y in b
    ]
    assert collect_rows(actual, "x", "y", "id") == sorted(expected)


@pytest.mark.parametrize(
    ("threshold", "crowd"), [(0.2, 256), (0.5, 256), (0.7, 256), (0.2, 1), (0.5, 0)]
)
def test_similar_names_matches_brute_force(spark, draw, monkeypatch, threshold, crowd):
    monkeypatch.setattr("haulbook.operators.similarity.CROWD", crowd)

    def random_name(word_count: int) -> str:
        return " ".join(random_text(draw, 6, "abcdefg") for _ in range(word_count))

    def normalize(text: str) -> str:
        return " ".join(sorted(set(text.split())))

    def extract_trigrams(text: str) -> set[str]:
        return {
            f"  {word} "[pos : pos + 3]
            for word in text.split()
            for pos in range(len(word) + 1)
        }

    references = {
        normalize(random_name(draw.choice([1, 1, 2, 3, 14, 30]))) for _ in range(120)
    }
    queries = {
        normalize(variant)
        for text in sorted(references)
        for variant in (mistype(draw, text), text[len(text) // 3 :])
    }
    left, right = (
        make_df(spark, "words string", [(text,) for text in texts])
        for texts in (queries, references)
    )
    trigrams = {text: extract_trigrams(text) for text in queries | references}
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in product(queries, references)
        if a and b
    ]
    assert collect_rows(similar_names(left, right, threshold)) == sorted(
        row for row in scored_pairs if row[2] >= threshold
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, draw, max_distance):
    def levenshtein(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, char_a in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, char_b in enumerate(b, 1):
                row.append(
                    min(
                        prev_row[j] + 1,
                        row[-1] + 1,
                        prev_row[j - 1] + (char_a != char_b),
                    )
                )
        return row[-1]

    references = {
        random_text(draw, draw.choice([3, 10, 40]), "abé🚚") for _ in range(60)
    }
    queries = {
        mistype(draw, mistype(draw, text))
        for text in sorted(references)
        for _ in range(6)
    }
    left, right = (
        make_df(spark, "text string", [(text,) for text in texts])
        for texts in (queries, references)
    )
    candidates = [
        (a, b)
        for a, b in product(queries, references)
        if abs(len(a) - len(b)) <= max_distance
    ]
    expected = [
        (a, b, d) for a, b in candidates if (d := levenshtein(a, b)) <= max_distance
    ]
    assert collect_rows(edit_distance_join(left, right, max_distance)) == sorted(
        expected
    )


def test_connected_components_of_chain_star_and_pair_graphs(spark, draw):
    chain = draw.sample(range(200), 200)
    star = range(1000, 1300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in star),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(star),
        {2000, 2001},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_highly_compressed_large_table_is_not_broadcast(spark, capsys):
    df = materialize(
        spark.range(5_000_000).selectExpr(
            "id DIV 1000 AS key", "repeat('x', 55) AS text"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert not fits_broadcast(df)
        lookup(df.select("key"), df, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("edits", [1, 2])
def test_splitting_hot_keys_preserves_edit_distance_matches(spark, edits):
    rng = random.Random(edits)
    texts = make_df(
        spark,
        "text string",
        {("pit no. " + "".join(rng.choices("abc", k=n % 5)),) for n in range(150)},
    )
    all_pairs = (
        texts.toDF("a")
        .crossJoin(texts.toDF("b"))
        .selectExpr("*", "levenshtein(a, b) AS distance")
    )
    with patch("haulbook.operators.edit_distance.CROWD", 2):
        assert collect_rows(edit_distance_join(texts, texts, edits)) == collect_rows(
            all_pairs.where(f"distance <= {edits}")
        )


def test_long_common_prefix_keeps_candidate_pairs_bounded(spark):
    count, prefix = 500, "North County Quarry " * 3
    left, right = (
        spark.range(count).selectExpr(
            f"'{prefix}' || left(md5(id || '{side}'), 8) AS text"
        )
        for side in "ab"
    )
    assert candidate_pairs(left, right, 2).count() < 10 * count
