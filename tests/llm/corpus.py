"""Synthetic test documents and the edge-case rows that every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

INTERNAL_COLUMN_NAMES = (
    *(
        "score",
        "language",
        "contamination",
        "secrets",
        "kept",
        "removed",
        "copy",
        "found",
        "key",
        "variant",
    ),
    *(
        "row_key",
        "row_hash",
        "last_pass",
        "size",
        "words",
        "spans",
        "leader",
        "digest",
        "rejected",
        "a.b",
    ),
)


def generate_prose(
    seed: object,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ten", "ur", "sé", "bra"),
) -> str:
    """Generate deterministic text from random pseudo-words, with a few sentences per line."""
    rng = random.Random(str(seed))
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    text = "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return text.rstrip(" ,.\n") + "."


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a `DOCUMENT_SCHEMA` DataFrame from null-padded rows, adding columns that collide with internal names."""
    df = make_df(spark, DOCUMENT_SCHEMA, [(*row, None, None)[:4] for row in rows])
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in INTERNAL_COLUMN_NAMES}
        | {"extras": expr("map('a', 1)")}
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank, wordless and very long texts, plus a duplicate row, a duplicate id and a null id."""
    texts = [
        None,
        "",
        " \t\n",
        "\x00",
        "?!",
        "😀\ufe0f 123",
        "x" * 300_000,
        generate_prose("long", 60_000),
        generate_prose("twice", 80),
    ]
    rows = [(first_id + i, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_prose("same id", 70)),
        (None, generate_prose("no id", 60)),
    ]


def read_sample_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def to_tuples(table: pa.Table | DataFrame, *columns: str) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = (table.selectExpr(*columns) if columns else table).toArrow()
    elif columns:
        table = table.select(columns)
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = Counter(map(repr, actual)), Counter(map(repr, expected))
    assert (
        [row[:300] for row in actual - expected][:3]
        == [row[:300] for row in expected - actual][:3]
        == []
    )
