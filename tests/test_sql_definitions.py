"""Check queries against their SQL definitions, using the sample tables plus edge-case rows."""

import re
from collections.abc import Iterator
from concurrent.futures import Future
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from haulbook.queries.catalog import QUERIES
from haulbook.queries.sql_definitions import has_sql, sql_for
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    make_arrow_table,
    assert_same_table,
    connect_duckdb,
    in_background,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


@pytest.fixture(scope="module")
def tables(data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    for spec, rows in EDGE_CASE_ROWS.items():
        edge_cases = make_arrow_table(spec.columns, rows)
        sample = pq.read_table(f"{data_dir}/{spec.name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), folder / f"{spec.name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tables) -> Iterator[dict[str, Future]]:
    """Yield a result future per query, validating the physical plans of the query and its intermediate writes."""
    write_parquet = DataFrameWriter.parquet

    def validate_plan(df: DataFrame) -> DataFrame:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        return df

    def validate_and_write(writer: DataFrameWriter, path: str) -> None:
        validate_plan(writer._df)
        write_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", validate_and_write):
        with in_background(
            lambda name: validate_plan(QUERIES[name](spark, tables)).toArrow(),
            QUERIES_WITH_SQL,
        ) as futures:
            yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(tables, results, name):
    expected = connect_duckdb(tables).sql(sql_for(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
