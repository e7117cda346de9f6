"""Test helpers for building small tables, collecting results and injecting job failures."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.paths import SharedPath
from haulbook.sources.schemas import TableSpec
from haulbook.streaming.batches import read_inbox

Rows = Iterable[Sequence | Mapping]

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_TYPES = {
    "bigint": (pa.int64(), int),
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp": (
        pa.timestamp("us", "UTC"),
        lambda value: datetime.fromisoformat(str(value)).replace(tzinfo=UTC),
    ),
    "decimal(10,2)": (pa.decimal128(10, 2), lambda value: Decimal(str(value))),
    "decimal(5,2)": (pa.decimal128(5, 2), lambda value: Decimal(str(value))),
}


def make_arrow_table(columns: Mapping[str, str], rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys are null). Dates, timestamps and decimals may be strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    arrays = {}
    for name, sql_type in columns.items():
        arrow_type, convert = _TYPES[sql_type]
        arrays[name] = pa.array(
            [None if row.get(name) is None else convert(row[name]) for row in records],
            arrow_type,
        )
    return pa.table(arrays)


def make_df(spark: SparkSession, schema: TableSpec | str, rows: Rows) -> DataFrame:
    columns = (
        schema.columns
        if isinstance(schema, TableSpec)
        else dict(map(str.split, schema.split(", ")))
    )
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_table(
    folder: Path, spec: TableSpec, rows: Rows, name: str | None = None
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{name or spec.name}.parquet"
    pq.write_table(make_arrow_table(spec.columns, rows), path)
    return str(path)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls last), converting dates, UTC timestamps and decimals to strings."""

    def normalize_value(value: object) -> object:
        if isinstance(value, datetime):
            return str(value.astimezone(UTC).replace(tzinfo=None))
        return str(value) if isinstance(value, date | Decimal) else value

    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(
        *(map(normalize_value, column.to_pylist()) for column in table.columns),
        strict=True,
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared to 12 significant digits."""

    def normalize_table(table: pa.Table) -> tuple[list, Counter]:
        types = [
            (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
            for f in table.schema
        ]
        rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
        return types, Counter(
            tuple(f"{v + 0.0:.12g}" if isinstance(v, float) else v for v in row)
            for row in rows
        )

    (actual_types, actual_rows), (expected_types, expected_rows) = normalize_table(
        actual
    ), normalize_table(expected)
    assert actual_types == expected_types
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def rows_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    counts = []
    tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        yield counts
    finally:
        spark.sparkContext.removeJobTag(tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    for job_id in jvm_context.statusTracker().getJobIdsForTag(tag):
        # In a long session, Spark quickly evicts skipped stages from the status store. They wrote nothing, so ignore them.
        stage_ids = filter(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        counts.extend(
            jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )


@contextmanager
def in_background(
    compute: Callable[[str], object], names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Run `compute` for each name in a thread pool, since a single small Spark query leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(compute, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopped_before_commit(table: str) -> Iterator[None]:
    """Inject a failure between the data write and the commit for `table`, and expect the block to raise."""
    create_text = SharedPath.create_text

    def fail_on_commit(path: SharedPath, text: str) -> None:
        if f"/{table}/_versions/" in path.uri:
            raise OSError("power cut")
        create_text(path, text)

    with patch.object(SharedPath, "create_text", fail_on_commit), pytest.raises(
        Exception, match="power cut"
    ):
        yield


class Inbox:
    """Writes input files for a streaming job and restarts the job after each one."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        spec: TableSpec,
        job: Callable,
        **job_kwargs: object,
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self.job = job
        self.arguments = job_kwargs

    def deliver(self, *rows: Sequence | Mapping) -> None:
        write_table(self.folder / "inbox", self.spec, rows, name=uuid.uuid4().hex)
        self.restart()

    def restart(self) -> None:
        stream_df = read_inbox(self.spark, self.spec, str(self.folder / "inbox"))
        self.job(
            stream_df, str(self.folder / "progress"), **self.arguments
        ).awaitTermination()

    def replay_last_batch(self) -> None:
        """Restart as if the job crashed after writing its output but before Spark committed the batch to the checkpoint."""
        last_commit = max(
            (self.folder / "progress" / "commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        self.restart()
