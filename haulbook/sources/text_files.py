"""Lossless CSV and JSON Lines I/O that preserves line breaks, surrounding whitespace, and null versus empty strings."""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit, struct, to_csv

from haulbook.sources.paths import SharedPath
from haulbook.sources.task_files import new_file

FORMATS = ("csv", "json")
CORRUPT_RECORD_COLUMN = "misfit_text"
ROWS_PER_FILE = 1_000_000
"""Limits file size, because gzip and multiline CSV files are not splittable on read."""

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXXXX"
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": _TIMESTAMP_FORMAT,
    },
    "json": {"timestampFormat": _TIMESTAMP_FORMAT},
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_text(
    df: DataFrame,
    location: str,
    file_format: str = "csv",
    partition_by: list[str] | None = None,
    gzip: bool = False,
) -> None:
    """Write `df` to a new directory. In CSV, null is written as an empty field and an empty string as `""`."""
    options = _FORMAT_OPTIONS[file_format] | (_GZIP_OPTIONS if gzip else {})
    df.write.save(
        location,
        file_format,
        None,
        partition_by,
        maxRecordsPerFile=ROWS_PER_FILE,
        **options,
    )


def write_csv_folders(
    df: DataFrame, location: str, partition_columns: list[str]
) -> None:
    """Write partitioned CSV like `write_text`, optimized for a very large number of small partitions.

    Values of `partition_columns` must be safe to use in directory names and sorted within each task.

    On a mounted file system, Hadoop sets permissions on every file, checksum and directory, often by spawning a
    process, and then renames them one at a time. To avoid this, tasks write directly to the final paths there.
    A failed job can therefore leave partial output, so publish `location` only after the write succeeds.
    """
    target = SharedPath(df.sparkSession, location)
    if not target.uri.startswith("file:"):
        write_text(df, location, partition_by=partition_columns)
        return
    # Create the output directory even for empty input, and fail if it already exists.
    write_text(df.limit(0), location, partition_by=partition_columns)
    data_columns = [name for name in df.columns if name not in partition_columns]
    partition_dir = concat_ws(
        "/", *(concat(lit(f"{name}="), name) for name in partition_columns)
    )
    options = {name: str(value) for name, value in _FORMAT_OPTIONS["csv"].items()}
    csv_line = concat(to_csv(struct(*data_columns), options), lit("\n")).cast("binary")
    write_batches = partial(
        _write_folders, target.uri, f"{','.join(data_columns)}\n".encode()
    )
    write_df = df.select(
        partition_dir.alias("folder"), csv_line.alias("line")
    ).mapInArrow(write_batches, "folder string")
    write_df.write.format("noop").mode("append").save()


def _write_folders(
    location: str, header: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    partition_id = TaskContext.get().partitionId()
    for partition_dir, partition_rows in groupby(rows, itemgetter(0)):
        lines = map(itemgetter(1), partition_rows)
        for file_index, first_line in enumerate(lines):
            with new_file(
                f"{location}/{partition_dir}/part-{partition_id:05}-c{file_index:03}.csv"
            ) as file:
                file.write(header + first_line)
                file.writelines(islice(lines, ROWS_PER_FILE - 1))
    yield from ()


def read_csv_header(spark: SparkSession, location: str) -> list[str]:
    """Return the column names from the header of the CSV files at `location`."""
    return spark.read.csv(location, header=True).columns


def read_text(
    spark: SparkSession,
    ddl: str,
    location: str,
    file_format: str = "csv",
    keep_misfits: bool = False,
) -> DataFrame:
    """Read CSV or JSON files with the schema `ddl`.

    A malformed record fails the read unless `keep_misfits` is set, in which case its raw text is kept in the
    corrupt record column, `misfit_text`.
    """
    options = {**_FORMAT_OPTIONS[file_format], "mode": "FAILFAST"}
    if file_format == "csv":
        # Spark reads `""` as null by default, so set the null marker to a sentinel that no file contains.
        options |= {"nullValue": uuid.uuid4().hex, "enforceSchema": False}
    if keep_misfits:
        ddl = f"{ddl}, {CORRUPT_RECORD_COLUMN} string"
        options |= {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        }
    return spark.read.load(location, file_format, ddl, **options)
