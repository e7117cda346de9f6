"""Write one statement document per recipient, so each can be retrieved and delivered independently.

A document is a directory of CSV files. Read in filename order, they contain one `header` record, the ordered `line`
records, and one `totals` record. Most have a single file; a long statement is written by many tasks, one file each.
Directories are named with a short slug of the recipient and a hash of the exact name, so any name is path-safe.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    nullif,
    sha2,
    substring,
)

from haulbook.functions.aggregates import aggregate
from haulbook.functions.text import words
from haulbook.jobs.statement_files import STATEMENT_PARTS
from haulbook.operators.numbering import sort_and_number
from haulbook.plans.pricing import PriceBook, statements
from haulbook.plans.statements import (
    LINE_ORDER,
    TRUCK_PREFIX,
    DateBound,
    format_lines,
    statement_totals,
    filter_by_date_range,
)
from haulbook.sources.editions import CURRENT_DIR, get_current_edition_path, new_edition
from haulbook.sources.scratch import materialize, scratch_scope
from haulbook.sources.text_files import read_text, write_csv_folders

RECORD_TYPES = {"header": "header", "lines": "line", "totals": "totals"}
"""Maps each statement part, in document order, to the record type written in its first column."""

DOCUMENT_COLUMNS = reduce(
    or_, map(STATEMENT_PARTS.get, RECORD_TYPES), {"record": "string"}
)

_DOCUMENT_DDL = ", ".join(map(" ".join, DOCUMENT_COLUMNS.items()))
_PARTITION_COLUMNS = ["shelf", "document"]
_MAX_SLUG_LENGTH = 40
_HASH_DIGITS = 32


@scratch_scope()
def deliver_statements(
    loads: DataFrame,
    book: PriceBook,
    output: str,
    start: DateBound = None,
    end: DateBound = None,
    truck_prefix: str = TRUCK_PREFIX,
) -> DataFrame:
    """Replace the documents and the manifest in `<output>/current`, and return the manifest.

    The manifest contains each recipient's header and totals, and its document's `location` relative to `output`.
    """
    lines = materialize(printed_lines(loads, book, start, end, truck_prefix))
    with new_edition(loads.sparkSession, output) as edition_dir:
        write_documents(lines, edition_dir)
    return read_manifest(loads.sparkSession, output)


def printed_lines(
    loads: DataFrame,
    book: PriceBook,
    start: DateBound,
    end: DateBound,
    truck_prefix: str,
) -> DataFrame:
    """Return the formatted, unnumbered statement lines in the date range that have a recipient."""
    priced_lines = statements(filter_by_date_range(loads, start, end), book).where(
        "statement_recipient IS NOT NULL"
    )
    return format_lines(priced_lines, truck_prefix)


def write_documents(lines: DataFrame, edition_dir: str) -> DataFrame:
    """Write documents from materialized `printed_lines` output to a new directory, and return their manifest."""
    summaries = materialize(statement_totals(lines))
    records = sort_and_number(
        _build_records(lines, summaries),
        "statement_recipient",
        ["section", *LINE_ORDER],
        "place",
    )
    records_with_partitions = _with_partition_columns(records).withColumn(
        "line_no", expr("if(record = 'line', place - 1, NULL)")
    )

    manifest_columns = (
        "statement_recipient",
        _document_location(),
        "title",
        "period",
        *STATEMENT_PARTS["totals"],
    )
    sorted_records = records_with_partitions.sortWithinPartitions(
        *_PARTITION_COLUMNS, "place"
    ).select(*DOCUMENT_COLUMNS, *_PARTITION_COLUMNS)
    write_csv_folders(sorted_records, f"{edition_dir}/documents", _PARTITION_COLUMNS)
    manifest = _with_partition_columns(summaries).select(*manifest_columns)
    manifest.orderBy("statement_recipient").write.parquet(f"{edition_dir}/manifest")
    return lines.sparkSession.read.schema(manifest.schema).parquet(
        f"{edition_dir}/manifest"
    )


def read_manifest(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{get_current_edition_path(spark, output)}/manifest")


def fetch_statement(
    spark: SparkSession, output: str, recipient: str
) -> dict[str, DataFrame]:
    """Return the `header`, ordered `lines` and `totals` for an exact recipient name; all empty if it has no document.

    The manifest is sorted by name, so Parquet statistics prune the scan to one page. No other document is listed.
    """
    manifest_rows = (
        read_manifest(spark, output)
        .where(col("statement_recipient") == recipient)
        .select("location")
        .collect()
    )
    if manifest_rows:
        document_path = get_current_edition_path(spark, output) + manifest_rows[
            0
        ].location.removeprefix(CURRENT_DIR)
        records = read_text(spark, _DOCUMENT_DDL, document_path)
    else:
        records = spark.createDataFrame([], _DOCUMENT_DDL)

    def select_part(part_name: str) -> DataFrame:
        columns = [
            col(column).cast(data_type)
            for column, data_type in STATEMENT_PARTS[part_name].items()
        ]
        return records.where(col("record") == RECORD_TYPES[part_name]).select(columns)

    return {
        "header": select_part("header"),
        "lines": select_part("lines").orderBy("line_no"),
        "totals": select_part("totals"),
    }


def audit_documents(spark: SparkSession, output: str) -> DataFrame:
    """Read back each document in the manifest and return its header, line count, first and last load IDs and totals."""
    ddl = ", ".join([_DOCUMENT_DDL, *(f"{name} string" for name in _PARTITION_COLUMNS)])
    document_summaries = aggregate(
        read_text(spark, ddl, f"{get_current_edition_path(spark, output)}/documents"),
        [_document_location()],
        "max(title) AS title",
        "max(period) AS period",
        "count(line_no) AS line_count",
        "min_by(load_id, line_no) AS first_load_id",
        "max_by(load_id, line_no) AS last_load_id",
        *(
            f"max({name}) FILTER (WHERE record = 'totals') AS {name}"
            for name in ("subtotal", "fsc_amount")
        ),
    )
    manifest = read_manifest(spark, output).select("statement_recipient", "location")
    return manifest.join(document_summaries.hint("merge"), "location", "left").select(
        "statement_recipient", *document_summaries.columns
    )


def _build_records(lines: DataFrame, summaries: DataFrame) -> DataFrame:
    """Union the header, line and totals records of all documents, each with its `section` index."""

    def build_section(part_name: str, df: DataFrame) -> DataFrame:
        source_columns = {
            "statement_recipient",
            *STATEMENT_PARTS[part_name],
        }.intersection(df.columns)
        column_exprs = {name: name for name in source_columns} | {
            "record": repr(RECORD_TYPES[part_name])
        }
        columns = (
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in DOCUMENT_COLUMNS.items()
        )
        return df.selectExpr(
            *columns, f"{list(RECORD_TYPES).index(part_name)} AS section"
        )

    return (
        build_section("header", summaries)
        .union(build_section("lines", lines))
        .union(build_section("totals", summaries))
    )


def _with_partition_columns(df: DataFrame) -> DataFrame:
    """Add the recipient's `document` partition and its `shelf`, one of 256 hash buckets that keep listings small."""
    digest = sha2("statement_recipient", 256)
    slug = substring(array_join(words("statement_recipient"), "-"), 1, _MAX_SLUG_LENGTH)
    document_name = concat_ws(
        "-", nullif(slug, lit("")), substring(digest, 1, _HASH_DIGITS)
    )
    return df.withColumns({"shelf": substring(digest, 1, 2), "document": document_name})


def _document_location() -> Column:
    return format_string(
        f"{CURRENT_DIR}/documents/shelf=%s/document=%s", *_PARTITION_COLUMNS
    ).alias("location")
