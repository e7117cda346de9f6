"""Write statements to files.

Each run replaces `<output>/current` as a whole, so readers never see a partial export or stale lines
from an earlier run.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.aggregates import AMOUNT_COLUMNS, aggregate
from haulbook.operators.numbering import sort_and_number
from haulbook.plans.pricing import PriceBook, statements
from haulbook.plans.requests import RequestResults, process_requests
from haulbook.plans.statements import (
    LINE_COLUMNS,
    LINE_ORDER,
    TRUCK_PREFIX,
    DateBound,
    filter_statement,
    format_lines,
    statement_totals,
    filter_by_date_range,
)
from haulbook.session import run_concurrently
from haulbook.sources.editions import get_current_edition_path, new_edition
from haulbook.sources.scratch import materialize, scratch_scope
from haulbook.sources.text_files import read_text, write_text

_HEADER = {"statement_recipient": "string", "title": "string", "period": "string"}
_TOTALS = {"line_count": "bigint", **dict.fromkeys(AMOUNT_COLUMNS, "decimal(28,2)")}

STATEMENT_PARTS = {"header": _HEADER, "lines": LINE_COLUMNS, "totals": _TOTALS}
EXPORT_PARTS = {
    "lines": {"statement_recipient": "string", **LINE_COLUMNS},
    "manifest": {**_HEADER, **_TOTALS, "files": "string"},
}

Layout = Mapping[str, Mapping[str, str]]


@scratch_scope()
def generate_statement(
    loads: DataFrame,
    book: PriceBook,
    output: str,
    recipient: str | None,
    start: DateBound = None,
    end: DateBound = None,
    truck_prefix: str = TRUCK_PREFIX,
) -> dict[str, DataFrame]:
    """Write one recipient's `header`, `lines` and `totals` as CSV, then read them back and return them.

    All three parts are empty if the recipient has no lines.
    """
    lines = materialize(
        format_lines(filter_statement(loads, book, recipient, start, end), truck_prefix)
    )
    summary = statement_totals(lines)
    spark = loads.sparkSession
    parts = {
        "header": summary,
        "lines": _sort_and_number_lines(lines),
        "totals": summary,
    }
    with new_edition(spark, output) as edition_dir:
        run_concurrently(
            spark,
            lambda part_name: _write_part(
                parts[part_name], STATEMENT_PARTS, part_name, edition_dir
            ),
            parts,
        )
    return read_parts(spark, STATEMENT_PARTS, output)


@scratch_scope()
def export_statements(
    loads: DataFrame,
    book: PriceBook,
    output: str,
    start: DateBound = None,
    end: DateBound = None,
    truck_prefix: str = TRUCK_PREFIX,
) -> dict[str, DataFrame]:
    """Write all recipients' `lines` and a `manifest` of their headers and totals, then read them back and return them.

    Read in filename order, each recipient's lines are contiguous and sorted; a long statement continues
    in the next file. Recipient names are stored only in the data, since not all are path-safe.
    The manifest's `files` column is a sorted, space-separated list of the files containing a recipient's lines.
    """
    priced_lines = statements(filter_by_date_range(loads, start, end), book)
    lines = materialize(
        format_lines(
            priced_lines.where("statement_recipient IS NOT NULL"), truck_prefix
        )
    )
    spark = loads.sparkSession
    with new_edition(spark, output) as edition_dir:
        _write_part(_sort_and_number_lines(lines), EXPORT_PARTS, "lines", edition_dir)
        recipient_files = aggregate(
            _read_part(spark, EXPORT_PARTS, "lines", edition_dir).select(
                "statement_recipient", "_metadata.file_name"
            ),
            ["statement_recipient"],
            "array_join(sort_array(collect_set(file_name)), ' ') AS files",
        )
        manifest = statement_totals(lines).join(
            recipient_files.hint("merge"), "statement_recipient"
        )
        _write_part(manifest, EXPORT_PARTS, "manifest", edition_dir)
    return read_parts(spark, EXPORT_PARTS, output)


@scratch_scope()
def answer_statement_requests(
    requests: DataFrame, lines: DataFrame, output: str, truck_prefix: str = TRUCK_PREFIX
) -> RequestResults:
    """Write the status of every request and the lines of every requested statement as Parquet."""
    spark = requests.sparkSession
    parts = vars(process_requests(requests, lines, truck_prefix))
    with new_edition(spark, output) as edition_dir:
        run_concurrently(
            spark,
            lambda part_name: parts[part_name].write.parquet(
                f"{edition_dir}/{part_name}"
            ),
            parts,
        )
    return read_answers(spark, output)


def read_answers(spark: SparkSession, output: str) -> RequestResults:
    """Read the current output of `answer_statement_requests`."""
    edition_dir = get_current_edition_path(spark, output)
    return RequestResults(
        spark.read.parquet(f"{edition_dir}/statuses"),
        spark.read.parquet(f"{edition_dir}/lines"),
    )


def read_parts(
    spark: SparkSession, schemas: Layout, output: str
) -> dict[str, DataFrame]:
    """Read the current edition of a statement or export, applying each part's schema."""
    return {
        part_name: _read_part(
            spark, schemas, part_name, get_current_edition_path(spark, output)
        )
        for part_name in schemas
    }


def _sort_and_number_lines(lines: DataFrame) -> DataFrame:
    return sort_and_number(lines, "statement_recipient", LINE_ORDER, "line_no")


def _read_part(
    spark: SparkSession, schemas: Layout, part_name: str, edition_dir: str
) -> DataFrame:
    return read_text(
        spark,
        ", ".join(map(" ".join, schemas[part_name].items())),
        f"{edition_dir}/{part_name}",
    )


def _write_part(
    df: DataFrame, schemas: Layout, part_name: str, edition_dir: str
) -> None:
    write_text(df.selectExpr(*schemas[part_name]), f"{edition_dir}/{part_name}")
