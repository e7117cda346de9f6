"""Cluster and compact tables fragmented by small writes. Rows are preserved, and streaming readers see no changes.

The ledger is clustered by accounting month and company, and a data-skipping index maps each pair to its files. Files
are immutable, so index entries stay valid. Files written after the index was built are not indexed and are always read.
"""

import logging
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, trunc

from haulbook.functions.aggregates import aggregate
from haulbook.operators.joins import lookup
from haulbook.plans.statements import DateBound
from haulbook.sources.paths import SharedPath
from haulbook.sources.scratch import materialize, scratch_scope
from haulbook.sources.stored import StoredTable

log = logging.getLogger(__name__)

ROWS_PER_FILE = 4_000_000
SMALL_BYTES = 32 * 1024 * 1024

_MONTH = "trunc(statement_date, 'month')"
_FILL_FACTOR = 0.8
"""Range boundaries are sampled, so partitions target this fraction of the row limit to rarely need a second file."""


class ReorganizationError(RuntimeError):
    """Raised when the rewritten files do not match the original rows. Nothing is committed."""


@dataclass(frozen=True)
class LayoutStats:
    """A ledger's file count and the mean fraction of its rows scanned to read one company-month."""

    files: int
    share_read: float


@scratch_scope()
def cluster_ledger(
    ledger: StoredTable, rows_per_file: int = ROWS_PER_FILE
) -> tuple[LayoutStats, LayoutStats]:
    """Rewrite the ledger into files of at most `rows_per_file` loads, and return layout statistics before and after.

    Each file holds a contiguous range sorted by statement month, company, delivery date and id, nulls first. A large
    company-month therefore spans multiple files and tasks, while small ones share a file.
    """
    loads = ledger.existing().read()
    before = _compute_layout_stats(materialize(_build_file_index(loads)))
    sort_keys = expr(_MONTH), "company_name", "delivery_date", "load_id"
    num_partitions = max(ceil(loads.count() / (_FILL_FACTOR * rows_per_file)), 1)
    clustered = loads.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    ledger.reorganize(
        ledger.version.paths,
        clustered,
        partial(_verify_same_rows, loads),
        maxRecordsPerFile=rows_per_file,
    )

    index = _index_table(ledger)
    index.replace(
        materialize(_build_file_index(ledger.read())).orderBy(
            "whole_file", "statement_month", "company_name"
        )
    )
    after = _compute_layout_stats(index.read())
    log.info("The ledger at %s went from %s to %s.", ledger.location, before, after)
    return before, after


def read_company_month(
    ledger: StoredTable, company: str | None, day: DateBound
) -> DataFrame:
    """Read one company's loads for the statement month containing `day`. `None` matches a null company or date."""

    def matches_company_month(month: Column) -> Column:
        return month.eqNullSafe(trunc(lit(day).cast("date"), "month")) & col(
            "company_name"
        ).eqNullSafe(company)

    index, skipped_files = _index_table(ledger), set()
    if index.version.number:
        entries = index.read().where(
            col("whole_file") | matches_company_month(col("statement_month"))
        )
        # Safe to collect: at most one row per ledger file.
        skippable_df = aggregate(
            entries, ["file"], "bool_and(whole_file) AS useless"
        ).where("useless")
        skipped_files = {row.file for row in skippable_df.collect()}
    files = [
        path
        for path in ledger.files()
        if "/".join(path.split("/")[-2:]) not in skipped_files
    ]
    return ledger.scan(files).where(matches_company_month(expr(_MONTH)))


def compact_small_files(table: StoredTable, small_bytes: int = SMALL_BYTES) -> None:
    """Compact data directories smaller than `small_bytes`, such as streaming appends. Others are left unchanged."""
    small_dirs = [
        path
        for path in table.version.paths
        if SharedPath(table.spark, path).size() < small_bytes
    ]
    if len(small_dirs) > 1:
        df = table.scan(table.files(small_dirs))
        table.reorganize(
            small_dirs, df.hint("rebalance"), partial(_verify_same_rows, df)
        )


def _index_table(ledger: StoredTable) -> StoredTable:
    return StoredTable(ledger.spark, f"{ledger.location}/file_index")


def _build_file_index(loads: DataFrame) -> DataFrame:
    """Count `loads` per `file` (parent directory and name), both by month and company and in total (`whole_file`)."""
    file_expr = "substring_index(_metadata.file_path, '/', -2) AS file"
    index_keys = loads.selectExpr(
        file_expr, f"{_MONTH} AS statement_month", "company_name"
    )
    grouped = index_keys.groupingSets(
        [index_keys.columns, ["file"]], *index_keys.columns
    )
    return grouped.agg(
        expr("grouping_id() > 0 AS whole_file"), expr("count(*) AS loads")
    )


def _compute_layout_stats(index: DataFrame) -> LayoutStats:
    file_row_counts = index.where("whole_file").selectExpr(
        "file", "loads AS file_loads"
    )
    num_files, num_loads = file_row_counts.selectExpr(
        "count(*)", "sum(file_loads)"
    ).first()
    entries = lookup(
        index.where("NOT whole_file"),
        file_row_counts,
        ["file"],
        "inner",
        spread_by="company_name",
    )
    rows_scanned = aggregate(
        entries, ["statement_month", "company_name"], "sum(file_loads) AS touched"
    )
    return LayoutStats(
        num_files,
        (
            rows_scanned.selectExpr("avg(touched)").first()[0] / num_loads
            if num_files
            else 0.0
        ),
    )


def _verify_same_rows(before: DataFrame, after: DataFrame) -> None:
    """Compare row counts and checksums (sums of row hashes), which avoids shuffling the rows."""
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in before.columns)
    expected, actual = (
        df.selectExpr(
            "count(*) AS rows", f"sum(CAST(xxhash64({hash_args}) AS decimal(28,0)))"
        ).first()
        for df in (before, after)
    )
    if expected != actual:
        raise ReorganizationError(
            f"{expected.rows} rows were read, but the {actual.rows} written differ from them."
        )
