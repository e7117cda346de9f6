"""Export the billing tables to CSV or JSON Lines, and load them back with validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs.upkeep import LAST_NAMED_ID, MERGE_LOG
from haulbook.operators.sizing import repartition_if_needed
from haulbook.plans.checks import apply_defaults, check_table
from haulbook.session import run_concurrently
from haulbook.sources.database import Database
from haulbook.sources.editions import get_current_edition_path, new_edition
from haulbook.sources.schemas import STORED_SPECS, BILLING_TABLES, TableSpec
from haulbook.sources.scratch import materialize, scratch_scope
from haulbook.sources.stored import StoredTable
from haulbook.sources.text_files import (
    FORMATS,
    CORRUPT_RECORD_COLUMN,
    read_csv_header,
    read_text,
    write_text,
)


@dataclass(frozen=True)
class LoadedTables:
    """The rows that match their table's schema, and the `problems` found, in the `haulbook.plans.checks` format."""

    as_stored: Mapping[TableSpec, DataFrame]
    problems: DataFrame

    @property
    def tables(self) -> Mapping[TableSpec, DataFrame]:
        """The tables without the columns added by jobs."""
        return {spec: df.select(*spec.columns) for spec, df in self.as_stored.items()}


def dump_tables(
    database: Database, output: str, formats: Sequence[str] = FORMATS, gzip: bool = True
) -> str:
    """Export the five tables to `<format>/<table>` folders, and return their root folder.

    The ledger is many times larger as plain text, so the files are compressed unless `gzip` is false.
    """
    with new_edition(database.spark, output) as folder:

        def dump_table(target: tuple[str, TableSpec]) -> None:
            file_format, spec = target
            has_added_columns = (
                database.open(spec).version.schema == STORED_SPECS[spec].ddl
            )
            df = repartition_if_needed(
                database.read(STORED_SPECS[spec] if has_added_columns else spec),
                spec.id_column,
            )
            write_text(
                df, f"{folder}/{file_format}/{spec.name}", file_format, gzip=gzip
            )

        run_concurrently(database.spark, dump_table, product(formats, BILLING_TABLES))
    return get_current_edition_path(database.spark, output)


def load_tables(
    spark: SparkSession, folder: str, file_format: str, report: str
) -> LoadedTables:
    """Read the five tables from `<folder>/<table>`, and overwrite the validation report at `report`.

    Corrupt records, which do not match the schema, are reported with their raw text and dropped. Rows that
    violate a constraint are reported and kept. Columns added by jobs are optional.
    """

    def parse_table(spec: TableSpec) -> DataFrame:
        path = f"{folder}/{spec.name}"
        stored_spec = STORED_SPECS[spec]
        read_spec = (
            stored_spec
            if file_format != "csv"
            or read_csv_header(spark, path) == list(stored_spec.columns)
            else spec
        )
        # Materialize immediately, because Spark only validates the columns that a query selects.
        return materialize(
            read_text(spark, read_spec.ddl, path, file_format, keep_misfits=True)
        )

    tables, problem_dfs = {}, []
    for spec, parsed_df in zip(
        BILLING_TABLES,
        run_concurrently(spark, parse_table, BILLING_TABLES),
        strict=True,
    ):
        tables[spec] = parsed_df.where(f"{CORRUPT_RECORD_COLUMN} IS NULL").drop(
            CORRUPT_RECORD_COLUMN
        )
        corrupt_df = parsed_df.where(f"{CORRUPT_RECORD_COLUMN} IS NOT NULL")
        problem_dfs.append(check_table(tables[spec], spec))
        problem_dfs.append(
            corrupt_df.selectExpr(
                f"'{spec.name}'",
                spec.id_column,
                "string(NULL)",
                CORRUPT_RECORD_COLUMN,
                "'misfit'",
            )
        )

    report_table = StoredTable(spark, report)
    report_table.replace(reduce(DataFrame.union, problem_dfs))
    return LoadedTables(tables, report_table.read())


@scratch_scope()
def restore_tables(
    database: Database, folder: str, file_format: str, report: str
) -> None:
    """Overwrite the database's tables from a dump, unless validation finds any problem.

    The merge logs of the price tables are reset, so edits made since the dump can be merged again.
    To replay them through a stream, use a new checkpoint.
    """
    loaded = load_tables(database.spark, folder, file_format, report)
    if not loaded.problems.isEmpty():
        raise ValueError(
            f"The files at {folder} were not restored. Their problems are listed at {report}."
        )
    for spec, df in loaded.as_stored.items():
        stored_spec = STORED_SPECS[spec]
        database.open(stored_spec).replace(
            apply_defaults(df, stored_spec), {MERGE_LOG: 0, LAST_NAMED_ID: None}
        )
