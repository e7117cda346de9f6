"""Locate and read the billing tables, always using their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.paths import SharedPath
from haulbook.sources.schemas import (
    BILLING_TABLES,
    EDIT_RECORD,
    LEDGER,
    LOADS,
    PRICE_TABLES,
    TableSpec,
)
from haulbook.sources.scratch import scratch_folder
from haulbook.sources.stored import StoredTable
from haulbook.sources.text_files import FORMATS, read_text


def scan_table(spark: SparkSession, spec: TableSpec, location: str) -> DataFrame:
    """Read a stored table, file or directory. CSV and JSON Lines are detected by extension; the default is Parquet."""
    if SharedPath(spark, f"{location}/_versions").exists():
        return StoredTable(spark, location, spec).read()
    suffix = location.rstrip("/").rpartition(".")[2]
    if suffix in FORMATS:
        return read_text(spark, spec.ddl, location, suffix)
    return spark.read.schema(spec.ddl).parquet(location)


@dataclass(frozen=True)
class Database:
    """A directory of tables. Each is a stored table `<name>/` or read-only Parquet `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def location(self, spec: TableSpec) -> str:
        table_path = f"{self.folder}/{spec.name}"
        return (
            table_path
            if SharedPath(self.spark, table_path).exists()
            else f"{table_path}.parquet"
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return scan_table(self.spark, spec, self.location(spec))

    def open(self, spec: TableSpec) -> StoredTable:
        """Open a table for writing, whether or not it has been created."""
        return StoredTable(
            self.spark, f"{self.folder}/{spec.name}", LEDGER if spec is LOADS else spec
        )

    def stored(self, spec: TableSpec) -> StoredTable:
        """Open an existing table for writing."""
        return self.open(spec).existing()

    def quarantine(self, feed: TableSpec) -> StoredTable:
        """Return the quarantine table for a feed's rejected rows."""
        return StoredTable(self.spark, f"{self.folder}/quarantine/{feed.name}")

    def merged_edits(self, spec: TableSpec) -> StoredTable:
        """Return the log of edits applied to a price table by batch merges."""
        return StoredTable(
            self.spark, f"{self.folder}/merged_edits/{spec.name}", EDIT_RECORD
        )

    def snapshot(self) -> "Snapshot":
        """Return a snapshot pinned to the current versions of the five billing tables."""
        versions = {
            spec.name: self.stored(spec).version.number for spec in BILLING_TABLES
        }
        return Snapshot(self.spark, self.folder, versions)

    def create(self, source: "Database | None" = None) -> "Database":
        """Create any of the five billing tables that are missing, either empty or as shallow clones of `source`.

        A clone references the source's files instead of rewriting them, and never modifies them.
        """
        for spec in BILLING_TABLES:
            paths, progress = (), None
            if (
                source
                and SharedPath(self.spark, location := source.location(spec)).exists()
            ):
                source_table = StoredTable(self.spark, location)
                source_paths = (
                    source_table.files()
                    if source_table.version.replaced
                    else source_table.version.paths
                )
                paths = source_paths if source_table.version.number else [location]
                progress = source_table.progress
            if spec is LOADS:
                # The ledger's progress markers refer to its own version numbers, which restart in the clone.
                progress = None
            if progress and spec in PRICE_TABLES:
                edit_log_version = source.merged_edits(spec).version
                self.merged_edits(spec).start_from(
                    edit_log_version.paths, edit_log_version.progress
                )
            self.open(spec).start_from(paths, progress)
        return self

    def sandbox(self) -> "Database":
        """Create a writable clone in scratch space, for running a job without modifying these tables."""
        return Database(self.spark, scratch_folder(self.spark)).create(source=self)


@dataclass(frozen=True)
class Snapshot(Database):
    """A database whose billing tables are read at pinned `versions`, isolated from later writes."""

    versions: Mapping[str, int]

    def version_of(self, spec: TableSpec) -> int:
        return self.versions[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        return StoredTable(self.spark, self.location(spec), spec).read(
            self.version_of(spec)
        )

    def is_readable(self, spec: TableSpec) -> bool:
        """Return False if a retention policy has deleted files of the table's pinned version."""
        version = self.open(spec).version_at(self.version_of(spec))
        return all(SharedPath(self.spark, path).exists() for path in version.paths)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the given tables from the database at `data_dir`."""
    return [Database(spark, data_dir).read(spec) for spec in specs]
