"""Versioned Parquet tables that a failed or retried job cannot corrupt.

Every write goes to a new directory under `data/` and becomes visible only once a manifest under `_versions/`
references it, so commits are atomic. Files are never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Hashable, Iterable, Mapping, Sequence
from contextvars import Context
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.joins import lookup
from haulbook.operators.screen import semi_join
from haulbook.operators.sieve import KeyMatchSplitter
from haulbook.operators.sizing import fits_broadcast, repartition_if_needed
from haulbook.sources.paths import SharedPath, plain_uri, with_ancestors
from haulbook.sources.schemas import TableSpec

Progress = Mapping[str, int | None]
Change = Callable[[DataFrame], DataFrame]

_PARTS_PER_VALUE = 8
"""Number of salt buckets per `partition_by` value in a large write. The salt is a hash of the first column."""

_commit_listeners: dict[Hashable, tuple[Collection[str], Callable[[], None]]] = {}


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after this one read it. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: the files in `paths`, excluding `replaced`. `progress` tracks which input it includes.

    For an append-only commit, the new rows are in the last `appended` paths. For an update-only commit, `updates`
    may hold the rows' before and after images, and the columns listed in `intact` are unchanged.
    """

    number: int = 0
    paths: Sequence[str] = ()
    schema: str | None = None
    progress: Progress = field(default_factory=dict)
    replaced: Sequence[str] = ()
    appended: int | None = None
    updates: Sequence[str] = ()
    intact: Sequence[str] = ()

    @property
    def appended_paths(self) -> Sequence[str]:
        return self.paths[-self.appended :] if self.appended else ()

    def to_json(self, location: str) -> str:
        """Serialize to JSON, making paths under `location` relative so that the table can be moved or copied."""
        return json.dumps(asdict(self), indent=1).replace(
            json.dumps(f"{location}/")[:-1], '"./'
        )

    @classmethod
    def from_json(cls, text: str, location: str) -> "Version":
        return cls(**json.loads(text.replace('"./', json.dumps(f"{location}/")[:-1])))


class StoredTable:
    """A table at `location`, pinned to the version last loaded or committed through this instance.

    Without a `spec`, the schema comes from the DataFrame being written. `partition_by` is a column name
    and a SQL expression. Each of its values gets a separate directory, which allows partition pruning.
    """

    write_options: Mapping[str, object] = {}

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec | None = None,
        partition_by: tuple[str, str] | None = None,
    ):
        self.spark = spark
        self.location = SharedPath(spark, location).uri
        self.spec = spec
        self.partition_by = partition_by
        self.version = Version()
        self.refresh()

    @property
    def progress(self) -> Progress:
        return self.version.progress

    def existing(self) -> "StoredTable":
        """Return this table, or raise if it does not exist, so a mistyped location is not read as an empty ledger."""
        if not self.version.number:
            raise FileNotFoundError(f"There is no stored table at {self.location}.")
        return self

    def refresh(self) -> bool:
        """Load the latest version and return whether the version changed."""
        version_number, step = self.version.number, 1
        while step:
            if self._version_file(version_number + step).exists():
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number == self.version.number:
            return False
        self.version = self.version_at(version_number)
        return True

    def version_at(self, version_number: int) -> Version:
        return Version.from_json(
            self._version_file(version_number).read_text(), self.location
        )

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the current version, or an earlier one if its files still exist."""
        version = (
            self.version
            if version_number in (None, self.version.number)
            else self.version_at(version_number)
        )
        return self.scan(self._without(version.paths, version.replaced))

    def read_partitions(self, partition_values: Collection[object]) -> DataFrame:
        """Read the given partitions without listing the other partition directories."""
        return self.scan(
            self._without(self._paths_of(partition_values), self.version.replaced)
        )

    def scan(self, paths: Iterable[str], *extra_columns: str) -> DataFrame:
        schema = ", ".join(
            [
                self.spec.ddl if self.spec else self.existing().version.schema,
                *extra_columns,
            ]
        )
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def files(self, paths: Iterable[str] | None = None) -> list[str]:
        """List the active data files under `paths`, which defaults to all of this version's paths."""
        return sorted(
            _get_input_files(self.scan(self.version.paths if paths is None else paths))
            - set(self.version.replaced)
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories from earlier versions and failed writes, for retention cleanup."""
        data_dir = f"{self.location}/data"
        referenced_names = {
            segment for path in self.version.paths for segment in path.split("/")
        }
        unused_names = (
            set(SharedPath(self.spark, data_dir).child_names()) - referenced_names
        )
        # A directory with a higher version number may belong to a write in progress.
        return [
            f"{data_dir}/{name}"
            for name in sorted(unused_names)
            if name < f"{self.version.number + 1:010d}"
        ]

    def start_from(
        self, paths: Sequence[str], progress: Progress | None = None
    ) -> None:
        """Initialize the table as a shallow clone of existing Parquet data. No-op if it is already initialized."""
        if not self.version.number:
            self._commit(
                [SharedPath(self.spark, path).uri for path in paths],
                None,
                progress,
                appended=len(paths),
            )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        new_paths = self._write(df)
        self._commit(
            [*self.version.paths, *new_paths], df, progress, appended=len(new_paths)
        )

    def append_new(self, df: DataFrame, key_column: str) -> None:
        """Append the rows whose `key_column` value is not already in the table."""
        if self.version.paths:
            existing_keys_df = lookup(
                self.read().select(key_column),
                df.select(key_column),
                [key_column],
                "left_semi",
            )
            df = lookup(df, existing_keys_df, [key_column], "left_anti")
        self.append(df)

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        self._commit(self._write(df), df, progress)

    def reorganize(
        self,
        paths: Collection[str],
        df: DataFrame,
        validate: Callable,
        **options: object,
    ) -> None:
        """Replace `paths` with new files holding the same rows, `df`. Abort if `validate` raises on the new data."""
        new_paths = self._write(df, **options)
        old_paths = set(paths)
        validate(self.scan(new_paths))
        self._commit(
            [
                *(path for path in self.version.paths if path not in old_paths),
                *new_paths,
            ],
            df,
            None,
            appended=0,
        )

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Change,
        progress: Progress | None = None,
        intact: Sequence[str] = (),
        record: Change | None = None,
        within: Collection[object] | None = None,
        add: Change | None = None,
    ) -> None:
        """Apply `transform` to the files containing any key in `keys_df` (copy-on-write), keeping the other files.

        `within` restricts the key search to the given partitions. Data small enough to broadcast is fully rewritten.
        If `transform` keeps every row, `intact` may list the columns it preserves, so that copies of them stay valid.
        `record` builds the change feed records from the same input rows. If `transform` only deletes rows, `add` may
        build their replacements. For a large table, only those replacements are then shuffled into partitions.
        """
        df = self.read() if within is None else self.read_partitions(within)
        if is_small := fits_broadcast(df):
            touched_files = _get_input_files(df)
            df = repartition_if_needed(df, keys_df.columns[0])
        else:
            file_keys_df = df.select(*keys_df.columns, "_metadata.file_path")
            matched_files_df = (
                semi_join(file_keys_df, keys_df, null_safe=True)
                .select("file_path")
                .distinct()
            )
            touched_files = {plain_uri(path) for (path,) in matched_files_df.collect()}
            if unexpected_files := touched_files - _get_input_files(df):
                raise RuntimeError(
                    f"{min(unexpected_files)} was read from {self.location} but is not among its files."
                )
            df = self.scan(sorted(touched_files))

        change_feed_paths = [self._new_folder()] if record else []
        if record:
            record(df).write.parquet(*change_feed_paths)
        active_paths = with_ancestors(
            self._without(
                self.version.paths, touched_files.union(self.version.replaced)
            )
        )
        added_df = add(df) if add else None
        retained_paths = [path for path in self.version.paths if path in active_paths]
        df = transform(df)
        if added_df is None:
            new_paths = self._write(df)
        elif not is_small and dict(added_df.dtypes) == dict(df.dtypes):
            new_paths = self._write(added_df.select(df.columns), staying=df)
        else:
            new_paths = self._write(df := df.unionByName(added_df))
        self._commit(
            [*retained_paths, *new_paths],
            df,
            progress,
            touched_files,
            updates=change_feed_paths,
            intact=intact,
        )

    def merge(
        self,
        keys_df: DataFrame,
        source_df: DataFrame,
        progress: Progress | None = None,
        **rewrite_options: object,
    ) -> None:
        """Upsert by deleting all rows that match `keys_df` and inserting `source_df`."""

        def drop_matched_rows(target_df: DataFrame) -> DataFrame:
            return KeyMatchSplitter(target_df, keys_df, null_safe=True).others()

        if self.version.paths:
            self.rewrite(
                keys_df,
                drop_matched_rows,
                progress,
                add=lambda _: source_df,
                **rewrite_options,
            )
        else:
            self.replace(source_df, progress)

    def _paths_of(self, partition_values: Collection[object]) -> list[str]:
        partition_dirs = {
            f"{self.partition_by[0]}={value}" for value in partition_values
        }
        return [
            path
            for path in self.version.paths
            if partition_dirs.intersection(path.split("/")[-2:])
        ]

    def _without(
        self, paths: Sequence[str], excluded_files: Collection[str]
    ) -> Sequence[str]:
        """Return `paths` minus `excluded_files`, expanding only the affected directories into individual files."""
        affected_paths = with_ancestors(excluded_files).intersection(paths)
        return (
            sorted(
                set(paths) - affected_paths
                | _get_input_files(self.scan(affected_paths)).difference(excluded_files)
            )
            if affected_paths
            else paths
        )

    def _version_file(self, version_number: int) -> SharedPath:
        return SharedPath(
            self.spark, f"{self.location}/_versions/{version_number:010d}.json"
        )

    def _new_folder(self) -> str:
        return f"{self.location}/data/{self.version.number + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, df: DataFrame, staying: DataFrame | None = None, **options: object
    ) -> list[str]:
        """Write to a new directory and return its path, or its partition paths if the table is partitioned.

        `staying` holds rows carried over directly from the table's files, so they are written without a shuffle.
        """
        output_dir = self._new_folder()
        options = {**self.write_options, **options}
        cast_exprs = (
            [
                f"CAST({name} AS {sql_type})"
                for name, sql_type in self.spec.columns.items()
            ]
            if self.spec
            else ["*"]
        )
        df = df.selectExpr(*cast_exprs)
        if not self.partition_by:
            df.write.options(**options).parquet(output_dir)
            if staying is not None:
                staying.selectExpr(*cast_exprs).write.options(**options).mode(
                    "append"
                ).parquet(output_dir)
            return [output_dir]
        partition_column, partition_expr = self.partition_by
        # Rebalancing splits a partition further if its salt buckets are still too large for one task.
        num_salts = 1 if fits_broadcast(df) else _PARTS_PER_VALUE
        salted_df = df.selectExpr(
            "*",
            f"{partition_expr} AS {partition_column}",
            f"pmod(hash({df.columns[0]}), {num_salts}) AS _part",
        )
        salted_df.hint("rebalance", partition_column, "_part").drop(
            "_part"
        ).write.options(**options).partitionBy(partition_column).parquet(output_dir)
        if staying is not None:
            retained_df = staying.selectExpr(*cast_exprs).selectExpr(
                "*", f"{partition_expr} AS {partition_column}"
            )
            retained_df.write.options(**options).mode("append").partitionBy(
                partition_column
            ).parquet(output_dir)
        children = SharedPath(self.spark, output_dir).child_names()
        return [
            f"{output_dir}/{child}"
            for child in sorted(children)
            if child.startswith(f"{partition_column}=")
        ]

    def _commit(
        self,
        paths: Sequence[str],
        df: DataFrame | None,
        progress: Progress | None,
        replaced_files: Iterable[str] = (),
        **version_fields,
    ) -> None:
        schema = (
            self.spec.ddl
            if self.spec
            else None if df is None else ", ".join(map(" ".join, df.dtypes))
        )
        active_paths = set(paths)
        replaced_files = sorted(
            file
            for file in {*self.version.replaced, *replaced_files}
            if with_ancestors([file]) & active_paths
        )
        version = Version(
            self.version.number + 1,
            paths,
            schema,
            {**self.progress, **(progress or {})},
            replaced_files,
            **version_fields,
        )
        try:
            self._version_file(version.number).create_text(
                version.to_json(self.location)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(self.location) from exc
        self.version = version
        for locations, callback in list(_commit_listeners.values()):
            if self.location in locations:
                # Use a fresh context so that the callback's scratch data outlives the writer's scratch scope.
                Context().run(callback)


def register_commit_listener(
    name: Hashable, tables: Collection[StoredTable], callback: Callable[[], None]
) -> None:
    """Call `callback` whenever this process commits to one of `tables`. Replaces any listener with the same name."""
    _commit_listeners[name] = ({table.location for table in tables}, callback)


def unregister_commit_listener(name: Hashable) -> None:
    _commit_listeners.pop(name, None)


def _get_input_files(df: DataFrame) -> set[str]:
    return set(map(plain_uri, df.inputFiles()))
