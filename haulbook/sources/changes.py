"""Change data feed for stored tables. Removed rows have `sign` -1 and added rows have `sign` +1.

An append's data files serve as its change records. An update writes row preimages and postimages as plain Parquet in
the same commit. The feed's cost is therefore proportional to the changed rows, and incomplete writes never appear in it.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from haulbook.functions.aggregates import aggregate
from haulbook.sources.paths import SharedPath
from haulbook.sources.stored import StoredTable, Version


def build_signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build a change set that retracts every row of `before` and adds every row of `after`."""
    return before.selectExpr("*", "-1L AS sign").unionByName(
        after.selectExpr("*", "1L AS sign")
    )


def net(changes: DataFrame) -> DataFrame:
    """Cancel out matching retractions and additions. A row updated twice keeps only its first preimage and last postimage."""
    value_columns = [name for name in changes.columns if name != "sign"]
    return aggregate(changes, value_columns, "sum(sign) AS sign").where("sign != 0")


def read_changes(table: StoredTable, from_version: int, to_version: int) -> DataFrame:
    """Return the net changes between two versions. If `has_change_feed` is true, neither snapshot is read."""
    if not has_change_feed(table, from_version, to_version):
        return net(
            build_signed_changes(table.read(from_version), table.read(to_version))
        )
    versions = [
        table.version_at(number) for number in range(from_version + 1, to_version + 1)
    ]
    changes = table.scan(
        [path for version in versions for path in _get_change_paths(version)],
        "sign bigint",
    ).fillna({"sign": 1})
    return net(changes) if any(version.updates for version in versions) else changes


def has_change_feed(table: StoredTable, from_version: int, to_version: int) -> bool:
    """Return False if the table was overwritten between the two versions or a retention policy deleted part of the feed."""
    versions = map(table.version_at, range(from_version + 1, to_version + 1))
    return all(
        (v.appended is not None or v.updates)
        and _all_paths_exist(table, _get_change_paths(v))
        for v in versions
    )


def read_appends(table: StoredTable, version_numbers: Iterable[int]) -> DataFrame:
    """Read the rows appended by the given versions. Updates and overwrites contribute no rows."""
    return table.scan(
        [
            path
            for number in version_numbers
            for path in table.version_at(number).appended_paths
        ]
    )


def is_append_only_since(
    table: StoredTable, version_number: int, column: str | None = None
) -> bool:
    """Return whether every version after `version_number` left `column` unchanged or was an append whose files still exist."""
    later_versions = map(
        table.version_at, range(table.version.number, version_number, -1)
    )
    return all(
        (
            column in v.intact
            if v.appended is None
            else _all_paths_exist(table, v.appended_paths)
        )
        for v in later_versions
    )


def _get_change_paths(version: Version) -> list[str]:
    return [*version.appended_paths, *version.updates]


def _all_paths_exist(table: StoredTable, paths: Iterable[str]) -> bool:
    return all(SharedPath(table.spark, path).exists() for path in paths)
