"""Outputs that are fully replaced on each run, such as an export or the dashboard's tables.

`<location>/current` holds the latest complete run as plain files for any reader. Each run is staged under
`_editions/` and renamed to `next` once complete. The previous run is then archived to `_editions/`, and `next` is
promoted to `current`. A failure between those two renames leaves only `next`, which `get_current_edition_path`
falls back to. Nothing is deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from haulbook.session import run_concurrently
from haulbook.sources.paths import SharedPath

CURRENT_DIR = "current"
_NEXT_DIR = "next"


@contextmanager
def new_edition(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging directory for related outputs, and publish it as the current edition on success."""
    staging_dir = _generate_edition_path(location)
    yield staging_dir
    _promote_next(spark, location)
    SharedPath(spark, staging_dir).move_to(f"{location}/{_NEXT_DIR}")
    _promote_next(spark, location)


def write_parquet_tables(output_dir: str, **tables: DataFrame) -> None:
    """Write the tables concurrently as Parquet, each to `<output_dir>/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{output_dir}/{name}"), tables
    )


def get_current_edition_path(spark: SparkSession, location: str) -> str:
    """Return the directory of the latest edition published at `location`."""
    current_path = f"{location}/{CURRENT_DIR}"
    next_path = f"{location}/{_NEXT_DIR}"
    return (
        current_path
        if SharedPath(spark, current_path).exists()
        or not SharedPath(spark, next_path).exists()
        else next_path
    )


def _promote_next(spark: SparkSession, location: str) -> None:
    current_path, next_path = (
        SharedPath(spark, f"{location}/{name}") for name in (CURRENT_DIR, _NEXT_DIR)
    )
    if next_path.exists():
        if current_path.exists():
            current_path.move_to(_generate_edition_path(location))
        next_path.move_to(current_path.uri)


def _generate_edition_path(location: str) -> str:
    return f"{location}/_editions/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
