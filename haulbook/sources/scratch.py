"""Scratch storage in the cluster's checkpoint directory, where intermediate results survive executor loss."""

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.paths import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Result = TypeVar("Result")

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_folders", default=None
)
_active_writer_counts: Counter[SparkSession] = Counter()
_writers_lock = threading.Lock()


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="haulbook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when its `scratch_scope` ends or, without one, on application exit."""
    folder = TemporaryFolder(spark, _checkpoint_folder(spark))
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in a streaming job."""
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


class CachedResult(Generic[Result]):
    """A single-entry cache for a result reused across batches. Its backing scratch tables are deleted on rebuild."""

    def __init__(self) -> None:
        self._results: dict[Hashable, Result] = {}
        self._folders: list[TemporaryFolder] = []

    def get(self, key: Hashable, build: Callable[[], Result]) -> Result:
        """Return the cached result for `key`. On a miss, evict the previous result and call `build`."""
        if key not in self._results:
            self._results.clear()
            while self._folders:
                self._folders.pop().remove()
            token = _scoped_folders.set(self._folders)
            try:
                self._results[key] = build()
            finally:
                _scoped_folders.reset(token)
        return self._results[key]


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, gives all downstream readers the same rows, and provides actual size statistics.
    The upstream shuffle files are no longer needed, so Spark is told to clean them up immediately.
    To keep the table beyond a `scratch_scope`, pass an empty `folder` created before that scope was entered.
    """
    spark = rows.sparkSession
    location = f"{folder or scratch_folder(spark)}/rows"
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so it is reference-counted across threads."""
    with _writers_lock:
        manages_conf = (
            spark in _active_writer_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if manages_conf:
            _active_writer_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            if manages_conf:
                _active_writer_counts[spark] -= 1
                if not _active_writer_counts[spark]:
                    del _active_writer_counts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
