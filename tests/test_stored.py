import shutil
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlsplit

import pytest

from haulbook.jobs.clustering import compact_small_files
from haulbook.sources.changes import is_append_only_since, read_appends
from haulbook.sources.database import Database
from haulbook.sources.schemas import LOADS
from haulbook.sources.scratch import (
    CachedResult,
    materialize,
    scratch_folder,
    scratch_scope,
)
from haulbook.sources.stored import ConcurrentWriteError, StoredTable
from tests.support import make_df, collect_rows, stopped_before_commit, collect_values

SCHEMA = "id bigint, note string"


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "50% of it" / "notes")


def test_write_is_visible_only_after_commit(spark, location):
    table = StoredTable(spark, location)
    table.append(make_df(spark, SCHEMA, [(1, "kept")]), {"mark": 1})
    with stopped_before_commit("notes"):
        table.replace(make_df(spark, SCHEMA, [(2, "lost")]), {"mark": 2})

    reopened = StoredTable(spark, location)
    assert (collect_rows(reopened.read()), reopened.progress) == (
        [(1, "kept")],
        {"mark": 1},
    )
    assert reopened.unused_folders() == []
    reopened.append(make_df(spark, SCHEMA, [(3, "next")]))
    (orphaned_dir,) = reopened.unused_folders()
    assert collect_rows(spark.read.parquet(orphaned_dir)) == [(2, "lost")]
    assert collect_values(StoredTable(spark, location).read(), "id") == [1, 3]


def test_copied_table_reads_its_own_files(spark, location, tmp_path):
    StoredTable(spark, location).append(make_df(spark, SCHEMA, [(1, "a")]))
    backup_df = StoredTable(
        spark, shutil.copytree(location, str(tmp_path / "backup"))
    ).read()
    assert collect_rows(backup_df) == [(1, "a")]
    assert all("/backup/" in path for path in backup_df.inputFiles())


def test_stale_writer_raises_concurrent_write_error(spark, location):
    first = StoredTable(spark, location)
    second = StoredTable(spark, location)
    first.append(make_df(spark, SCHEMA, [(1, "first")]))
    with pytest.raises(ConcurrentWriteError):
        second.append(make_df(spark, SCHEMA, [(1, "second")]))
    assert second.refresh()
    assert collect_rows(second.read()) == [(1, "first")]


def test_merge_rewrites_only_files_with_matching_keys(spark, at_scale, location):
    table = StoredTable(spark, location)
    table.append(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]).coalesce(1))
    (untouched_file,) = table.read().inputFiles()
    table.append(
        make_df(spark, SCHEMA, [(3, "c"), (3, "d"), (None, "e"), (4, "f")]).coalesce(1)
    )

    table.merge(
        make_df(spark, "id bigint", [(3,), (None,), (5,)]),
        make_df(spark, SCHEMA, [(3, "new"), (5, "added")]),
    )
    table.merge(
        make_df(spark, "id bigint", [(6,)]), make_df(spark, SCHEMA, [(6, "only new")])
    )
    assert collect_rows(table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, "new"),
        (4, "f"),
        (5, "added"),
        (6, "only new"),
    ]
    assert untouched_file in table.read().inputFiles()


def test_merge_preserves_unaffected_partitions(spark, at_scale, location):
    table = StoredTable(spark, location, partition_by=("tens", "id DIV 10"))
    table.replace(make_df(spark, SCHEMA, [(1, "a"), (11, "b"), (21, "c")]))
    untouched_files = table.read_partitions([0]).inputFiles()
    for key in (11, 21):
        table.merge(
            make_df(spark, "id bigint", [(key,)]),
            make_df(spark, SCHEMA, [(key + 20, "moved")]),
        )
    assert collect_rows(table.read()) == [(1, "a"), (31, "moved"), (41, "moved")]
    assert (
        table.read_partitions([0]).inputFiles(),
        collect_rows(table.read_partitions([1])),
    ) == (untouched_files, [])
    assert table.unused_folders() == []


def test_single_row_merge_rewrites_only_one_file(spark, at_scale, location, tmp_path):
    table = StoredTable(spark, location)
    table.append(spark.range(0, 40, numPartitions=20).selectExpr("id", "'x' AS note"))
    files_before = set(table.files())
    for key in (7, 30):
        table.merge(
            make_df(spark, "id bigint", [(key,)]),
            make_df(spark, SCHEMA, [(key, "new")]),
        )
    assert (
        len(files_before - set(table.files())),
        len(table.version.replaced),
        len(table.version.paths),
    ) == (2, 2, 3)

    backup = StoredTable(spark, shutil.copytree(location, str(tmp_path / "backup")))
    assert collect_rows(backup.read()) == [
        (key, "new" if key in (7, 30) else "x") for key in range(40)
    ]


def test_compaction_combines_small_appends_into_fewer_paths(spark, location):
    table = StoredTable(spark, location)
    table.append(spark.range(7, 5000).selectExpr("id", "sha2(string(id), 256) AS note"))
    (large_path,) = table.version.paths
    for row_id in range(7):
        table.append(make_df(spark, SCHEMA, [(row_id, "x")]))
    compact_small_files(table, small_bytes=50_000)
    assert len(table.version.paths) == 2 and large_path in table.version.paths
    assert collect_values(table.read(), "id") == [*range(5000)]
    assert collect_values(read_appends(table, [3, 8, 9]), "id") == [
        1,
        6,
    ] and is_append_only_since(table, 1)


def test_append_only_after_rewrite_requires_intact_column_and_existing_files(
    spark, location
):
    table = StoredTable(spark, location)
    for row_id in range(2):
        table.append(make_df(spark, SCHEMA, [(row_id, "x")]))
    table.rewrite(
        make_df(spark, "id bigint", [(1,)]),
        lambda df: df.replace("x", "y"),
        intact=["id"],
    )
    assert [
        is_append_only_since(table, 1, column) for column in ("id", "note", None)
    ] == [True, False, False]
    with patch("haulbook.sources.paths.SharedPath.exists", return_value=False):
        assert not is_append_only_since(table, 1, "id")


def test_sandbox_writes_do_not_modify_source(database, either_scale):
    ledger = database.sandbox().stored(LOADS)
    ledger.merge(ledger.read().select("load_id"), ledger.read().where("load_id = 1"))
    assert (ledger.read().count(), database.read(LOADS).count()) == (1, 10)


def test_missing_ledger_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Database(spark, str(tmp_path)).stored(LOADS)


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = Path(urlsplit(scratch_folder(spark)).path)
        assert scoped_dir.is_dir()
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3


def test_cached_result_outlives_scratch_scope_until_rebuilt(spark):
    cache = CachedResult()
    with scratch_scope():
        first, second = (
            cache.get(1, lambda: Path(urlsplit(scratch_folder(spark)).path))
            for _ in range(2)
        )
    assert first is second and first.is_dir()
    cache.get(2, lambda: None)
    assert not first.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark)
