"""Tests that tables tolerate retries, crashes and catalog loss, and only delete files they created."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from logweir import scratch
from logweir.folders import HadoopPath
from logweir.sinks import tables
from logweir.sinks.tables import ConcurrentWriteError, Table, ensure_table
from tests.compare import assert_rows_equal
from tests.faults import crash_after

INITIAL_ROWS = [(1, "a"), (2, "b"), (2, "b"), (3, "c")]


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "it's a 100% odd place"


@pytest.fixture
def table(spark, space, folder) -> Table:
    table = ensure_table(
        spark, space.table_name("numbers"), "n INT", "part", str(folder)
    )
    table.append(make_df(table, INITIAL_ROWS))
    return table


def make_df(table, rows):
    return table.spark.createDataFrame(rows, table.schema)


def reopen_table(table, folder):
    """Drop and re-register the table to simulate a new session without a metastore."""
    table.spark.sql(f"DROP TABLE {table.name}")
    return ensure_table(table.spark, table.name, "n INT", "part", str(folder))


def test_append_is_idempotent_per_write_id(table):
    for write_id in ("first", "first", "second"):
        table.append(make_df(table, [(9, "a"), (9, "z")]), write_id)
    assert_rows_equal(table.read(), INITIAL_ROWS + [(9, "a"), (9, "z")] * 2)


@pytest.mark.parametrize("moves", [1, 2, 3])
def test_retry_completes_append_after_crash_between_file_moves(table, moves):
    new_rows = [(7, "a"), (8, "y"), (9, "z")]
    with crash_after(HadoopPath, "move_to", moves):
        table.append(make_df(table, new_rows), "batch")
    table.append(make_df(table, new_rows), "batch")
    assert_rows_equal(table.read(), INITIAL_ROWS + new_rows)


def test_failed_write_commits_no_rows(table, folder):
    failing_df = make_df(table, [(1, "a"), (0, "b")]).selectExpr(
        "int(1 div n) AS n", "part"
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df, write_id="batch")
    assert_rows_equal(reopen_table(table, folder).read(), INITIAL_ROWS)
    table.append(make_df(table, [(5, "a")]), "batch")
    assert_rows_equal(table.read(), INITIAL_ROWS + [(5, "a")])


def test_replace_overwrites_whole_partitions_without_deleting_files(table, folder):
    original_files = set(folder.rglob("*.parquet"))
    table.replace(make_df(table, [(10, "a"), (40, "d")]), ["a", "b"])
    expected = [(10, "a"), (3, "c"), (40, "d")]
    assert_rows_equal(table.read(), expected)
    assert all(file.exists() for file in original_files)
    assert [Path(path).name for path in table.unused_folders()] == ["part=a", "part=b"]
    assert_rows_equal(reopen_table(table, folder).read(), expected)


def test_replace_is_idempotent_when_retried_after_crash(table):
    def increment():
        table.replace(
            table.read().selectExpr("n + 10 AS n", "part"), table.partitions(), "batch"
        )

    with crash_after(Table, "_alter"):
        increment()
    assert table.read().count() == len(INITIAL_ROWS)
    increment()
    assert_rows_equal(table.read(), ((n + 10, part) for n, part in INITIAL_ROWS))


def test_append_after_replace_or_release_does_not_restore_old_rows(table, folder):
    table.replace(make_df(table, [(10, "a")]))
    table.release(["b"])
    table.append(make_df(table, [(11, "a"), (20, "b")]))
    expected = [(10, "a"), (11, "a"), (20, "b"), (3, "c")]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(reopen_table(table, folder).read(), expected)


def test_replace_aborts_on_concurrent_append(table):
    concurrent_writer = Table(table.spark, table.name)
    stage_once = tables.stage_once

    def append_then_stage(*args):
        with patch.object(tables, "stage_once", stage_once):
            concurrent_writer.append(make_df(table, [(5, "a")]))
        return stage_once(*args)

    with patch.object(tables, "stage_once", append_then_stage), pytest.raises(
        ConcurrentWriteError
    ):
        table.replace(make_df(table, [(10, "a")]), ["a"])
    assert_rows_equal(table.read(), INITIAL_ROWS + [(5, "a")])


def test_long_running_writer_deletes_only_its_own_superseded_versions(
    table, folder, monkeypatch
):
    monkeypatch.setattr(tables, "SUPERSEDED_VERSIONS_KEPT", 1)
    Table(table.spark, table.name).replace(
        make_df(table, [(0, "a")]), write_id="foreign"
    )
    table.replace(make_df(table, [(0, "a"), (0, "b")]), write_id="partly_current")
    for n in range(4):
        table.replace(make_df(table, [(n, "a")]), write_id=str(n))
    retained_write_ids = sorted(
        version.name.partition("-")[2] for version in (folder / "_versions").iterdir()
    )
    assert retained_write_ids == ["2", "3", "foreign", "partly_current"]
    assert_rows_equal(
        reopen_table(table, folder).read(), [(3, "a"), (0, "b"), (3, "c")]
    )


def test_ensure_table_rejects_schema_mismatch_and_invalid_name(spark, table):
    with pytest.raises(ValueError, match="other columns"):
        ensure_table(spark, table.name)
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        ensure_table(spark, "logs.daily; DROP TABLE x")


def test_managed_table_allows_append_but_rejects_release(spark, space):
    name = space.table_name("managed")
    spark.createDataFrame(INITIAL_ROWS, "n INT, part STRING").write.partitionBy(
        "part"
    ).saveAsTable(name)
    managed_table = ensure_table(spark, name, "n INT", "part")
    managed_table.append(make_df(managed_table, [(5, "a"), (6, "z")]))
    assert_rows_equal(managed_table.read(), INITIAL_ROWS + [(5, "a"), (6, "z")])
    with pytest.raises(ValueError, match="managed"):
        managed_table.release(["a"])


def test_temporary_space_cleans_up_only_its_own_results(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_space(spark):
        temp_file = HadoopPath.of(
            spark, scratch.materialize(spark.range(3)).inputFiles()[0]
        )
        assert temp_file.exists()
    assert not temp_file.exists()
    assert retained_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
