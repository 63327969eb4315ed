"""Tests for table commits, versioning, merges and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from strata.sources.scratch import IterationState, materialize, new_scratch
from strata.sources.tables import Batch, Table
from strata.streaming.loads import Load, run_loads
from tests.support import get_executed_plan, to_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int").coalesce(
        1
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_overwrite_preserves_earlier_versions_and_open_readers(table, pairs):
    table.overwrite(pairs(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", F.col("value") + 1))
    assert table.latest_version() == 1
    assert to_sorted_rows(table.read()) == [("a", 2)]
    assert to_sorted_rows(table.read(0)) == to_sorted_rows(snapshot_df) == [("a", 1)]


def test_versions_increment_past_ten(spark, table):
    for version in range(12):
        table.overwrite(spark.range(version, version + 1, numPartitions=1))
    assert to_sorted_rows(table.read(with_version=True)) == [(11, 11)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(
            spark.range(0, 8, 1, 4).select(
                (7 / (7 - F.col("id"))).cast("bigint").alias("id")
            )
        )
    assert (table.latest_version(), to_sorted_rows(table.read())) == (0, [(0,), (1,)])


def test_micro_batch_append_is_idempotent_per_checkpoint(table, pairs):
    for batch in [
        Batch("old", 0),
        Batch("old", 0),
        Batch("old", 1),
        Batch("new", 0),
        Batch("old", 1),
    ]:
        table.append(pairs(batch), batch)
    assert to_sorted_rows(table.read()) == [("new", 0), ("old", 0), ("old", 1)]


def test_concurrent_commit_fails_on_version_conflict(spark, table, pairs):
    class ConflictingTable(Table):
        def _publish(self, *args):
            table.append(pairs(("b", 2)))
            super()._publish(*args)

    table.append(pairs(("a", 1)))
    with pytest.raises(Exception, match="already exists"):
        ConflictingTable(spark, table.folder.path).merge(
            pairs(("a", 9)), replacing=pairs(("a", 1)).select("key")
        )
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert (table.folder / "_staging").names() == []


def test_merge_replaces_matching_keys_in_new_version(table, pairs):
    table.append(pairs(("a", 1), (None, 2), ("b", 3)))
    table.append(pairs(("c", 4)))
    table.merge(pairs((None, 20)), replacing=pairs((None, 0), ("b", 0)).select("key"))
    table.merge(pairs(("d", 5)), replacing=pairs(("d", 0)).select("key"))
    assert to_sorted_rows(table.read(with_version=True)) == [
        (None, 20, 3),
        ("a", 1, 3),
        ("c", 4, 3),
        ("d", 5, 3),
    ]
    assert to_sorted_rows(table.read(1)) == [(None, 2), ("a", 1), ("b", 3), ("c", 4)]


def test_partitioning_is_persisted_and_supports_pruning(spark, table, pairs):
    Table(spark, table.folder.path, partition_by=["key"]).overwrite(
        pairs(("a b:c", 1), ("007", 2), (None, 3))
    )
    table.merge(pairs(("007", 4)), replacing=pairs(("007", 0)).select("key"))
    assert to_sorted_rows(table.read(with_version=True)) == [
        (None, 3, 1),
        ("007", 4, 1),
        ("a b:c", 1, 1),
    ]
    assert "PartitionFilters: [isnotnull(key" in get_executed_plan(
        table.read().filter("key = '007'")
    )
    with pytest.raises(ValueError, match="unpartitioned"):
        table.read_stream()


def test_readers_and_new_streams_see_only_current_generation(lake, table, pairs):
    table.append(pairs(("a", 1)))
    table.overwrite(pairs(("b", 2)))
    table.append(pairs(("c", 3)))
    run_loads(
        Load(
            table.read_stream(),
            lake.table("copy"),
            lake.checkpoint("copy", table.generation()),
        )
    )
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(lake.table("copy").read())
        == [("b", 2), ("c", 3)]
    )


def test_raises_on_missing_table_missing_version_or_schema_mismatch(
    spark, table, pairs
):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(pairs(("a", 1)))
    table.overwrite(pairs(("a", 2)))
    with pytest.raises(FileNotFoundError):
        table.read(2)
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1))


def test_iteration_state_deletes_previous_iteration_files(spark):
    state = IterationState()
    first_df = state.advance(spark.range(3))
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    assert all(file.exists() for file in files)
    assert state.advance(first_df.union(first_df)).count() == 6
    assert not any(file.exists() for file in files)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in file for file in files
    )


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch(SimpleNamespace(conf={}, sparkContext=spark_context))
