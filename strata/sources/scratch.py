"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from strata.sources.folders import Folder, TemporaryFolder


def new_scratch(spark: SparkSession) -> TemporaryFolder:
    """Make a new, empty folder under ``spark.checkpoint.dir``.

    It follows the retention of Spark's own checkpoints: if the session cleans those, the folder is
    removed when the application ends.
    """
    cleanup_enabled = (
        spark.conf.get("spark.cleaner.referenceTracking.cleanCheckpoints", "false")
        == "true"
    )
    return Folder(spark, _get_scratch_root(spark)).new_child(
        "strata-", temporary=cleanup_enabled
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back in ``spark``, which defaults to their own session.

    This truncates the lineage like a checkpoint, and also gives downstream plans accurate size statistics
    and column pruning.
    """
    return _materialize(rows, new_scratch(spark or rows.sparkSession))


class IterationState:
    """Materialized state of an iterative algorithm. Only the latest ``keep`` states are retained."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._folders: list[TemporaryFolder] = []

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, which may depend on retained ones, then evict the oldest if over the limit."""
        self._folders.append(new_scratch(rows.sparkSession))
        state = _materialize(rows, self._folders[-1])
        if len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return state

    def undo(self) -> None:
        """Delete the latest state so that the previous one is retained longer."""
        self._folders.pop().remove()

    def clear(self) -> None:
        """Delete all states."""
        while self._folders:
            self.undo()


def _materialize(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    return sc.getCheckpointDir()
