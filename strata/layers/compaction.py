"""Compact snapshots into a data directory with only the latest version of each record, for reporting.

Deduplicating to the latest versions shuffles the entire snapshot history, which dominates the cost of a
report. Compaction does this once and then processes new snapshots incrementally. Any job that uses the
latest versions returns the same result from the compacted directory as from the full one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.versions import latest
from strata.schemas import ENTITIES
from strata.sources.datasets import read_snapshots, get_snapshot_table, stream_snapshots
from strata.sources.lake import Lake
from strata.streaming.loads import ReducingStreamingLoad, run_loads


def compact_snapshots(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the latest version of every record to ``lake_dir``, which can then be used as a data directory.

    Returns record counts per entity and snapshot. Records from earlier snapshots are no longer in the source.
    """
    lake = Lake(spark, lake_dir)

    def build_load(entity: str) -> ReducingStreamingLoad:
        return ReducingStreamingLoad(
            stream_snapshots(spark, data_dir, entity),
            get_snapshot_table(spark, lake.folder.path, entity),
            lake.checkpoint(f"compacted/{entity}"),
            reduce=lambda df: latest(df, "id").select(*df.columns),
        )

    def read_snapshot_times(entity: str) -> DataFrame:
        return read_snapshots(spark, lake.folder.path, entity).select(
            F.lit(entity).alias("entity"), "pulled_at"
        )

    run_loads(*map(build_load, ENTITIES))
    records = reduce(DataFrame.union, map(read_snapshot_times, ENTITIES))
    return records.groupBy("entity", "pulled_at").agg(F.count("*").alias("records"))
