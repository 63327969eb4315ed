"""Readers for the Parquet input datasets.

Each dataset is stored in the data directory as ``<name>.parquet`` and read with its declared schema. It can be
a single file, a folder of files, or a versioned table maintained by compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.concurrency import repartition_small_scan
from strata.schemas import DATASET_SCHEMAS
from strata.sources.folders import file_stream
from strata.sources.tables import Table

_SNAPSHOT_DATASETS = {
    "orders": "order_snapshots",
    "customers": "customer_snapshots",
    "products": "product_snapshots",
}


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per API response page: ``response_no``, ``entity``, ``pulled_at``, ``body``."""
    return _read_dataset(spark, data_dir, "api_responses")


def read_landed(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read one row per line of an entity's landed files: ``record_no``, ``source_file``, ``raw_line``."""
    return _read_dataset(spark, data_dir, f"landed_{entity}")


def read_snapshots(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read one row per record per pull: ``record_no``, ``pulled_at`` and the entity's typed fields."""
    return _read_dataset(spark, data_dir, _SNAPSHOT_DATASETS[entity])


def stream_snapshots(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Stream the same rows as ``read_snapshots``, processing each file once as it arrives."""
    name = _SNAPSHOT_DATASETS[entity]
    table = get_snapshot_table(spark, data_dir, entity)
    is_compacted = table.exists()
    if is_compacted or not table.folder.exists():
        raise FileNotFoundError(f"no snapshot files to follow at {table.folder.path}")
    # The streaming file source requires a literal path to be a folder. A glob also matches a single-file dataset.
    return (
        file_stream(spark, basePath=data_dir)
        .schema(DATASET_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}[.]parquet")
    )


def get_snapshot_table(spark: SparkSession, data_dir: str, entity: str) -> Table:
    """Return the target table for an entity's snapshots, at the path that ``read_snapshots`` reads."""
    return _get_dataset_table(spark, data_dir, _SNAPSHOT_DATASETS[entity])


def read_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per log line: ``lake``, ``table_path``, ``commit_version``, ``line_no``, ``raw_line``."""
    return repartition_small_scan(
        _read_dataset(spark, data_dir, "commit_log"),
        "lake",
        "table_path",
        "commit_version",
        "line_no",
    )


def _read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = _get_dataset_table(spark, data_dir, name)
    return (
        table.read()
        if table.exists()
        else spark.read.schema(DATASET_SCHEMAS[name]).parquet(table.folder.path)
    )


def _get_dataset_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    return Table(spark, f"{data_dir}/{name}.parquet")
