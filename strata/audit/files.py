"""Storage usage and column statistics derived from logged file actions, without reading data files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from strata.audit.actions import (
    TABLE_KEY,
    null_unless_files_logged,
    parse_integer,
    parse_actions,
)
from strata.operators.json_text import parse_objects
from strata.schemas import TEXT, record
from strata.sources.datasets import read_commit_log

# Min/max bounds are read as variants to distinguish the number 7 from the string "7".
_BOUNDS = MapType(TEXT, VariantType())
_COLUMN_STATS = record(
    nullCount=MapType(TEXT, TEXT), minValues=_BOUNDS, maxValues=_BOUNDS
)


def latest_file_states(log: DataFrame) -> DataFrame:
    """Return ``is_live``, ``size`` and ``stats`` from the latest action for each table and file ``path``."""

    def build_file_state(action_type: str, is_live: bool, stats: Column) -> Column:
        size = parse_integer(F.col(f"{action_type}.size")).alias("size")
        return F.struct(
            f"{action_type}.path",
            F.lit(is_live).alias("is_live"),
            size,
            stats.alias("stats"),
        )

    file_states = F.array(
        build_file_state("add", True, F.col("add.stats")),
        build_file_state("remove", False, F.lit(None).cast(TEXT)),
    )
    log_order = F.struct("commit_version", "line_no", "is_live")
    return (
        parse_actions(log, "add", "remove")
        .select(*TABLE_KEY, "commit_version", "line_no", F.inline(file_states))
        .filter(F.col("path").isNotNull())
        .groupBy(*TABLE_KEY, "path")
        .agg(F.max_by(F.struct("is_live", "size", "stats"), log_order).alias("last"))
        .select(*TABLE_KEY, "path", "last.*")
    )


def summarize_storage_usage(log: DataFrame) -> DataFrame:
    """Return each table's live file, byte and row counts, and its removed file and byte counts.

    All metrics are null for this library's own tables, whose commits do not log their files.
    """
    files = parse_objects(
        latest_file_states(log), F.col("stats"), record(numRecords=TEXT), "stats"
    )
    files = files.select(
        *TABLE_KEY,
        "is_live",
        "size",
        parse_integer(F.col("stats.numRecords")).alias("rows"),
    )
    is_live = F.col("is_live")
    size = F.col("size")
    row_count = F.col("rows")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    metrics = {
        "live_files": F.count_if(is_live),
        "live_bytes": sum_if(is_live, size),
        "live_rows": sum_if(is_live, row_count),
        "files_without_stats": F.count_if(is_live & row_count.isNull()),
        "removed_files": F.count_if(~is_live),
        "removed_bytes": sum_if(~is_live, size),
    }
    return (
        files.unionByName(
            parse_actions(log, "contents").select(*TABLE_KEY, "contents"),
            allowMissingColumns=True,
        )
        .groupBy(*TABLE_KEY)
        .agg(
            *(
                null_unless_files_logged(metric).alias(name)
                for name, metric in metrics.items()
            )
        )
    )


def column_stats(log: DataFrame) -> DataFrame:
    """Aggregate null counts and numeric ranges per column, over the live files that have statistics for it."""
    files = parse_objects(
        latest_file_states(log).filter("is_live"),
        F.col("stats"),
        _COLUMN_STATS,
        "stats",
    )

    def get_numeric_bound(bounds_col: str) -> Column:
        bound = F.try_element_at(bounds_col, F.col("column_name"))
        return F.when(
            F.schema_of_variant(bound).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
            bound.try_cast("double"),
        )

    return (
        files.select(
            *TABLE_KEY,
            "stats",
            F.explode("stats.nullCount").alias("column_name", "nulls"),
        )
        .groupBy(*TABLE_KEY, "column_name")
        .agg(
            F.count("*").alias("files"),
            F.sum(parse_integer(F.col("nulls"))).alias("null_count"),
            F.min(get_numeric_bound("stats.minValues")).alias("min_value"),
            F.max(get_numeric_bound("stats.maxValues")).alias("max_value"),
        )
    )


def table_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's size and the storage still used by its overwritten files."""
    return summarize_storage_usage(read_commit_log(spark, data_dir))


def logged_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each table's current version using logged file statistics."""
    return column_stats(read_commit_log(spark, data_dir))
