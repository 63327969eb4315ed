"""Deduplication of record versions across repeated pulls."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION = ("pulled_at", "record_no")


def latest(rows: DataFrame, *key: str) -> DataFrame:
    """Return the latest row for each non-null key, by ``pulled_at`` and then ``record_no``."""
    return _deduplicate_by_key(rows, key, F.max_by)


def earliest(rows: DataFrame, *key: str) -> DataFrame:
    """Return the earliest row for each non-null key, by ``pulled_at`` and then ``record_no``."""
    return _deduplicate_by_key(rows, key, F.min_by)


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], agg_func: Callable[[str, Column], Column]
) -> DataFrame:
    # With partial aggregation, each task shuffles one row per key, however many duplicates it read.
    # Aggregating each column separately lets Spark prune unused columns from the scan.
    version = F.struct(*VERSION)
    agg_exprs = [
        agg_func(name, version).alias(name) for name in rows.columns if name not in key
    ]
    return drop_null_keys(rows, *key).groupBy(*key).agg(*agg_exprs)


def latest_parts(rows: DataFrame, key: str, part: str) -> DataFrame:
    """Return the latest version of records split into one row per ``part``, deduplicating replayed parts."""
    # Spark also applies the rank limit before the shuffle, so each task shuffles one version per key.
    newest_first = Window.partitionBy(key).orderBy(*map(F.desc, VERSION))
    ranked = drop_null_keys(rows, key).withColumn("_rank", F.rank().over(newest_first))
    return ranked.filter(F.col("_rank") == 1).drop("_rank").dropDuplicates([key, part])


def drop_null_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Drop rows in which any key column is null."""
    for name in key:
        rows = rows.filter(F.col(name).isNotNull())
    return rows


def get_latest_pull_time(snapshots: DataFrame) -> Column:
    """Return the maximum ``pulled_at`` as a literal, enabling predicate pushdown. Triggers a Spark job."""
    return _collect_timestamp_literal(snapshots, F.max("pulled_at"))


def get_earliest_pull_time(snapshots: DataFrame) -> Column:
    """Return the minimum ``pulled_at`` as a literal, enabling predicate pushdown. Triggers a Spark job."""
    return _collect_timestamp_literal(snapshots, F.min("pulled_at"))


def _collect_timestamp_literal(rows: DataFrame, agg_expr: Column) -> Column:
    # Collect epoch microseconds, since a naive Python datetime is ambiguous when daylight saving time ends.
    micros = rows.agg(F.unix_micros(agg_expr)).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def split_at_latest_pull(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``snapshots`` into rows from earlier pulls and rows from the latest pull."""
    latest_pull = get_latest_pull_time(snapshots)
    return snapshots.filter(F.col("pulled_at") < latest_pull), snapshots.filter(
        F.col("pulled_at") == latest_pull
    )


def build_pull_sequence(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Return each distinct ``pulled_at`` with its ``previous_pull`` and ``next_pull``, within ``group_cols``."""
    # Each window partition has one row per pull, which is under ten thousand a year on an hourly schedule.
    pull_window = Window.partitionBy(*group_cols).orderBy("pulled_at")
    return (
        rows.select(*group_cols, "pulled_at")
        .distinct()
        .withColumn("previous_pull", F.lag("pulled_at").over(pull_window))
        .withColumn("next_pull", F.lead("pulled_at").over(pull_window))
    )
