"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``facts``, which may be skewed, to a dimension with few rows per join key.

    No broadcast is forced: Spark broadcasts ``dimension`` if it is small enough, and otherwise AQE splits
    the skewed partitions of ``facts`` at run time. AQE only does so when both sides are read directly from
    a shuffle, which is not the case for a dimension that was just grouped by the join key. Null-safe
    equality forces that shuffle on each side; it also means that null keys match each other.
    """
    key_aliases = {
        name: f"_other_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return facts.join(dimension.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join with ``df``, so neither side is broadcast through the driver.

    Spark estimates size from compressed files and ignores the rows that ``explode`` adds, so it may otherwise
    broadcast millions of rows.
    """
    return df.hint("merge")


def join_next(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Forward as-of join: match each left row to the earliest right row with the same key at or after its time.

    Unmatched left rows get nulls. To avoid a per-key cross product or sorting a whole key in one task, rows
    are matched within time buckets. Matches in later buckets come from a summary with one row per key
    and bucket.
    """
    right_cols = [
        right_time,
        *(name for name in right.columns if name not in (*on, right_time)),
    ]
    left_events = left.select(
        *on, F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_left")
    )
    right_events = right.filter(F.col(right_time).isNotNull()).select(
        *on, F.col(right_time).alias("_time"), F.struct(*right_cols).alias("_offer")
    )
    events = left_events.unionByName(right_events, allowMissingColumns=True).withColumn(
        "_bucket", F.floor(F.unix_seconds("_time") / bucket_seconds)
    )
    timestamped = events.filter(F.col("_time").isNotNull())

    later_buckets = (
        Window.partitionBy(*on)
        .orderBy(F.desc("_bucket"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_lookahead = (
        timestamped.groupBy(*on, "_bucket")
        .agg(F.min("_offer").alias("_offer"))
        .withColumn("_offer", F.min("_offer").over(later_buckets))
    )
    backfill_window = Window.partitionBy(*on, "_bucket").orderBy(
        F.desc_nulls_first("_time")
    )
    matched = (
        timestamped.unionByName(bucket_lookahead, allowMissingColumns=True)
        .withColumn("_offer", F.min("_offer").over(backfill_window))
        .filter(F.col("_left").isNotNull())
    )
    return matched.unionByName(events.filter(F.col("_time").isNull())).select(
        "_left.*", "_offer.*"
    )
