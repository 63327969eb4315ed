"""Global ranks and running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.scratch import materialize


def running_totals(
    df: DataFrame, order_by: Sequence[Column], **measures: Column
) -> DataFrame:
    """Add the cumulative sum of each measure, including the current row. Use ``F.lit(1)`` for row numbers.

    ``order_by`` must have no ties and measures must not be null. Rows are range-partitioned, then each
    partition is summed independently and offset by the total of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to ensure both reads see the same partitioning.
    ranges_df = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {"_range": F.spark_partition_id(), **measures}
        )
    )

    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(name)
        for name in measures
    ]
    offsets = (
        ranges_df.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select("_range", F.struct(*offset_cols).alias("_start"))
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col("_start")[name] + F.sum(name).over(running_window)
        for name in measures
    }
    # Safe to broadcast: there is one offset row per shuffle partition, regardless of table size.
    return (
        ranges_df.join(F.broadcast(offsets), "_range")
        .withColumns(totals)
        .drop("_range", "_start")
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Score each non-null numeric metric from 1 to ``levels`` by the fraction of rows with a lower value.

    The scores are exact and, unlike with ``ntile``, equal values get equal scores. Only distinct values
    are ranked, and rows are then scored against each level's lower bound.
    """
    df = materialize(df)
    row_count = df.count()
    values = df.select(
        F.posexplode(F.array(*metrics.values())).alias("merit_no", "value")
    )
    frequencies = values.groupBy("merit_no", "value").count()
    ranked = running_totals(
        frequencies, [F.col("merit_no"), F.col("value")], so_far=F.col("count")
    )
    count_below = (
        F.col("so_far") - F.col("count") - F.col("merit_no").cast("bigint") * row_count
    )
    score = 1 + F.call_function("div", count_below * levels, F.lit(row_count))
    # Collects at most ``levels`` rows per metric to the driver.
    thresholds = ranked.groupBy("merit_no", score).agg(F.min("value")).collect()

    def score_metric(metric_idx: int, metric: Column) -> Column:
        result = F.lit(1)
        for _, level, lower_bound in sorted(
            row for row in thresholds if row["merit_no"] == metric_idx
        ):
            result = F.when(metric >= lower_bound, level).otherwise(result)
        return result

    return df.withColumns(
        {
            name: score_metric(idx, metric)
            for idx, (name, metric) in enumerate(metrics.items())
        }
    )
