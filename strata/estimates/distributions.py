"""Approximate order value percentiles and heavy-hitter keys in order lines."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_month
from strata.layers.current import (
    CurrentView,
    filter_valid_dates,
    unpivot_line_keys,
    order_totals,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_MIN_SHARE = Fraction(1, 200)


def order_value_quantiles(priced_lines: DataFrame) -> DataFrame:
    """Return the monthly count and approximate ``QUANTILES`` of non-null order values."""
    percentiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        order_totals(filter_valid_dates(priced_lines))
        .filter(F.isnotnull("value"))
        .groupBy(utc_month("order_date").alias("month_start"))
        .agg(
            F.count("*").alias("total_orders"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    lines: DataFrame, min_share: Fraction = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the customers and products that account for at least ``min_share`` of the lines.

    The first pass builds a frequent-items summary, which has no false negatives. The second pass counts
    only those candidate keys, so the long tail is never shuffled.
    """
    # The summary uses 2 / min_share counters per column, regardless of key cardinality.
    customer_ids, product_ids = lines.freqItems(
        ["customer_id", "product_id"], float(min_share / 2)
    ).first()
    candidates = {"customer_id": customer_ids, "product_id": product_ids}
    masked = lines.select(
        *(
            F.when(F.col(key).isin(ids), F.col(key)).alias(key)
            for key, ids in candidates.items()
        )
    )
    counts = (
        unpivot_line_keys(masked)
        .groupBy("entity", "key_id")
        .agg(F.count("*").alias("approx_lines"))
    )
    counts = counts.withColumn(
        "total_lines", F.sum("approx_lines").over(Window.partitionBy("entity"))
    )
    is_heavy_hitter = (
        F.col("approx_lines") * min_share.denominator
        >= F.col("total_lines") * min_share.numerator
    )
    return counts.filter(F.isnotnull("key_id") & is_heavy_hitter)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each month."""
    return order_value_quantiles(CurrentView(spark, data_dir).priced_lines)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys, such as guest accounts and best-sellers, that account for at least 0.5% of all appended lines."""
    return find_heavy_hitters(CurrentView(spark, data_dir).appended_lines)
