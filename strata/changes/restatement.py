"""Restate daily revenue to account for late-arriving and amended orders.

The table has one row per day that has order lines. A restatement commits both unchanged and changed days as a new
version, so all previously published values remain readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.changes.merges import synchronize
from strata.functions.dates import utc_day
from strata.functions.money import total
from strata.layers.current import (
    CurrentView,
    current_orders,
    filter_valid_dates,
    order_lines,
    price_lines,
)
from strata.operators.versions import split_at_latest_pull
from strata.sources.lake import Lake


def daily_revenue(priced_lines: DataFrame) -> DataFrame:
    """Aggregate units and revenue by UTC order date."""
    return (
        filter_valid_dates(priced_lines)
        .groupBy(utc_day("order_date").alias("sales_day"))
        .agg(F.sum("quantity").alias("units"), total("amount").alias("revenue"))
    )


def daily_revenue_restatement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Restate the changed days in the daily revenue table, and return each day's old and new values.

    The first run initializes the table from the earlier pulls at current prices, so that only late-arriving,
    amended and redated orders in the latest pull cause a restatement.
    """
    shop = CurrentView(spark, data_dir)
    table = Lake(spark, lake_dir).table("history/daily_revenue")
    if not table.exists():
        earlier_pulls, _ = split_at_latest_pull(shop.order_snapshots)
        table.overwrite(
            daily_revenue(
                price_lines(order_lines(current_orders(earlier_pulls)), shop.products)
            )
        )

    def read_metrics(prefix: str) -> DataFrame:
        return table.read().toDF("sales_day", f"{prefix}_units", f"{prefix}_revenue")

    old_metrics = read_metrics("old")
    synchronize(table, daily_revenue(shop.priced_lines), ["sales_day"])
    is_unchanged = F.equal_null("old_units", "new_units") & F.equal_null(
        "old_revenue", "new_revenue"
    )
    return old_metrics.join(read_metrics("new"), "sales_day", "full").withColumn(
        "restated", ~is_unchanged
    )
