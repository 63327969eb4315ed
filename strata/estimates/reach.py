"""Approximate distinct counts of orders and buyers using HyperLogLog sketches.

Each task shuffles one sketch per group instead of raw ids. Longer periods merge the sketches of shorter ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_day, utc_month
from strata.layers.current import (
    CurrentView,
    filter_valid_dates,
    filter_orders_with_lines,
)
from strata.operators.joins import lookup_join

# 2^14 registers: 16 KB per sketch and a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_BITS = 14
ROLLING_DAYS = (1, 7, 30)


def category_reach(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders and buyers per category, for each month and for "all"."""
    monthly_sketches = (
        lookup_join(
            filter_valid_dates(lines),
            products.select("product_id", "category"),
            "product_id",
        )
        .groupBy("category", utc_month("order_date").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    periods = F.array(
        F.format_string("%04d-%02d", F.year("month"), F.month("month")), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            _estimate_distinct_count(F.col("orders")).alias("approx_orders"),
            _estimate_distinct_count(F.col("buyers")).alias("approx_buyers"),
        )
    )


def rolling_buyers(orders: DataFrame) -> DataFrame:
    """For each day with orders, return the order count and estimated distinct buyers per trailing window."""
    daily_sketches = (
        filter_valid_dates(filter_orders_with_lines(orders))
        .groupBy(utc_day("order_date").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    age = F.col("age")
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ROLLING_DAYS) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("sales_day"))
        .agg(
            F.sum(F.when(age == 0, F.col("orders"))).alias("total_orders"),
            *(
                _estimate_distinct_count(F.when(age < days, F.col("buyers"))).alias(
                    f"buyers_{days}d"
                )
                for days in ROLLING_DAYS
            ),
        )
        .filter(F.isnotnull("total_orders"))
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and buyers per category and month across all snapshots."""
    view = CurrentView(spark, data_dir)
    return category_reach(view.appended_lines, view.products)


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers for every day with orders."""
    return rolling_buyers(CurrentView(spark, data_dir).orders)
