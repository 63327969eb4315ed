"""Column profiles and data quality checks for each pull loaded into silver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.concurrency import small_task_session
from strata.layers.bronze import flatten_customers
from strata.layers.current import (
    CurrentView,
    normalize_orders,
    line_count,
    filter_orders_with_lines,
)
from strata.layers.silver import clean_customers
from strata.sources.scratch import materialize


def profile_columns(
    df: DataFrame, group_col: str, columns: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Compute row count, null count, exact distinct count, min and max of ``columns`` per ``group_col``.

    All ``columns`` must share a type. Each row is counted ``weight`` times. Pre-aggregating by value distributes
    large groups across all tasks.
    """
    value_count = F.col("rows")
    return (
        df.withColumn("rows", F.lit(1) if weight is None else weight)
        .unpivot([group_col, "rows"], list(columns), "column_name", "value")
        .groupBy(group_col, "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(group_col, "column_name")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), value_count).otherwise(0)).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def count_violations(
    df: DataFrame, group_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Count checked and failed rows per ``group_col`` and rule. ``rules`` maps names to failure conditions."""
    counts = df.groupBy(group_col).agg(
        F.count("*").alias("checked_rows"),
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    )
    results = counts.unpivot(
        [group_col, "checked_rows"], list(rules), "check_name", "failed_rows"
    )
    return results.select(group_col, "check_name", "checked_rows", "failed_rows")


def silver_orders_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the silver order lines of each pull. Dates are reported in epoch milliseconds."""
    view = CurrentView(
        small_task_session(
            spark, lambda session: CurrentView(session, data_dir).order_snapshots
        ),
        data_dir,
    )
    # Profile order-level columns once per order, weighted by its line count.
    orders = filter_orders_with_lines(
        normalize_orders(view.order_snapshots)
    ).withColumn("order_date", F.unix_millis("order_date"))
    order_profile = profile_columns(
        orders,
        "pulled_at",
        ["order_id", "customer_id", "order_date"],
        line_count(F.col("products")),
    )
    return materialize(
        order_profile.union(
            profile_columns(
                view.appended_lines, "pulled_at", ["product_id", "quantity"]
            )
        ),
        spark,
    )


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per pull, the data quality violations that silver accepts or masks with a default band."""
    view = CurrentView(spark, data_dir)
    line_rules = {
        "bad_date": F.isnull("order_date"),
        "bad_quantity": F.isnull("quantity") | (F.col("quantity") <= 0),
    }
    customer_rules = {
        "bad_email": ~F.col("is_valid_email").eqNullSafe(True),
        "no_full_name": F.isnull("full_name"),
    }
    product_rules = {
        "no_price": F.isnull("price"),
        "no_rating": F.isnull("rating_rate"),
        "no_category": F.isnull("category"),
    }
    checks = [
        (view.appended_lines, line_rules),
        (clean_customers(flatten_customers(view.customer_snapshots)), customer_rules),
        (view.appended_products, product_rules),
    ]
    return reduce(
        DataFrame.union,
        (count_violations(df, "pulled_at", rules) for df, rules in checks),
    )
