"""Customer reports: profiles, sales by city, RFM scores and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import calendar_months_between, utc_day, utc_month
from strata.functions.money import TOTAL, total
from strata.layers.current import (
    CurrentView,
    filter_valid_dates,
    order_totals,
    filter_orders_with_lines,
)
from strata.operators.joins import lookup_join
from strata.operators.running import with_quantile_scores


def build_customer_profiles(priced_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's details, order count, revenue and top category by line count."""
    # Grouping sets compute customer totals and per-category line counts in a single pass.
    is_total_row = F.col("overall")
    grouping_sets = [["customer_id"], ["customer_id", "category"]]
    summaries = priced_lines.groupingSets(grouping_sets, "customer_id", "category").agg(
        (F.grouping("category") == 1).alias("overall"),
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("total_orders"),
        total("amount").alias("total_revenue"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )
    metric_columns = (
        "total_orders",
        "total_revenue",
        "first_order_at",
        "last_order_at",
    )
    category_sort_key = F.when(
        F.isnotnull("category"), F.struct(-F.col("lines"), "category")
    )
    customer_metrics = summaries.groupBy("customer_id").agg(
        *(
            F.max(F.when(is_total_row, F.col(name))).alias(name)
            for name in metric_columns
        ),
        F.min_by("category", category_sort_key).alias("top_category"),
    )
    details = customers.select("customer_id", "full_name", "city", "is_valid_email")
    return details.join(customer_metrics, "customer_id", "left").fillna(
        {"total_orders": 0}
    )


def sales_by_city(priced_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue by city and category. Unknown customers are grouped under a null city."""
    # Each order has one customer and each customer one city, so per-customer counts sum to per-city counts.
    per_customer = priced_lines.groupBy("customer_id", "category").agg(
        F.count_distinct("order_id").alias("orders"), total("amount").alias("revenue")
    )
    return (
        lookup_join(
            per_customer, customers.select("customer_id", "city"), "customer_id"
        )
        .groupBy("city", "category")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("orders").alias("total_orders"),
            total("revenue").alias("total_revenue"),
        )
    )


def compute_rfm_metrics(priced_lines: DataFrame, as_of: Column) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``spend`` per customer from orders before the ``as_of`` date."""
    return (
        order_totals(priced_lines.filter(utc_day("order_date") < as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(as_of, utc_day(F.max("order_date"))).alias("recency_days"),
            F.count("*").alias("frequency"),
            F.coalesce(total("value"), F.lit(0).cast(TOTAL)).alias("spend"),
        )
    )


def retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention rate per cohort, defined by month of first purchase."""
    active_months = (
        filter_valid_dates(filter_orders_with_lines(orders))
        .select("customer_id", utc_month("order_date").alias("month"))
        .distinct()
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("month", "cohort_month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per known customer with cleaned details, order history and top category."""
    view = CurrentView(spark, data_dir)
    return build_customer_profiles(view.priced_lines, view.customers)


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyers, orders and revenue by customer city and product category."""
    view = CurrentView(spark, data_dir)
    return sales_by_city(view.priced_lines, view.customers)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend, as of the latest pull."""
    view = CurrentView(spark, data_dir)
    score_metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend"),
    }
    return with_quantile_scores(
        compute_rfm_metrics(view.priced_lines, view.today), score_metrics, levels=5
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each first-purchase cohort that orders again in each later month."""
    return retention(CurrentView(spark, data_dir).orders)
