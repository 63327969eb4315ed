"""Sales reports by calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import calendar_months_between, utc_month
from strata.functions.money import TOTAL, ratio, total
from strata.layers.current import CurrentView, filter_valid_dates, order_totals
from strata.layers.silver import DATE_PARTS, with_date_parts


def calendar_rollup(priced_lines: DataFrame) -> DataFrame:
    """Roll up orders, buyers, items and revenue at each ``grain``: day, month, year and all.

    Orders without a date form a separate period at every grain, so each grain sums to the same totals.
    """
    by_year, by_month, by_day = (F.grouping(name) == 0 for name in DATE_PARTS)
    grain = (
        F.when(by_day, "day")
        .when(by_month, "month")
        .when(by_year, "year")
        .otherwise("all")
    )
    periods = (
        with_date_parts(order_totals(priced_lines))
        .rollup(*DATE_PARTS)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("total_orders"),
            F.count_distinct("customer_id").alias("buyers"),
            F.sum("units").alias("total_items"),
            total("value").alias("total_revenue"),
        )
    )
    return periods.select("grain", *periods.drop("grain").columns)


def monthly_growth(priced_lines: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with the previous calendar month's revenue, growth and YTD total."""
    monthly_revenue = (
        filter_valid_dates(priced_lines)
        .groupBy("category", utc_month("order_date").alias("month_start"))
        .agg(total("amount").alias("total_revenue"))
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )
    is_consecutive = (
        calendar_months_between(
            "month_start", F.lag("month_start").over(category_window)
        )
        == 1
    )
    previous_revenue = F.col("previous_revenue")
    return (
        monthly_revenue.withColumn(
            "previous_revenue",
            F.when(is_consecutive, F.lag("total_revenue").over(category_window)),
        )
        .withColumn(
            "growth_factor",
            F.when(
                previous_revenue > 0, ratio(F.col("total_revenue"), previous_revenue)
            ),
        )
        .withColumn("ytd_revenue", F.sum("total_revenue").over(ytd_window).cast(TOTAL))
    )


def calendar_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, buyers, items and revenue by day, month, year and overall, in one table."""
    return calendar_rollup(CurrentView(spark, data_dir).priced_lines)


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per category with month-over-month growth and the year-to-date total."""
    return monthly_growth(CurrentView(spark, data_dir).priced_lines)
