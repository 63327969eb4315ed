"""Price changes between pulls and their impact on sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_day
from strata.functions.money import ratio
from strata.layers.current import CurrentView, filter_valid_dates, products_by_pull
from strata.operators.joins import lookup_join
from strata.sources.scratch import materialize

# The effect of a smaller price change is indistinguishable from noise in daily sales.
MIN_PRICE_CHANGE_PERCENT = 5
IMPACT_WINDOW_DAYS = 28


def find_price_changes(prices: DataFrame, min_percent: int) -> DataFrame:
    """Find pull-to-pull changes of at least ``min_percent``, given one positive price per product and pull."""
    product_window = Window.partitionBy("product_id").orderBy("pulled_at")
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    return (
        prices.select(
            "product_id",
            "pulled_at",
            F.lag("pulled_at").over(product_window).alias("previous_pulled_at"),
            F.lag("price").over(product_window).alias("old_price"),
            F.col("price").alias("new_price"),
        )
        .filter(F.abs(new_price - old_price) * 100 >= old_price * min_percent)
        .withColumn("direction", F.when(new_price > old_price, "up").otherwise("down"))
    )


def measure_sales_impact(
    price_changes: DataFrame,
    lines: DataFrame,
    today: Column,
    window_days: int = IMPACT_WINDOW_DAYS,
) -> DataFrame:
    """Add the units sold in the ``window_days`` before and after each change from ``find_price_changes``.

    The day of the change belongs to the after period. Only days before ``today`` are fully observed.
    ``days_before`` and ``days_after`` count those days, and units are null for a period without any.

    ``share_factor`` is the product's share of the shop's units after the change divided by its share before,
    which controls for seasonality and growth. ``elasticity`` is ``log(share_factor) / log(new_price / old_price)``.
    Product returns are excluded from sales, and both metrics are null when there are no sales to compare.
    """
    product_sales = materialize(
        filter_valid_dates(lines)
        .filter(F.col("quantity") > 0)
        .groupBy("product_id", utc_day("order_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    shop_sales = product_sales.groupBy("day").agg(F.sum("units").alias("shop_units"))

    # Explode the days around each change to allow an equi-join, in which even a best-seller has one row per day.
    offsets = F.explode(F.sequence(F.lit(-window_days), F.lit(window_days - 1)))
    date_spine = price_changes.withColumn("offset", offsets).withColumn(
        "day", F.date_add(utc_day("pulled_at"), F.col("offset"))
    )

    def sum_units(units_col: str, in_period: Column) -> Column:
        return F.sum(F.when(in_period, F.zeroifnull(units_col)))

    def compute_share(in_period: Column) -> Column:
        return ratio(sum_units("units", in_period), sum_units("shop_units", in_period))

    is_observed = F.col("day") < today
    is_before = is_observed & (F.col("offset") < 0)
    is_after = is_observed & (F.col("offset") >= 0)
    return (
        lookup_join(
            lookup_join(date_spine, product_sales, ["product_id", "day"]),
            shop_sales,
            "day",
        )
        .groupBy(*price_changes.columns)
        .agg(
            F.count_if(is_before).alias("days_before"),
            F.count_if(is_after).alias("days_after"),
            sum_units("units", is_before).alias("units_before"),
            sum_units("units", is_after).alias("units_after"),
            ratio(compute_share(is_after), compute_share(is_before)).alias(
                "share_factor"
            ),
        )
        .withColumn(
            "elasticity",
            ratio(
                F.log("share_factor"),
                F.log(ratio(F.col("new_price"), F.col("old_price"))),
            ),
        )
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each price change of 5% or more with up to four weeks of observed sales before and after it."""
    shop = CurrentView(spark, data_dir)
    prices = products_by_pull(shop.product_snapshots).filter(F.col("price") > 0)
    return measure_sales_impact(
        find_price_changes(prices, MIN_PRICE_CHANGE_PERCENT), shop.lines, shop.today
    )
