"""Product history (SCD Type 2) and order change data capture across pulls.

Each pull is deduplicated first, so the per-key history windows contain at most one row per pull.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_month
from strata.functions.money import TOTAL, add_known, total
from strata.layers.current import (
    CurrentView,
    filter_valid_dates,
    order_units,
    products_by_pull,
)
from strata.operators.joins import lookup_join
from strata.operators.versions import latest, build_pull_sequence
from strata.sources.datasets import read_snapshots
from strata.sources.lake import Lake
from strata.sources.scratch import materialize


def build_validity_periods(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse one row per key and pull into SCD Type 2 periods in which ``tracked_cols`` are unchanged."""
    key_window = Window.partitionBy(key).orderBy("pulled_at")
    values = F.struct(*tracked_cols)
    valid_to = F.lead("pulled_at").over(key_window)
    return (
        snapshots.withColumn(
            "repeats", F.lag(values).over(key_window).eqNullSafe(values)
        )
        .filter(~F.col("repeats"))
        .select(
            key,
            F.row_number().over(key_window).alias("version_no"),
            *tracked_cols,
            F.col("pulled_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def order_changes(snapshots: DataFrame) -> DataFrame:
    """Return the orders inserted, updated or deleted in each pull, relative to the previous pull."""
    order_window = Window.partitionBy("id").orderBy("pulled_at")
    values = F.struct("user_id", "order_date", "products")
    orders_by_pull = (
        latest(snapshots, "id", "pulled_at")
        .withColumn("units", order_units(F.col("products")))
        .select(
            F.col("id").alias("order_id"),
            "pulled_at",
            "units",
            F.lag("units").over(order_window).alias("last_units"),
            F.lag(values).over(order_window).eqNullSafe(values).alias("repeats"),
            F.lag("pulled_at").over(order_window).alias("last_seen"),
            F.lead("pulled_at").over(order_window).alias("next_seen"),
        )
    )

    def build_change(
        time_col: str, change_type: str, before_col: str | None, after_col: str | None
    ) -> Column:
        units = [
            F.col(name) if name else F.lit(None).cast("bigint")
            for name in (before_col, after_col)
        ]
        fields = (F.col(time_col), F.lit(change_type), *units)
        names = ("pulled_at", "change_type", "units_before", "units_after")
        return F.struct(*(field.alias(name) for field, name in zip(fields, names)))

    is_inserted = F.isnull("last_seen") | (F.col("last_seen") != F.col("previous_pull"))
    is_deleted_in_next_pull = ~F.equal_null("next_seen", "next_pull")
    changes = F.array(
        F.when(is_inserted, build_change("pulled_at", "insert", None, "units")).when(
            ~F.col("repeats"),
            build_change("pulled_at", "update", "last_units", "units"),
        ),
        F.when(
            is_deleted_in_next_pull, build_change("next_pull", "delete", "units", None)
        ),
    )
    return (
        lookup_join(
            orders_by_pull, materialize(build_pull_sequence(snapshots)), "pulled_at"
        )
        .select("order_id", F.inline(changes))
        .filter(F.col("change_type").isNotNull())
    )


def compare_historical_and_current_revenue(
    lines: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return units per product and month, with revenue at the order-time price and at the latest price.

    ``prices`` is the output of ``build_validity_periods`` for ``price``. An order line is joined only to periods
    that start in the same month. A line that precedes all of them uses the month's opening price, and a line
    that precedes the product's first period uses that period's price.
    """
    month_key = ["product_id", "month_start"]
    price_changes = prices.select(
        "product_id",
        utc_month("valid_from").alias("month_start"),
        "valid_from",
        "valid_to",
        "price",
    )
    order_date = F.col("order_date")
    quantity = F.col("quantity")
    in_period = (order_date >= F.col("valid_from")) & (
        F.isnull("valid_to") | (order_date < F.col("valid_to"))
    )
    sales = (
        lookup_join(
            filter_valid_dates(lines).withColumn("month_start", utc_month(order_date)),
            price_changes,
            month_key,
            where=in_period,
        )
        .groupBy(*month_key)
        .agg(
            F.sum(quantity).alias("units"),
            total(quantity * F.col("price")).alias("revenue_after_change"),
            F.sum(F.when(F.isnull("valid_from"), quantity)).alias("units_at_opening"),
        )
    )

    # Each month's sales row sorts before its price changes, so the latest preceding change is the opening price.
    product_window = Window.partitionBy("product_id")
    running_window = product_window.orderBy(
        "month_start", F.asc_nulls_first("valid_from")
    )
    change = F.when(F.isnotnull("valid_from"), F.struct("valid_from", "price"))
    opening_price = F.coalesce(
        F.max(change).over(running_window), F.min(change).over(product_window)
    )["price"]
    latest_price = F.max(change).over(product_window)["price"]
    historical_revenue = add_known(
        F.col("revenue_after_change"),
        F.col("units_at_opening") * F.col("opening_price"),
    )
    return (
        sales.unionByName(price_changes, allowMissingColumns=True)
        .withColumns({"opening_price": opening_price, "latest_price": latest_price})
        .filter(F.isnull("valid_from"))
        .select(
            *month_key,
            "units",
            historical_revenue.cast(TOTAL).alias("revenue_then"),
            (F.col("units") * F.col("latest_price")).cast(TOTAL).alias("revenue_now"),
        )
    )


def product_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each product's title, category and price."""
    snapshots = products_by_pull(read_snapshots(spark, data_dir, "products"))
    table = Lake(spark, lake_dir).table("history/products")
    table.overwrite(
        build_validity_periods(snapshots, "product_id", ["title", "category", "price"])
    )
    return table.read()


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive order inserts, updates and deletes from successive full snapshots."""
    return order_changes(read_snapshots(spark, data_dir, "orders"))


def revenue_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales per product at the price known at order time and at the latest price."""
    shop = CurrentView(spark, data_dir)
    prices = build_validity_periods(
        products_by_pull(shop.product_snapshots), "product_id", ["price"]
    )
    return compare_historical_and_current_revenue(shop.lines, materialize(prices))
