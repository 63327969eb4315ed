"""Gold layer: revenue by customer, product and category. Each table is overwritten in a single commit.

The three aggregations join each order line to every matching product row. On deduplicated input, this gives
actual revenue. On the append-only silver tables, which hold one copy of a record per pull, k pulls count every
sale k * k times. Those totals are reproduced exactly, but without the join fan-out: duplicate product rows
are pre-aggregated, so the cost is linear in k rather than quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from strata.concurrency import run_concurrently, small_task_session
from strata.functions.money import PRODUCT_REVENUE, total
from strata.layers import bronze, newest, silver
from strata.layers.current import (
    CurrentView,
    current_orders,
    current_products,
    order_lines,
)
from strata.operators.joins import lookup_join
from strata.operators.versions import get_latest_pull_time
from strata.schemas import ENTITIES, get_gold_table_path
from strata.sources.datasets import read_snapshots
from strata.sources.lake import Lake
from strata.streaming.loads import run_loads


def customer_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate distinct orders, items and revenue for each customer with order lines."""
    totals = _totals_with_duplicates(
        lines, products.groupBy("product_id"), "customer_id"
    )
    return totals.select(
        "customer_id",
        "total_orders",
        F.col("units").alias("total_items"),
        "total_revenue",
    )


def category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue, units and distinct orders by category. Unmatched products get a null category."""
    totals = _totals_with_duplicates(
        lines, products.groupBy("product_id", "category"), "category"
    )
    return totals.select(
        "category",
        "total_revenue",
        F.col("units").alias("total_units_sold"),
        "total_orders",
    )


def _totals_with_duplicates(
    lines: DataFrame, grouped_products: GroupedData, key: str
) -> DataFrame:
    product_totals = grouped_products.agg(
        F.count("*").alias("copies"), F.sum("price").alias("summed_price")
    )
    quantity = F.col("quantity")
    return (
        lookup_join(lines, product_totals, "product_id")
        .groupBy(key)
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum(quantity * F.coalesce("copies", F.lit(1))).alias("units"),
            total(quantity * F.col("summed_price")).alias("total_revenue"),
        )
    )


def units_per_product(lines: DataFrame) -> DataFrame:
    """Aggregate ``total_quantity_sold`` and distinct ``total_orders`` for each product with order lines."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        F.count_distinct("order_id").alias("total_orders"),
    )


def select_product_attributes(products: DataFrame) -> DataFrame:
    """Select the product columns included in the sales tables."""
    return products.select("product_id", "title", "category", "price")


def product_revenue() -> Column:
    """Return the product revenue expression: units sold times list price."""
    return (
        (F.col("total_quantity_sold") * F.col("price"))
        .cast(PRODUCT_REVENUE)
        .alias("total_revenue")
    )


def popular_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return units, orders and revenue per sold product: one row per match in ``products``, or one if unmatched."""
    sales = units_per_product(lines)
    # A left join would send all duplicates of a product to a single task.
    matched = lookup_join(
        select_product_attributes(products), sales, "product_id", "inner"
    )
    unmatched = lookup_join(
        sales, products.select("product_id").distinct(), "product_id", "left_anti"
    )
    return unmatched.unionByName(matched, allowMissingColumns=True).select(
        "*", product_revenue()
    )


def product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales and a ``status`` for every listed or sold product. Expects one row per product."""
    status = (
        F.when(F.col("total_orders").isNull(), "unsold")
        .when(F.col("listed"), "sold")
        .otherwise("unlisted")
    )
    return (
        select_product_attributes(products)
        .withColumn("listed", F.lit(True))
        .join(units_per_product(lines), "product_id", "full")
        .select(
            *select_product_attributes(products).columns,
            F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
            "total_quantity_sold",
            product_revenue(),
            status.alias("status"),
        )
    )


TABLE_BUILDERS = {
    "customer_revenue": customer_revenue,
    "popular_products": popular_products,
    "category_revenue": category_revenue,
}


def sort_gold_table(df: DataFrame) -> DataFrame:
    """Sort a gold table in descending order: product tables by units sold, the others by revenue.

    Tables are stored unsorted because files do not guarantee row order. With a ``limit``, this runs as a top-k.
    """
    measure = (
        "total_quantity_sold"
        if "total_quantity_sold" in df.columns
        else "total_revenue"
    )
    return df.orderBy(F.desc_nulls_last(measure), df.columns[0])


def publish(lake: Lake, name: str, df: DataFrame, dedupe: bool = True) -> DataFrame:
    """Overwrite the table at ``get_gold_table_path`` with ``df`` and return the new version."""
    table = lake.table(get_gold_table_path(name, dedupe))
    table.overwrite(df)
    return table.read()


def publish_all(lake: Lake, dedupe: bool) -> None:
    """Rebuild the three gold tables from silver, using only the latest record versions if ``dedupe`` is set."""
    if dedupe:
        run_loads(*(newest.load(lake, entity) for entity in ENTITIES))
        view = CurrentView(lake.spark, lake.folder.path)
        lines, products = view.lines, view.products
    else:
        lines, products = _read_silver(lake)
    run_concurrently(
        lake.spark,
        lambda name: publish(lake, name, TABLE_BUILDERS[name](lines, products), dedupe),
        TABLE_BUILDERS,
    )


def _read_silver(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Read order lines and products, including duplicates, in tasks small enough for the distinct order count."""

    def read_table(session: SparkSession, entity: str = "orders") -> DataFrame:
        return Lake(session, lake.folder.path).table(f"silver/{entity}").read()

    session = small_task_session(lake.spark, read_table)
    return read_table(session), read_table(session, "products")


def gold_customer_revenue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish revenue per customer from the append-only silver tables, without deduplicating snapshots."""
    return _publish_with_duplicates(spark, data_dir, lake_dir, "customer_revenue")


def gold_popular_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish sales per product from the append-only silver tables, without deduplicating snapshots."""
    return sort_gold_table(
        _publish_with_duplicates(spark, data_dir, lake_dir, "popular_products")
    )


def gold_category_revenue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish revenue per category from the append-only silver tables, without deduplicating snapshots."""
    return sort_gold_table(
        _publish_with_duplicates(spark, data_dir, lake_dir, "category_revenue")
    )


def _publish_with_duplicates(
    spark: SparkSession, data_dir: str, lake_dir: str | None, name: str
) -> DataFrame:
    lake = Lake(spark, lake_dir)

    def backfill_silver(entity: str) -> None:
        bronze_df = bronze.from_snapshots(
            read_snapshots(spark, data_dir, entity), entity
        )
        lake.backfill("silver", entity, silver.from_bronze(bronze_df, entity))

    run_concurrently(spark, backfill_silver, ["orders", "products"])
    return publish(lake, name, TABLE_BUILDERS[name](*_read_silver(lake)), dedupe=False)


def latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the latest version of each order. Repeated lines within an order are preserved."""
    return CurrentView(spark, data_dir).lines.select(
        "order_id",
        "line_no",
        "customer_id",
        "order_date",
        "product_id",
        "quantity",
        "pulled_at",
    )


def latest_customer_revenue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated revenue per customer. Repeated pulls of unchanged data do not affect the result."""
    view = CurrentView(spark, data_dir)
    return publish(
        Lake(spark, lake_dir),
        "customer_revenue",
        customer_revenue(view.lines, view.products),
    )


def latest_category_revenue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated revenue per category. Repeated pulls of unchanged data do not affect the result."""
    view = CurrentView(spark, data_dir)
    return publish(
        Lake(spark, lake_dir),
        "category_revenue",
        category_revenue(view.lines, view.products),
    )


def latest_product_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated sales per product, including unsold and unlisted products."""
    view = CurrentView(spark, data_dir)
    return publish(
        Lake(spark, lake_dir), "product_sales", product_sales(view.lines, view.products)
    )


def priced_order_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the current order lines with prices, partitioned by year and month for partition pruning."""
    partition_cols = ("order_year", "order_month")
    lines = silver.with_date_parts(CurrentView(spark, data_dir).priced_lines).select(
        *(
            "order_id",
            "line_no",
            "customer_id",
            "product_id",
            "quantity",
            "order_date",
            *partition_cols,
            "category",
            "price",
        ),
        F.col("amount").alias("line_total"),
    )
    table = Lake(spark, lake_dir).table(
        "gold/priced_order_lines", partition_by=partition_cols
    )
    # Rebalance so that small partitions are written as one file and large ones are split across tasks.
    table.overwrite(lines.hint("rebalance", *partition_cols))
    return table.read()


def gold_versioned_overwrite(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish customer revenue before and after the latest pull, and return both table versions."""
    view = CurrentView(spark, data_dir)
    table = Lake(spark, lake_dir).table(
        get_gold_table_path("customer_revenue", dedupe=True)
    )
    is_prior_pull = F.col("pulled_at") < get_latest_pull_time(view.order_snapshots)
    prior_lines = order_lines(
        current_orders(view.order_snapshots.filter(is_prior_pull))
    )
    table.overwrite(
        customer_revenue(
            prior_lines, current_products(view.product_snapshots.filter(is_prior_pull))
        )
    )
    table.overwrite(customer_revenue(view.lines, view.products))

    version = table.latest_version()
    versions_df = table.read(version - 1, with_version=True).union(
        table.read(version, with_version=True)
    )
    return versions_df.select(
        "table_version", *versions_df.drop("table_version").columns
    )
