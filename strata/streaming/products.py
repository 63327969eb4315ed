"""Streaming product jobs: the current catalog and price change alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.changes.prices import find_price_changes
from strata.functions.dates import utc_day
from strata.layers.bronze import flatten_products
from strata.layers.silver import clean_products
from strata.operators.versions import VERSION, latest, get_earliest_pull_time
from strata.sources.datasets import stream_snapshots
from strata.sources.lake import Lake
from strata.sources.scratch import materialize
from strata.sources.tables import Batch
from strata.streaming.loads import consume_stream

ALERT_PERCENT = 20


def update_catalog(lake: Lake, products: DataFrame) -> DataFrame:
    """Upsert a stream of product snapshots into ``live/product_catalog`` and return that table.

    Each product takes the values from its latest pull, regardless of arrival order.
    """
    attributes = F.struct("title", "category", "price", "rating_rate")
    catalog = (
        clean_products(flatten_products(products))
        .groupBy("product_id")
        .agg(
            F.max_by(attributes, F.struct(*VERSION)).alias("newest"),
            F.min("pulled_at").alias("first_seen_at"),
            F.max("pulled_at").alias("last_seen_at"),
            F.count("*").alias("copies"),
        )
        .select("product_id", "newest.*", "first_seen_at", "last_seen_at", "copies")
    )
    table_name = "live/product_catalog"
    table = lake.table(table_name)
    table.create_if_missing(catalog.schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize(batch_df, lake.spark)
        table.merge(batch_df, batch_df.select("product_id"), batch)

    consume_stream(
        catalog, lake.checkpoint(table_name), process_batch, output_mode="update"
    )
    return table.read()


def update_price_alerts(
    lake: Lake, products: DataFrame, percent: int = ALERT_PERCENT
) -> DataFrame:
    """Apply a stream of product snapshots to ``live/price_alerts`` and return that table.

    Alerts are recomputed from each micro-batch's earliest pull onwards, so a late pull can add or retract
    alerts. Only late pulls scan older price history; in-order pulls just need each product's last price.
    """
    table_name = "live/price_alerts"
    alerts = lake.table(table_name)
    last_prices = lake.table("state/last_prices")
    history = lake.table("state/price_history", partition_by=["pull_day"])

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = latest(batch_df, "product_id", "pulled_at")
        last_prices.create_if_missing(batch_df.schema)
        alerts.create_if_missing(find_price_changes(batch_df, percent).schema)
        history.append(batch_df.withColumn("pull_day", utc_day("pulled_at")), batch)

        start_time = get_earliest_pull_time(batch_df)
        history_df = history.read()
        is_recent = F.col("pulled_at") >= start_time
        baseline_prices = last_prices.read()
        if not baseline_prices.filter(is_recent).isEmpty():
            baseline_prices = latest(
                _get_valid_prices(history_df.filter(~is_recent)), "product_id"
            )
        recent_prices = _get_valid_prices(
            history_df.filter((F.col("pull_day") >= utc_day(start_time)) & is_recent)
        )
        prices = materialize(baseline_prices.unionByName(recent_prices))

        affected_pulls = alerts.read().filter(is_recent).select("pulled_at").distinct()
        alerts.merge(find_price_changes(prices, percent), affected_pulls, batch)
        last_prices.overwrite(latest(prices, "product_id"), batch)

    prices = clean_products(flatten_products(products)).select(
        "product_id", *VERSION, "price"
    )
    consume_stream(prices, lake.checkpoint(table_name), process_batch)
    return alerts.read()


def _get_valid_prices(history_df: DataFrame) -> DataFrame:
    """Return the latest price per product and pull, if it is positive. A pull may span micro-batches."""
    return latest(history_df.drop("pull_day"), "product_id", "pulled_at").filter(
        F.col("price") > 0
    )


def stream_product_catalog(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the product snapshots into a catalog with one row per product."""
    return update_catalog(
        Lake(spark, lake_dir), stream_snapshots(spark, data_dir, "products")
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the product snapshots and alert on price changes of 20% or more."""
    return update_price_alerts(
        Lake(spark, lake_dir), stream_snapshots(spark, data_dir, "products")
    )
