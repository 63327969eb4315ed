"""Incremental revenue aggregates over the order stream, replacing hourly recomputation of the gold layer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_day
from strata.layers.current import (
    CurrentView,
    filter_valid_dates,
    order_lines,
    price_lines,
)
from strata.operators.diff import diff
from strata.operators.joins import lookup_join
from strata.sources.datasets import stream_snapshots
from strata.sources.lake import Lake
from strata.sources.scratch import materialize
from strata.sources.tables import Batch
from strata.streaming.ledger import KeepPolicy, OrderLedger
from strata.streaming.loads import consume_stream
from strata.streaming.totals import IncrementalAggregate

# Writer ID for repricing commits to the totals table. The price list version serves as the batch ID.
_REPRICING_ID = "price_list"


def update_customer_revenue(
    lake: Lake, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Apply a stream of order snapshots to ``live/customer_revenue`` and return that table.

    A newer order version retracts the previous one's contribution, even if the customer changed, and a
    late-arriving older version is ignored. ``products`` has one row per product and supplies prices for all orders.
    """

    def prepare_lines(lines: DataFrame) -> DataFrame:
        return lines.withColumn("opens_order", (F.col("line_no") == 1).cast("int"))

    sums = {
        "total_orders": "opens_order",
        "total_items": "quantity",
        "total_revenue": "amount",
    }
    totals = IncrementalAggregate(
        lake.table("live/customer_revenue"),
        keys=["customer_id"],
        count="lines",
        sums=sums,
    )
    _update_sales_totals(
        lake, "customer_revenue", orders, products, "latest", prepare_lines, totals
    )
    return totals.read().drop("lines")


def update_daily_category_sales(
    lake: Lake, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Apply a stream of order snapshots to ``live/daily_category_sales`` and return that table.

    The first version of each order is counted on its order date, however late it arrives. ``products`` has one
    row per product and supplies prices and categories for all orders.
    """

    def prepare_lines(lines: DataFrame) -> DataFrame:
        return filter_valid_dates(lines).withColumn("sales_day", utc_day("order_date"))

    keys = ["sales_day", "category"]
    sums = {"units": "quantity", "total_revenue": "amount"}
    totals = IncrementalAggregate(
        lake.table("live/daily_category_sales"), keys, count="line_count", sums=sums
    )
    _update_sales_totals(
        lake, "daily_category_sales", orders, products, "first", prepare_lines, totals
    )
    return totals.read()


def _update_sales_totals(
    lake: Lake,
    name: str,
    orders: DataFrame,
    products: DataFrame,
    keep: KeepPolicy,
    prepare_lines: Callable[[DataFrame], DataFrame],
    totals: IncrementalAggregate,
) -> None:
    """Aggregate new orders using the last applied price list, then reprice the totals at current prices.

    Repricing last ensures that a micro-batch retried after a crash sees the same prices.
    """
    ledger = OrderLedger(lake.table(f"state/{name}"), keep, _filter_valid_lines)
    price_table = lake.table(f"state/{name}_prices")
    current_prices = products.select("product_id", "category", "price")
    is_first_run = not price_table.exists()
    if is_first_run:
        price_table.overwrite(current_prices)
    applied_prices = price_table.read(totals.table.last_batch(_REPRICING_ID) or 0)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        changes = ledger.compare(batch_df)
        totals.add(
            prepare_lines(price_lines(order_lines(changes.signed), applied_prices)),
            batch,
        )
        ledger.record(changes, batch)

    consume_stream(orders, lake.checkpoint(f"live/{name}"), process_batch)
    if is_first_run:
        return
    current_prices = materialize(current_prices)
    changed_products = diff(applied_prices, current_prices, ["product_id"])
    if not changed_products.isEmpty():
        price_table.overwrite(current_prices)
        lines = lookup_join(
            order_lines(ledger.table.read()),
            changed_products,
            "product_id",
            "left_semi",
        )
        retractions = price_lines(lines, applied_prices).withColumn("sign", F.lit(-1))
        additions = price_lines(lines, current_prices).withColumn("sign", F.lit(1))
        totals.add(
            prepare_lines(retractions.union(additions)),
            Batch(_REPRICING_ID, price_table.latest_version()),
        )


def _filter_valid_lines(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "products", F.filter("products", lambda line: line["product_id"].isNotNull())
    )


def stream_customer_revenue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the order snapshots into running totals per customer, which converge to the batch results."""
    orders = stream_snapshots(spark, data_dir, "orders")
    return update_customer_revenue(
        Lake(spark, lake_dir), orders, CurrentView(spark, data_dir).products
    )


def stream_daily_category_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the order snapshots into daily sales per category, using the first version of each order."""
    orders = stream_snapshots(spark, data_dir, "orders")
    return update_daily_category_sales(
        Lake(spark, lake_dir), orders, CurrentView(spark, data_dir).products
    )
