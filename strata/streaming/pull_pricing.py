"""Point-in-time revenue per snapshot: the order stream joined to products from the same pull.

A stream-stream outer join would need a watermark, which drops late pulls and withholds the last pull's
unmatched lines. It would also skew state by keeping every line of a best-seller in one partition. Instead,
both streams are pre-aggregated per pull and product, and the partial sums are joined from a state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_day
from strata.functions.money import total
from strata.layers.bronze import flatten_products
from strata.layers.current import normalize_orders, order_lines
from strata.layers.silver import clean_products
from strata.operators.joins import lookup_join
from strata.operators.versions import get_earliest_pull_time
from strata.sources.datasets import stream_snapshots
from strata.sources.lake import Lake
from strata.sources.scratch import materialize
from strata.sources.tables import Batch
from strata.streaming.loads import consume_stream

_JOIN_KEYS = ("pulled_at", "product_id")


def update_pull_revenue(
    lake: Lake, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Apply streams of order and product snapshots to ``live/pull_revenue`` and return that table.

    A line counts as unmatched until its product arrives for the same pull. Neither side is deduplicated. A new
    checkpoint replays all pulls, so partial sums from earlier query IDs are ignored.
    """
    table_name = "live/pull_revenue"
    table = lake.table(table_name)
    state_table = lake.table("state/pull_sums", partition_by=["pull_day"])

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        sums = materialize(_aggregate_sums(batch_df), lake.spark)
        state_table.append(
            sums.withColumns(
                {"query_id": F.lit(batch.query_id), "pull_day": utc_day("pulled_at")}
            ),
            batch,
        )
        pulls = sums.select("pulled_at").distinct()
        query_sums = state_table.read().filter(F.col("query_id") == batch.query_id)
        recent_sums = query_sums.filter(
            F.col("pull_day") >= utc_day(get_earliest_pull_time(sums))
        )
        revenue = _revenue_per_pull(
            lookup_join(recent_sums, pulls, "pulled_at", "left_semi")
        )
        table.create_if_missing(revenue.schema)
        table.merge(revenue, pulls, batch)

    lines = order_lines(normalize_orders(orders)).select(
        *_JOIN_KEYS, "quantity", F.lit("orders").alias("entity")
    )
    prices = clean_products(flatten_products(products)).select(
        *_JOIN_KEYS, "category", "price", F.lit("products").alias("entity")
    )
    combined_stream = lines.unionByName(prices, allowMissingColumns=True).withColumn(
        "rows", F.lit(1)
    )
    consume_stream(combined_stream, lake.checkpoint(table_name), process_batch)
    return table.read()


def _aggregate_sums(df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("rows", "quantity", "price")]
    return df.groupBy("entity", *_JOIN_KEYS, "category").agg(*sum_exprs)


def _revenue_per_pull(sums: DataFrame) -> DataFrame:
    """Compute totals over all matching order line and product pairs by multiplying each side's sums."""
    order_sums = _aggregate_sums(sums.filter(F.col("entity") == "orders")).select(
        *_JOIN_KEYS, F.col("rows").alias("lines"), "quantity"
    )
    product_sums = _aggregate_sums(sums.filter(F.col("entity") == "products")).select(
        *_JOIN_KEYS, "category", "rows", "price"
    )
    line_count = F.col("lines")
    quantity = F.col("quantity")
    fanout = F.coalesce("rows", F.lit(1))
    return (
        lookup_join(order_sums, product_sums, _JOIN_KEYS)
        .groupBy("pulled_at", "category")
        .agg(
            F.sum(line_count * fanout).alias("pair_count"),
            F.sum(F.when(F.isnull("rows"), line_count).otherwise(0)).alias(
                "unmatched_lines"
            ),
            F.sum(quantity * fanout).alias("units"),
            total(quantity * F.col("price")).alias("total_revenue"),
        )
    )


def stream_same_pull_pricing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream orders and products into revenue per pull and category, using prices from the same pull."""
    orders = stream_snapshots(spark, data_dir, "orders")
    products = stream_snapshots(spark, data_dir, "products")
    return update_pull_revenue(Lake(spark, lake_dir), orders, products)
