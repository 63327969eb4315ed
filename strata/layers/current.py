"""Current-state view: the latest version of every record, cleaned with the silver rules.

Deduplication runs before filtering, so an older version never replaces a newer one that has no valid
lines. Records missing from later snapshots are retained.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import parse_instant, utc_day
from strata.functions.money import add_known, total
from strata.layers.bronze import flatten_customers, flatten_products
from strata.layers.silver import LINE_KEYS, clean_customers, clean_products
from strata.operators.joins import lookup_join
from strata.operators.versions import (
    VERSION,
    latest,
    get_latest_pull_time,
    drop_null_keys,
)
from strata.schemas import LATEST_TABLES
from strata.sources.datasets import read_snapshots
from strata.sources.lake import Lake


def normalize_orders(records: DataFrame) -> DataFrame:
    """Rename order columns to match silver and parse the date as a timestamp, leaving the lines nested."""
    renamed = records.withColumnsRenamed({"id": "order_id", "user_id": "customer_id"})
    return renamed.withColumn("order_date", parse_instant("order_date"))


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into lines and drop any with a null key. ``line_no`` is the 1-based position before filtering."""
    lines = orders.select("*", F.posexplode("products").alias("_position", "_line"))
    lines = lines.select("*", (F.col("_position") + 1).alias("line_no"), "_line.*")
    return drop_null_keys(lines, *LINE_KEYS).drop("products", "_position", "_line")


def unpivot_line_keys(lines: DataFrame) -> DataFrame:
    """Unpivot each line into two rows with ``entity`` and ``key_id``: one for its customer, one for its product."""
    keys = F.stack(
        F.lit(2), F.lit("customers"), "customer_id", F.lit("products"), "product_id"
    )
    return lines.select("*", keys.alias("entity", "key_id"))


def line_count(products: Column) -> Column:
    """Count the elements of an order's ``products`` array that have a non-null ``product_id``."""
    return F.coalesce(F.array_size(F.array_compact(products["product_id"])), F.lit(0))


def order_units(products: Column) -> Column:
    """Sum an order's quantities, including elements without a ``product_id``; null if there are no quantities."""
    return F.aggregate(products["quantity"], F.lit(None).cast("bigint"), add_known)


def filter_orders_with_lines(orders: DataFrame) -> DataFrame:
    """Keep the orders for which ``order_lines`` would return a row, for jobs that do not need to explode them."""
    return drop_null_keys(orders, "order_id", "customer_id").filter(
        line_count(F.col("products")) > 0
    )


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep the orders or lines whose ``order_date`` was parsed successfully."""
    return df.filter(F.col("order_date").isNotNull())


def current_orders(snapshots: DataFrame) -> DataFrame:
    """Return the latest version of each order, with the schema produced by ``normalize_orders``."""
    return normalize_orders(latest(snapshots, "id"))


def current_customers(snapshots: DataFrame) -> DataFrame:
    """Return the latest version of each customer, with the silver columns."""
    return clean_customers(latest(flatten_customers(snapshots), "customer_id"))


def current_products(snapshots: DataFrame) -> DataFrame:
    """Return the latest version of each product, with the silver columns."""
    return clean_products(latest(flatten_products(snapshots), "product_id"))


def products_by_pull(snapshots: DataFrame) -> DataFrame:
    """Return the last record of each product within each snapshot, with the silver columns."""
    return clean_products(
        latest(flatten_products(snapshots), "product_id", "pulled_at")
    )


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category``, ``price`` and ``amount``, all null for unknown products. Expects one row per product."""
    priced = lookup_join(
        lines, products.select("product_id", "category", "price"), "product_id"
    )
    return priced.withColumn("amount", F.col("quantity") * F.col("price"))


def order_totals(priced_lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order, with its customer, date, ``units`` and ``value``."""
    per_order = priced_lines.groupBy("order_id", "customer_id", "order_date")
    return per_order.agg(
        F.sum("quantity").alias("units"), total("amount").alias("value")
    )


class CurrentView:
    """Current-state view of the snapshot datasets in a data directory. Each dataset is opened lazily.

    The directory may also be a lake maintained by the hourly run, which stores the latest versions but no snapshots.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def order_snapshots(self) -> DataFrame:
        return read_snapshots(self._spark, self._data_dir, "orders")

    @cached_property
    def customer_snapshots(self) -> DataFrame:
        return read_snapshots(self._spark, self._data_dir, "customers")

    @cached_property
    def product_snapshots(self) -> DataFrame:
        return read_snapshots(self._spark, self._data_dir, "products")

    @cached_property
    def orders(self) -> DataFrame:
        if not self._is_lake:
            return current_orders(self.order_snapshots)
        sorted_lines = F.sort_array(
            F.collect_list(
                F.struct("line_no", F.struct("product_id", "quantity").alias("line"))
            )
        )
        by_order = self.lines.groupBy("order_id", "customer_id", "order_date", *VERSION)
        return by_order.agg(sorted_lines["line"].alias("products"))

    @cached_property
    def customers(self) -> DataFrame:
        return (
            self._newest("customers")
            if self._is_lake
            else current_customers(self.customer_snapshots)
        )

    @cached_property
    def products(self) -> DataFrame:
        return (
            self._newest("products")
            if self._is_lake
            else current_products(self.product_snapshots)
        )

    @cached_property
    def lines(self) -> DataFrame:
        return (
            drop_null_keys(self._newest("orders"), "line_no")
            if self._is_lake
            else order_lines(self.orders)
        )

    @cached_property
    def priced_lines(self) -> DataFrame:
        return price_lines(self.lines, self.products)

    @cached_property
    def appended_lines(self) -> DataFrame:
        """Order lines from all snapshots without deduplication, matching the append-only silver table."""
        return order_lines(normalize_orders(self.order_snapshots))

    @cached_property
    def appended_products(self) -> DataFrame:
        """Products from all snapshots without deduplication, matching the append-only silver table."""
        return clean_products(flatten_products(self.product_snapshots))

    @cached_property
    def today(self) -> Column:
        """The UTC date of the latest order snapshot. Jobs use it as the as-of date so that reruns are reproducible."""
        return utc_day(
            get_latest_pull_time(
                self._newest("orders") if self._is_lake else self.order_snapshots
            )
        )

    @cached_property
    def _is_lake(self) -> bool:
        return Lake(self._spark, self._data_dir).table(LATEST_TABLES["orders"]).exists()

    def _newest(self, entity: str) -> DataFrame:
        return Lake(self._spark, self._data_dir).table(LATEST_TABLES[entity]).read()
