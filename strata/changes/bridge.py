"""Revenue bridge that explains the change in revenue caused by the latest pull.

The gold layer values all orders at current prices and categories, so revenue can change without any new sales.
The bridge splits the difference between opening and closing revenue into four components that reconcile to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import total
from strata.layers.current import CurrentView, normalize_orders, order_lines
from strata.operators.versions import VERSION, get_latest_pull_time, drop_null_keys


def decompose_revenue_change(
    orders: DataFrame, products: DataFrame, cutoff: Column
) -> DataFrame:
    """Return each category's opening revenue (pulls before ``cutoff``), change components and closing revenue.

    Components are applied in this order: category changes (``recategorised``), price changes (``repriced``),
    changes to existing orders (``amended_orders``) and ``new_orders``. A missing price or quantity is
    treated as 0. Both inputs contain every copy of every record, without deduplication.
    """
    product_versions = _before_and_after(
        products, "product_id", cutoff, "category", "price"
    )
    sales = _units_per_product(orders, cutoff).join(
        product_versions, "product_id", "left"
    )

    opening_units = F.col("opening")
    existing_units = F.col("kept")
    new_units = F.col("new")
    old_price = F.zeroifnull("before.price")
    new_price = F.zeroifnull("after.price")
    # Each pair is a product's contribution to its (previous category, current category).
    contributions = {
        "opening_revenue": (opening_units * old_price, 0),
        "recategorised": (-opening_units * old_price, opening_units * old_price),
        "repriced": (0, opening_units * (new_price - old_price)),
        "amended_orders": (0, (existing_units - opening_units) * new_price),
        "new_orders": (0, new_units * new_price),
        "closing_revenue": (0, (existing_units + new_units) * new_price),
    }

    def select_by_side(old_value: Column | int, new_value: Column | int) -> Column:
        return F.when(F.col("side") == "old", old_value).otherwise(new_value)

    sides = F.when(F.col("sold_before"), F.lit(["old", "new"])).otherwise(
        F.lit(["new"])
    )
    return (
        sales.withColumn("side", F.explode(sides))
        .groupBy(
            select_by_side(F.col("before.category"), F.col("after.category")).alias(
                "category"
            )
        )
        .agg(
            *(
                total(select_by_side(*amounts)).alias(name)
                for name, amounts in contributions.items()
            )
        )
    )


def _units_per_product(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Sum units per product in existing orders before ``cutoff`` (``opening``) and now (``kept``), and in ``new`` ones."""
    order_kind = F.when(F.isnull("before"), "new").otherwise("kept")
    states = F.array(
        F.col("before").withField("kind", F.lit("opening")),
        F.col("after").withField("kind", order_kind),
    )
    order_versions = _before_and_after(
        orders, "order_id", cutoff, "customer_id", "products"
    )

    def sum_units(kind: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("kind") == kind, F.col("quantity")))
        ).alias(kind)

    return (
        order_lines(order_versions.select("order_id", F.inline(states)))
        .groupBy("product_id")
        .agg(
            sum_units("opening"),
            sum_units("kept"),
            sum_units("new"),
            F.bool_or(F.col("kind") == "opening").alias("sold_before"),
        )
    )


def _before_and_after(
    df: DataFrame, key: str, cutoff: Column, *value_cols: str
) -> DataFrame:
    """Return each key's latest values before ``cutoff`` (``before``) and overall (``after``), in a single pass."""
    version = F.struct(*VERSION)
    values = F.struct(*value_cols)
    before = F.max_by(values, F.when(F.col("pulled_at") < cutoff, version))
    return (
        drop_null_keys(df, key)
        .groupBy(key)
        .agg(before.alias("before"), F.max_by(values, version).alias("after"))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's revenue change from the latest pull by cause."""
    shop = CurrentView(spark, data_dir)
    return decompose_revenue_change(
        normalize_orders(shop.order_snapshots),
        shop.appended_products,
        get_latest_pull_time(shop.order_snapshots),
    )
