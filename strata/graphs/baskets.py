"""Market baskets: the distinct products of each order that has a customer, ignoring quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import with_shuffle_hint
from strata.operators.versions import drop_null_keys

SALT_BUCKET_SIZE = 256


def basket_members(orders: DataFrame) -> DataFrame:
    """Return one row per basket and product, with ``basket_id``, the basket's ``size`` and ``product_id``."""
    product_ids = F.array_distinct(F.array_compact("products.product_id"))
    return (
        drop_null_keys(orders, "customer_id")
        .select(F.col("order_id").alias("basket_id"), product_ids.alias("products"))
        .select(
            "basket_id",
            F.array_size("products").alias("size"),
            F.explode("products").alias("product_id"),
        )
    )


def join_basket_contents(df: DataFrame, contents: DataFrame) -> DataFrame:
    """Join ``df`` to ``contents`` by basket. Both must have ``basket_id`` and ``size``.

    To mitigate skew, the rows of ``df`` for a large basket are salted and its contents are replicated to
    each salt bucket in use, which spreads the basket's work across tasks.
    """
    is_large = F.col("size") > SALT_BUCKET_SIZE
    salted = df.withColumn(
        "_lane",
        F.pmod(F.xxhash64(*df.columns), F.ceil(F.col("size") / SALT_BUCKET_SIZE)),
    )
    used_salts = salted.filter(is_large).select("basket_id", "_lane").distinct()
    replicated = contents.filter(is_large).join(
        with_shuffle_hint(used_salts), "basket_id"
    )
    salted_contents = (
        contents.filter(~is_large).withColumn("_lane", F.lit(0)).unionByName(replicated)
    )
    return salted.join(
        with_shuffle_hint(salted_contents.drop("size")), ["basket_id", "_lane"]
    ).drop("_lane")
