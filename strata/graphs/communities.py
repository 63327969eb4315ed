"""Community detection on the product co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.graphs.baskets import basket_members
from strata.layers.current import CurrentView
from strata.operators.joins import lookup_join, with_shuffle_hint
from strata.operators.modularity import find_communities
from strata.sources.scratch import materialize


def basket_communities(orders: DataFrame) -> DataFrame:
    """Assign a community to each product that appears in a basket.

    ``community_id`` is the community's product with the most baskets, ``community_size`` is its product
    count, and ``baskets`` is the product's own basket count. ``inside_share`` is the fraction of a basket's
    other products in the same community, averaged over the product's baskets. A product that was only ever
    bought alone has a null ``inside_share`` and forms a singleton community.
    """
    members = materialize(basket_members(orders).toDF("group", "size", "node"))
    assignments = lookup_join(
        members, with_shuffle_hint(find_communities(members)), "node"
    )
    same_community_count = (
        F.count("*").over(Window.partitionBy("group", "community")) - 1
    )
    products = materialize(
        assignments.withColumn(
            "inside", F.try_divide(same_community_count, F.col("size") - 1)
        )
        .groupBy("node", "community")
        .agg(F.count("*").alias("baskets"), F.avg("inside").alias("inside_share"))
    )
    communities = products.groupBy("community").agg(
        F.min_by("node", F.struct(-F.col("baskets"), "node")).alias("community_id"),
        F.count("*").alias("community_size"),
    )
    return lookup_join(products, communities, "community").select(
        F.col("node").alias("product_id"),
        "community_id",
        "community_size",
        "baskets",
        "inside_share",
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into co-purchase communities for cross-category merchandising."""
    return basket_communities(CurrentView(spark, data_dir).orders)
