"""Next-purchase product recommendations for each customer.

Products are clustered into communities by basket co-occurrence. A product's score combines the customer's
historical share of purchases in its community with its popularity within that community; short histories are
smoothed with a global popularity prior. This defines a score for every customer-product pair. The exact top-k
products are computed with work linear in the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_day
from strata.graphs.baskets import basket_members
from strata.layers.current import CurrentView, order_lines
from strata.operators.joins import lookup_join, with_shuffle_hint
from strata.operators.modularity import find_communities
from strata.operators.running import running_totals
from strata.sources.scratch import materialize

HOLDOUT_DAYS = 90
# Weight of the global popularity prior, as a pseudo-count of customer purchases.
PRIOR_PURCHASES = 3
# Product rankings are joined in buckets of this size. Most customers need only the first bucket.
_RANK_BUCKET_SIZE = 32


def recommend_products(orders: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` highest-scoring unpurchased products for each customer in ``orders``.

    The score is the probability that the product is the customer's next purchase.
    """
    communities = find_communities(
        materialize(basket_members(orders).toDF("group", "size", "node"))
    )
    purchase_counts = (
        order_lines(orders)
        .groupBy("customer_id", "product_id")
        .agg(F.count_distinct("order_id").alias("times"))
    )
    communities = with_shuffle_hint(communities.withColumnRenamed("node", "product_id"))
    purchases = materialize(lookup_join(purchase_counts, communities, "product_id"))
    score = _score(purchases.count())

    # Each product belongs to two groups (the ``shelf`` column): its community and the global group, keyed by null.
    group_purchases = purchases.withColumn(
        "shelf", F.explode(F.array("community", F.lit(None)))
    )
    rankings = materialize(_rank_products_by_group(group_purchases))
    affinities = materialize(_compute_group_affinities(group_purchases, top_k))
    # At least ``top_k`` unpurchased products reach the score at a group's cutoff rank, so lower scores can be pruned.
    cutoff_products = lookup_join(
        affinities,
        with_shuffle_hint(rankings.withColumnRenamed("place", "last")),
        ["shelf", "last"],
        "inner",
    )
    thresholds = cutoff_products.groupBy("customer_id").agg(F.max(score).alias("bar"))
    group_candidates = _join_candidate_products(
        lookup_join(affinities, with_shuffle_hint(thresholds), "customer_id"), rankings
    )
    group_candidates = group_candidates.filter(score >= F.coalesce("bar", F.lit(0.0)))
    candidates = group_candidates.groupBy("customer_id", "product_id").agg(
        F.max(score).alias("score")
    )

    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.join(
            with_shuffle_hint(purchases), ["customer_id", "product_id"], "left_anti"
        )
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("rank_no"),
            "product_id",
            "score",
        )
        .filter(F.col("rank_no") <= top_k)
    )


def _score(total_purchases: int) -> Column:
    """Return a product's score for a customer and group. The global group omits the community affinity term."""
    affinity = F.when(
        F.isnotnull("shelf"), F.col("times") * F.col("buyers") / F.col("shelf_buyers")
    ).otherwise(0)
    prior = PRIOR_PURCHASES * F.col("buyers") / total_purchases
    return (affinity + prior) / (F.col("all_times") + PRIOR_PURCHASES)


def _compute_group_affinities(group_purchases: DataFrame, top_k: int) -> DataFrame:
    """Return each customer's purchase count (``times``) and cutoff rank (``last``) per group.

    ``all_times`` is the customer's total purchase count.
    """
    # A product past the cutoff is outranked by ``top_k`` unpurchased products in its group, so the top-k is exact.
    cutoff_rank = (F.count("*") + top_k).alias("last")
    affinities = group_purchases.groupBy("customer_id", "shelf").agg(
        F.sum("times").alias("times"), cutoff_rank
    )
    customer_totals = (
        group_purchases.filter(F.isnull("shelf"))
        .groupBy("customer_id")
        .agg(F.sum("times").alias("all_times"))
    )
    return lookup_join(affinities, with_shuffle_hint(customer_totals), "customer_id")


def _rank_products_by_group(group_purchases: DataFrame) -> DataFrame:
    """Rank each group's products by ``buyers``, adding a 1-based rank (``place``) and group total (``shelf_buyers``)."""
    buyer_counts = group_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    ranked = running_totals(
        buyer_counts,
        [F.col("shelf"), F.desc("buyers"), F.col("product_id")],
        number=F.lit(1),
    )
    group_totals = ranked.groupBy("shelf").agg(
        F.min("number").alias("first"), F.sum("buyers").alias("shelf_buyers")
    )
    rank = (F.col("number") - F.col("first") + 1).alias("place")
    return lookup_join(ranked, with_shuffle_hint(group_totals), "shelf").select(
        "shelf", rank, "product_id", "buyers", "shelf_buyers"
    )


def _join_candidate_products(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each affinity row to its group's products up to the cutoff rank (``last``), using a bucketed range join."""
    buckets = rankings.groupBy(
        "shelf",
        "shelf_buyers",
        F.floor(F.col("place") / _RANK_BUCKET_SIZE).alias("page"),
    ).agg(F.collect_list(F.struct("place", "product_id", "buyers")).alias("products"))
    required_buckets = affinities.withColumn(
        "page",
        F.explode(F.sequence(F.lit(0), F.floor(F.col("last") / _RANK_BUCKET_SIZE))),
    )
    joined = lookup_join(
        required_buckets, with_shuffle_hint(buckets), ["shelf", "page"], "inner"
    )
    return joined.select(
        *affinities.columns, "shelf_buyers", F.inline("products")
    ).filter(F.col("place") <= F.col("last"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, holding out the last 90 days, and flag those bought in the holdout."""
    view = CurrentView(spark, data_dir)
    is_training = utc_day("order_date") < F.date_sub(view.today, HOLDOUT_DAYS)
    orders = materialize(
        view.orders.select(
            "order_id", "customer_id", "products", is_training.alias("is_past")
        )
    )
    holdout_purchases = (
        order_lines(orders.filter(~F.col("is_past")))
        .select("customer_id", "product_id")
        .distinct()
    )
    recommendations = recommend_products(orders.filter("is_past"))
    labels = with_shuffle_hint(
        holdout_purchases.withColumn("bought_later", F.lit(True))
    )
    labelled = recommendations.join(labels, ["customer_id", "product_id"], "left")
    return labelled.fillna({"bought_later": False}).select(
        *recommendations.columns, "bought_later"
    )
