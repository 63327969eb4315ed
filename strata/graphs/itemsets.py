"""Exact frequent itemset mining without enumerating every basket's combinations.

Itemsets are extended one product at a time, and only frequent ones are extended further. The support threshold
limits the combinatorial explosion from large baskets: an extension that occurs in ``min_baskets`` baskets is
still found if up to ``min_baskets - 1`` of the itemset's baskets are skipped. Each itemset therefore defers its
largest baskets, generates candidates from the rest, and only probes the deferred baskets for those candidates.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.graphs.baskets import basket_members, join_basket_contents
from strata.layers.current import CurrentView
from strata.operators.joins import lookup_join
from strata.sources.scratch import materialize

# Up to this size, expanding a basket is cheaper than probing it for each candidate.
SMALL_BASKET_SIZE = 32
MIN_PAIR_BASKETS = 3
# A bundle must meet both the absolute and the relative support threshold.
MIN_BUNDLE_BASKETS = 5
MIN_BUNDLE_SUPPORT = Fraction(1, 2000)
MAX_BUNDLE_SIZE = 4

_EXTENSION_KEY = ["items", "product_id"]
_SALT_BUCKETS = 64


def find_frequent_itemsets(
    members: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products that occur in at least ``min_baskets`` baskets.

    Returns the sorted ``items`` of each itemset and its support count as ``baskets``.
    """
    frequent_products = (
        members.groupBy("product_id").count().filter(F.col("count") >= min_baskets)
    )
    members = lookup_join(members, frequent_products, "product_id", "left_semi")
    members = members.withColumn(
        "size", F.count("*").over(Window.partitionBy("basket_id"))
    )
    members = materialize(members.filter(F.col("size") > 1))

    extended_items = F.array_append("items", F.col("product_id")).alias("items")
    occurrences = members.select(
        "basket_id", "size", F.array("product_id").alias("items")
    )
    levels = []
    for set_size in range(2, max_size + 1):
        to_expand, deferred = _split_off_largest_baskets(occurrences, min_baskets - 1)
        extensions = join_basket_contents(to_expand, members).filter(
            F.col("product_id") > F.element_at("items", -1)
        )
        frequent = materialize(
            _count_extensions(extensions, deferred, members, min_baskets)
        )
        levels.append(frequent.select(extended_items, "baskets"))
        if set_size < max_size:
            matches = lookup_join(
                extensions, frequent, _EXTENSION_KEY, "left_semi"
            ).drop("closed_baskets")
            matches = matches.unionByName(
                _probe_large_baskets(frequent, deferred, members)
            )
            occurrences = materialize(
                matches.filter(F.col("size") > set_size).select(
                    "basket_id", "size", extended_items
                )
            )
    return reduce(DataFrame.union, levels)


def _split_off_largest_baskets(
    occurrences: DataFrame, max_deferred: int
) -> tuple[DataFrame, DataFrame]:
    """Split each itemset's baskets into those to expand and up to ``max_deferred`` large ones to defer.

    The rows to expand carry the itemset's number of deferred baskets in ``closed_baskets``.
    """
    largest_first = Window.partitionBy("items").orderBy(F.desc("size"))
    size_cutoffs = (
        occurrences.filter(F.col("size") > SMALL_BASKET_SIZE)
        .groupBy("items", "size")
        .count()
        .withColumn("as_large", F.sum("count").over(largest_first))
        .filter(F.col("as_large") <= max_deferred)
        .groupBy("items")
        .agg(
            F.min("size").alias("closed_from"),
            F.max("as_large").alias("closed_baskets"),
        )
    )
    tagged = lookup_join(occurrences, materialize(size_cutoffs), "items").fillna(
        {"closed_baskets": 0}
    )
    is_deferred = (F.col("closed_baskets") > 0) & (
        F.col("size") >= F.col("closed_from")
    )
    deferred = tagged.filter((F.col("size") > SMALL_BASKET_SIZE) & is_deferred).select(
        *occurrences.columns
    )
    return tagged.filter(~is_deferred).drop("closed_from"), deferred


def _count_extensions(
    extensions: DataFrame, deferred: DataFrame, members: DataFrame, min_baskets: int
) -> DataFrame:
    candidates = (
        extensions.groupBy(*_EXTENSION_KEY, "closed_baskets")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") + F.col("closed_baskets") >= min_baskets)
        .drop("closed_baskets")
    )
    return (
        candidates.union(
            _probe_large_baskets(candidates, deferred, members).select(
                *_EXTENSION_KEY, F.lit(1)
            )
        )
        .groupBy(*_EXTENSION_KEY)
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def _probe_large_baskets(
    extensions: DataFrame, deferred: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each itemset's deferred baskets that also contain the extension product."""
    # An itemset may have many extensions and many deferred baskets. Salt its baskets to spread the join across tasks.
    deferred = deferred.withColumn(
        "lane", F.pmod(F.xxhash64("basket_id"), _SALT_BUCKETS)
    )
    salted = lookup_join(
        extensions.select(*_EXTENSION_KEY),
        deferred.select("items", "lane").distinct(),
        "items",
        "inner",
    )
    probes = lookup_join(salted, deferred, ["items", "lane"], "inner").drop("lane")
    return lookup_join(
        probes, members.drop("size"), ["basket_id", "product_id"], "left_semi"
    )


def frequent_pairs(members: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs ``product_a`` < ``product_b`` whose ``pair_orders`` count is at least ``min_baskets``."""
    items = F.col("items")
    pairs = find_frequent_itemsets(members, min_baskets, max_size=2).select(
        items[0], items[1], "baskets"
    )
    return pairs.toDF("product_a", "product_b", "pair_orders")


def pair_association_rules(
    orders: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Return frequent pairs with each product's basket count, the confidence of a -> b, and the lift."""
    members = materialize(basket_members(orders))
    product_counts = members.groupBy("product_id").count()
    rules = frequent_pairs(members, min_baskets)
    for side in "ab":
        rules = lookup_join(
            rules,
            product_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    confidence = F.col("pair_orders") / F.col("orders_a")
    lift = confidence * _basket_count(members) / F.col("orders_b")
    return rules.withColumns({"confidence": confidence, "lift": lift})


def find_bundles(orders: DataFrame) -> DataFrame:
    """Find itemsets of two to four products with enough support to be offered as bundles."""
    members = materialize(basket_members(orders))
    basket_count = _basket_count(members)
    min_baskets = max(MIN_BUNDLE_BASKETS, math.ceil(basket_count * MIN_BUNDLE_SUPPORT))
    return find_frequent_itemsets(members, min_baskets, MAX_BUNDLE_SIZE).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.array_size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )


def _basket_count(members: DataFrame) -> int:
    return members.select("basket_id").distinct().count()


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that occur in at least three orders, with confidence and lift, for cross-selling."""
    return pair_association_rules(CurrentView(spark, data_dir).orders)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bundle candidates: itemsets of two to four products with at least five baskets and 0.05% support."""
    return find_bundles(CurrentView(spark, data_dir).orders)
