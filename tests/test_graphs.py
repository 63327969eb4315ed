"""Test the market basket algorithms against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from strata.graphs.baskets import basket_members
from strata.graphs.centrality import copurchase_rank, product_copurchase_rank
from strata.graphs.communities import basket_communities
from strata.graphs.itemsets import find_frequent_itemsets
from strata.layers.current import current_orders
from strata.operators.modularity import find_communities
from strata.sources.scratch import materialize
from tests.builders import make_df, order
from tests.support import ask, assert_same_rows, to_sorted_rows


def make_orders(spark, baskets):
    """Build one order per basket, each with a duplicate line, a null line and a null product, plus two invalid orders."""
    rows = [
        order(
            order_id,
            lines=[(product, 1) for product in [*basket, *basket[:1], None]] + [None],
        )
        for order_id, basket in enumerate(baskets)
    ]
    invalid_orders = [order(-1, None, [(1, 1), (2, 1)]), order(-2, 1, None)]
    return current_orders(make_df(spark, "order_snapshots", rows + invalid_orders))


def count_frequent_itemsets(baskets, min_baskets, max_size):
    sizes = range(2, max_size + 1)
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(sorted(basket), size)
    )
    return [
        (list(itemset), count)
        for itemset, count in counts.items()
        if count >= min_baskets
    ]


def compute_dense_pagerank(baskets):
    """Compute each product's neighbour count and PageRank from the dense weighted adjacency matrix."""
    products = sorted({product for basket in baskets for product in basket})
    incidence = np.array([np.isin(products, basket) for basket in baskets], dtype=float)
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    degrees = weights.sum(axis=1, keepdims=True)
    uniform_prob = 1 / len(products)
    transitions = np.where(degrees > 0, weights / np.maximum(degrees, 1), uniform_prob)
    scores = np.linalg.solve(
        np.eye(len(products)) - 0.85 * transitions.T,
        np.full(len(products), 0.15 * uniform_prob),
    )
    return [
        (*row[:2], pytest.approx(row[2], rel=5e-4))
        for row in zip(products, (weights > 0).sum(axis=1), scores)
    ]


@pytest.mark.parametrize(
    ("min_baskets", "max_size", "large_sizes"),
    [(3, 2, [300, 290, 290, 280, 60]), (4, 4, [36, 36, 38, 40, 41])],
)
def test_frequent_itemset_counts_are_exact_for_large_baskets(
    spark, min_baskets, max_size, large_sizes
):
    rng = random.Random(1)
    products = range(-5, max(large_sizes) + 15)
    baskets = [
        rng.sample(products, size)
        for size in large_sizes + [rng.randrange(7) for _ in range(400)]
    ]
    expected = count_frequent_itemsets(baskets, min_baskets, max_size)
    assert max(len(itemset) for itemset, _ in expected) == max_size
    assert_same_rows(
        find_frequent_itemsets(
            basket_members(make_orders(spark, baskets)), min_baskets, max_size
        ),
        expected,
    )


def test_frequent_itemsets_handle_full_catalogue_baskets_without_pair_explosion(spark):
    all_products = list(range(60_000))
    pairs = [[product_id, product_id + 1] for product_id in all_products[::2]]
    members_df = basket_members(
        make_orders(spark, [all_products, all_products[1:], *pairs])
    )
    assert_same_rows(
        find_frequent_itemsets(members_df, 3, 2),
        [([product_id, product_id + 1], 3) for product_id in all_products[2::2]],
    )


def test_pagerank_matches_dense_solution_on_skewed_graph(spark):
    rng = random.Random(1)
    star = [[0, leaf] for leaf in range(1, 200)]
    chain = [[node, node + 1] for node in range(1000, 1030)]
    large_baskets = [rng.sample(range(100, 600), size) for size in (300, 270, 70)]
    baskets = [*star, *chain, *large_baskets, *[[1000, 1001]] * 50, [-7], [-8], []]
    assert to_sorted_rows(
        copurchase_rank(make_orders(spark, baskets))
    ) == compute_dense_pagerank(baskets)


def test_pagerank_matches_dense_solution_on_sample_data(spark, shops):
    baskets = [
        row[0]
        for row in ask(
            "SELECT list(product_id) FROM basket_members GROUP BY order_id",
            shops["sample"],
        )
    ]
    assert to_sorted_rows(
        product_copurchase_rank(spark, shops["sample"])
    ) == compute_dense_pagerank(baskets)


def test_pagerank_avoids_broadcast_even_for_small_tables(spark, written_plans):
    baskets = [[1, 2, 3], [3, 4], [1, 2], [5]]
    ranked_df = materialize(copurchase_rank(make_orders(spark, baskets)))
    assert to_sorted_rows(ranked_df) == compute_dense_pagerank(baskets)
    assert written_plans and not any("Broadcast" in plan for plan in written_plans)


def test_detects_planted_communities_despite_best_seller_and_bulk_order(spark):
    rng = random.Random(1)
    communities = [list(range(start, start + 10)) for start in range(100, 700, 100)]
    baskets = [
        rng.sample(rng.choice(communities), 3) + [1] * (rng.random() < 0.33)
        for _ in range(900)
    ]
    rows = basket_communities(
        make_orders(spark, [*baskets, sum(communities, []), [5], [6, 7]])
    ).collect()

    by_product = {row.product_id: row for row in rows}
    assert len(rows) == len(by_product) == 64
    label_sets = [
        {by_product[product_id].community_id for product_id in community}
        for community in communities
    ]
    assert all(len(labels) == 1 for labels in label_sets) and len(
        set.union(*label_sets)
    ) == len(communities)
    assert all(
        by_product[product_id].inside_share > 0.6
        and by_product[product_id].community_size in (10, 11)
        for product_id in sum(communities, [])
    )
    assert [tuple(by_product[product_id]) for product_id in (5, 6, 7)] == [
        (5, 5, 1, 1, None),
        (6, 6, 2, 1, 1.0),
        (7, 6, 2, 1, 1.0),
    ]


def test_identical_full_catalogue_baskets_form_one_community_without_pair_explosion(
    spark,
):
    all_products = list(range(20_000))
    pairs = [[-i, -i - 1] for i in range(1, 2000, 2)]
    orders_df = make_orders(spark, [all_products, all_products, *pairs])
    assert to_sorted_rows(
        basket_communities(orders_df).groupBy("community_size").count()
    ) == [(2, 2000), (20_000, 20_000)]


def test_community_detection_avoids_group_shuffle_and_is_independent_of_partitioning(
    spark, written_plans, monkeypatch
):
    rng = random.Random(1)
    communities = [range(start, start + 6) for start in (-6, 10, 20)]
    rows = [
        (group, 3, node)
        for group in range(120)
        for node in rng.sample(communities[group % 3], 3)
    ]
    members_df = spark.createDataFrame(rows, "group bigint, size int, node bigint")
    labels = dict(to_sorted_rows(find_communities(members_df)))
    assert [len({labels[node] for node in community}) for community in communities] == [
        1,
        1,
        1,
    ] and len(set(labels.values())) == 3
    assert written_plans and not any(
        "Exchange hashpartitioning(group" in plan for plan in written_plans
    )

    monkeypatch.setattr("strata.operators.blocks.BLOCK_ROWS", 30)
    monkeypatch.setattr("strata.operators.modularity._LANE_DEGREE", 5)
    assert dict(to_sorted_rows(find_communities(members_df))) == labels
