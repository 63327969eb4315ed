"""Tests for the models, using simple baselines on holdout data and small datasets with known results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from strata.graphs.communities import product_communities
from strata.models.categories import product_category_model
from strata.models.demand import category_demand_forecast
from strata.models.recommendations import product_recommendations
from strata.models.repeat_purchase import repeat_purchase_model
from strata.models.segments import customer_segments
from strata.models.unusual_orders import unusual_order_scores
from strata.sql import load_sql
from tests.builders import order, product, pull_time, write_datasets
from tests.support import (
    ask,
    assert_same_rows,
    get_executed_plan,
    to_sorted_rows,
    run_sql,
    get_sample_data_dir,
)

ORDER_AGE_SQL = "(SELECT max(pulled_at)::DATE FROM order_records) - order_date::DATE"


def days_ago(days):
    return (pull_time(1) - timedelta(days=days)).date().isoformat()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_outperform_popularity_baseline(spark, scale):
    data_dir = get_sample_data_dir(scale)
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    purchases_sql = f"SELECT customer_id, product_id, {ORDER_AGE_SQL} AS age FROM newest_lines WHERE age NOTNULL"
    for customer, item, age in ask(purchases_sql, data_dir):
        if age > 90:
            train_purchases[customer].add(item)
        else:
            holdout_purchases.add((customer, item))
    buyer_counts = Counter(item for items in train_purchases.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recommendations = defaultdict(list)
    for customer, *recommendation in to_sorted_rows(
        product_recommendations(spark, data_dir)
    ):
        recommendations[customer].append(recommendation)
    assert recommendations.keys() == train_purchases.keys()
    hits = baseline_hits = 0
    for customer, purchased_items in train_purchases.items():
        candidates = [item for item in popular_items if item not in purchased_items]
        ranks, items, scores, hit_flags = map(list, zip(*recommendations[customer]))
        assert ranks == list(
            range(1, min(10, len(candidates)) + 1)
        ) and scores == sorted(scores, reverse=True)
        assert len(set(items) & set(candidates)) == len(items)
        assert hit_flags == [(customer, item) in holdout_purchases for item in items]
        hits += sum(hit_flags)
        baseline_hits += sum(
            (customer, item) in holdout_purchases for item in candidates[:10]
        )
    assert hits > 1.1 * baseline_hits


def test_recommendations_rank_copurchased_products_first_and_ignore_holdout(
    spark, tmp_path
):
    baskets = {1: [1], 2: [1, 2], 3: [1, 2], 4: [3], 5: [3], 6: [3], 7: [1, 2, 3]}
    orders = [
        order(key, key, [(item, 1) for item in items], days_ago(91))
        for key, items in baskets.items()
    ]
    holdout_orders = [
        order(10 + key, key % 2, [(1, 1), (3, 1), (4, 1)], days_ago(90))
        for key in range(9)
    ]
    df = product_recommendations(
        spark, write_datasets(tmp_path, order_snapshots=orders + holdout_orders)
    )
    assert to_sorted_rows(df.where("customer_id IN (0, 1, 7)").drop("score")) == [
        (1, 1, 2, False),
        (1, 2, 3, True),
    ]


def test_recommendations_match_exact_top_k_without_broadcast(spark, tmp_path):
    rng = random.Random(1)
    item_groups = [
        range(start, start + size) for start, size in ((100, 70), (200, 40), (300, 4))
    ]
    baskets = [(0, group) for group in item_groups] + [(1, item_groups[0][:60])]
    baskets += [
        (rng.randrange(2, 40), rng.sample(rng.choice(item_groups), 3))
        for _ in range(150)
    ]
    orders = [
        order(order_id, customer, [(item, 1) for item in items], days_ago(91))
        for order_id, (customer, items) in enumerate(baskets)
    ]
    data_dir = write_datasets(tmp_path, order_snapshots=orders)
    community_by_item = dict(
        to_sorted_rows(
            product_communities(spark, data_dir).select("product_id", "community_id")
        )
    )
    purchases = {(customer, item) for customer, items in baskets for item in items}
    buyers = Counter(item for _, item in purchases)
    community_totals = Counter(community_by_item[item] for _, item in purchases)
    expected = []
    for customer in {customer for customer, _ in purchases}:
        line_counts = Counter(
            community_by_item[item]
            for buyer, items in baskets
            if buyer == customer
            for item in items
        )
        scores = {
            item: (
                line_counts[community] * buyers[item] / community_totals[community]
                + 3 * buyers[item] / len(purchases)
            )
            / (line_counts.total() + 3)
            for item, community in community_by_item.items()
            if (customer, item) not in purchases
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:10]
        expected += [
            (customer, rank, item, scores[item], False)
            for rank, item in enumerate(top_items, 1)
        ]

    recommendations_df = product_recommendations(spark, data_dir)
    assert "Broadcast" not in get_executed_plan(recommendations_df)
    assert_same_rows(recommendations_df, expected)


def test_segments_explain_most_of_the_variance(spark, shops):
    rows = to_sorted_rows(customer_segments(spark, shops["sample"]))
    rfm_rows = to_sorted_rows(
        run_sql(load_sql("reports/customer_rfm_scores"), shops["sample"])
    )
    assert [row[:4] for row in rows] == [(*row[:3], max(row[3], 0)) for row in rfm_rows]

    features, labels = np.log1p(
        np.array([row[1:4] for row in rows], dtype=float)
    ), np.array([row[4] for row in rows])
    features /= features.std(axis=0)
    clusters = [features[labels == segment] for segment in range(5)]
    assert sum(
        cluster.var(axis=0).sum() * len(cluster) for cluster in clusters
    ) <= 0.35 * 3 * len(rows)
    mean_spends = [cluster[:, 2].mean() for cluster in clusters]
    assert set(labels) == set(range(5)) and mean_spends == sorted(mean_spends)


def test_identical_customers_share_a_segment(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path, order_snapshots=[order(key, key) for key in range(3)]
    )
    assert (
        to_sorted_rows(customer_segments(spark, data_dir).select("segment"))
        == [(0,)] * 3
    )


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_repeat_purchase_model_outperforms_recency_baseline(spark, shops):
    predictions = repeat_purchase_model(spark, shops["sample"]).toArrow()
    expected_sql = f"""
        SELECT customer_id, count(DISTINCT order_id) FILTER (age > 90), min(age) FILTER (age > 90) - 90,
            bool_or(age BETWEEN 1 AND 90)
        FROM (SELECT *, {ORDER_AGE_SQL} AS age FROM newest_lines) GROUP BY customer_id HAVING max(age) > 90"""
    assert_same_rows(
        predictions.drop_columns("probability"), ask(expected_sql, shops["sample"])
    )
    pdf = predictions.to_pandas()
    assert compute_roc_auc(pdf.probability, pdf.ordered_again) > compute_roc_auc(
        -pdf.recency_days, pdf.ordered_again
    )
    assert (
        (pdf.probability - pdf.ordered_again) ** 2
    ).mean() < 0.75 * pdf.ordered_again.var(ddof=0)


def test_repeat_purchase_probabilities_ignore_orders_on_or_after_cutoff(
    spark, tmp_path
):
    rng = random.Random(1)
    train = [
        order(key, rng.randrange(40), date=days_ago(rng.randrange(91, 400)))
        for key in range(150)
    ]
    holdout = [order(200 + key, key, date=days_ago(90 - key)) for key in range(20)]

    def predict_probabilities(subdir, orders):
        predictions_df = repeat_purchase_model(
            spark, write_datasets(tmp_path / subdir, order_snapshots=orders)
        )
        return dict(predictions_df.select("customer_id", "probability").collect())

    assert predict_probabilities("with", train + holdout) == pytest.approx(
        predict_probabilities("without", train)
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, shops):
    daily_sql = "SELECT category, order_date::DATE, coalesce(sum(quantity), 0)::BIGINT FROM priced_lines GROUP BY ALL"
    units_sold = Counter(
        {
            (category, day): units
            for category, day, units in ask(daily_sql, shops["sample"])
        }
    )
    rows = to_sorted_rows(category_demand_forecast(spark, shops["sample"]))
    cutoff = min(day for _, day, _, _ in rows)
    [(num_categories,)] = ask(
        f"SELECT count(DISTINCT category) FROM priced_lines WHERE {ORDER_AGE_SQL} > 28",
        shops["sample"],
    )
    assert len(rows) == 28 * num_categories

    error = baseline_error = 0
    for category, day, actual, forecast in rows:
        assert actual == units_sold[category, day] and forecast >= 0
        error += abs(actual - forecast)
        baseline_error += abs(
            actual
            - units_sold[category, cutoff + timedelta(days=(day - cutoff).days % 7 - 7)]
        )
    assert error < baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_holdout(spark, tmp_path):
    def get_units(age):
        return 5000 if age <= 28 else 300 if age % 7 == 0 else 100

    orders = [
        order(age, lines=[(1, get_units(age)), (2, -1), (9, 1)], date=days_ago(age))
        for age in range(1, 99)
    ]
    products = [product(1), product(2, category="returns")]
    data_dir = write_datasets(
        tmp_path, order_snapshots=orders, product_snapshots=products
    )
    forecast_df = category_demand_forecast(spark, data_dir)
    assert [row[3] for row in to_sorted_rows(forecast_df)] == pytest.approx(
        [0] * 28 + ([300] + [100] * 6) * 4, rel=0.01
    )


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", 0.3), ("sf0.1", 0.4)])
def test_category_model_outperforms_majority_class_baseline(spark, scale, margin):
    pdf = product_category_model(spark, get_sample_data_dir(scale)).toPandas()
    train = pdf[pdf.data_split == "train"]
    test = pdf[pdf.data_split == "test"]
    baseline_accuracy = (test.known_category == train.known_category.mode()[0]).mean()
    assert (
        test.predicted_category == test.known_category
    ).mean() > baseline_accuracy + margin
    assert set(pdf.predicted_category) <= set(train.known_category)


def test_category_model_excludes_holdout_products_from_training(spark, tmp_path):
    products = [
        product(1, category=" TOOLS ", title="Steel hammer"),
        product(2, category="tools", title=None, description="a saw"),
        product(3, category="café ware", title="Tasse à café"),
        product(5, category="toys", title="Kite"),
        product(6, category=" ", title="Kite", description="word " * 5000 + "CAFÉ"),
        product(10, category=None, title=None),
    ]
    assert to_sorted_rows(
        product_category_model(
            spark, write_datasets(tmp_path / "all", product_snapshots=products)
        )
    ) == [
        (1, "train", "Tools", "Tools"),
        (2, "train", "Tools", "Tools"),
        (3, "train", "Café Ware", "Café Ware"),
        (5, "test", "Toys", "Tools"),
        (6, "unlabelled", None, "Café Ware"),
        (10, "unlabelled", None, "Tools"),
    ]
    untrained_df = product_category_model(
        spark, write_datasets(tmp_path / "none", product_snapshots=products[3:4])
    )
    assert to_sorted_rows(untrained_df) == [(5, "test", "Toys", None)]


def test_order_anomalies_are_relative_to_customer_history(spark, tmp_path):
    rng = random.Random(1)
    products = [
        product(1, 10.0, "tools"),
        product(2, 10.0, "toys"),
        product(3, 900_000.0, "tools"),
    ]
    customer_profiles = {1: (1, 2), 2: (2, 2), 3: (1, 2), 4: (1, 60)}
    orders = [
        order(
            100 * customer + index,
            customer,
            [(item, rng.randint(units // 2, units * 2))],
        )
        for customer, (item, units) in customer_profiles.items()
        for index in range(90)
    ]
    candidate_outliers = [
        order(1, 1, [(1, 100)]),
        order(2, 4, [(1, 100)]),
        order(3, 3, [(3, 2)]),
        order(4, 2, [(1, 2)]),
        order(5, 99, [(1, None)], date=None),
    ]
    data_dir = write_datasets(
        tmp_path,
        order_snapshots=orders + candidate_outliers,
        product_snapshots=products,
    )
    scores = pd.DataFrame(
        row.asDict() for row in unusual_order_scores(spark, data_dir).collect()
    ).set_index("order_id")
    assert len(scores) == 365 and np.isfinite(scores.score).all()
    assert scores[scores.needs_review].main_reason.to_dict() == {
        1: "size",
        3: "value",
        4: "mix",
    }
