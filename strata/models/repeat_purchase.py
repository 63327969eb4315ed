"""Repeat purchase prediction."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_day
from strata.layers.current import (
    CurrentView,
    filter_valid_dates,
    filter_orders_with_lines,
)
from strata.sources.scratch import materialize

HORIZON_DAYS = 90


def predict_repeat_orders(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Predict the ``probability`` that each prior customer orders in the horizon starting on the ``cutoff`` date.

    A logistic regression is trained on features from one horizon earlier and the outcomes that followed, so
    no data leaks from on or after the cutoff. ``ordered_again`` holds the actual outcome, for evaluation.
    """
    day_offset = F.datediff(utc_day("order_date"), cutoff).alias("day")
    order_days = materialize(
        filter_valid_dates(filter_orders_with_lines(orders)).select(
            "customer_id", day_offset
        )
    )
    train_df = materialize(_build_labeled_history(order_days, -HORIZON_DAYS))
    test_df = _build_labeled_history(order_days, 0)
    if train_df.select("ordered_again").distinct().count() < 2:
        # Training needs both classes, so fall back to a Poisson estimate from each customer's recent order rate.
        predictions = test_df.withColumn(
            "probability", 1 - F.exp(-F.col("recent_orders"))
        )
    else:
        labeled_df = _with_features(train_df).withColumn(
            "label", F.col("ordered_again").cast("double")
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(labeled_df)
        predictions = model.transform(_with_features(test_df))
        predictions = predictions.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    return predictions.select(
        "customer_id", "prior_orders", "recency_days", "ordered_again", "probability"
    )


def _build_labeled_history(order_days: DataFrame, as_of: int) -> DataFrame:
    """Build history features and the ``ordered_again`` label for customers with orders before day ``as_of``."""
    age_days = as_of - F.col("day")
    prior_order_age = F.when(age_days > 0, age_days)
    return (
        order_days.groupBy("customer_id")
        .agg(
            F.count(prior_order_age).alias("prior_orders"),
            F.min(prior_order_age).alias("recency_days"),
            F.max(prior_order_age).alias("tenure_days"),
            F.sum(F.exp(-prior_order_age / HORIZON_DAYS)).alias("recent_orders"),
            F.bool_or(age_days.between(1 - HORIZON_DAYS, 0)).alias("ordered_again"),
        )
        .filter(F.col("prior_orders") > 0)
    )


def _with_features(customers: DataFrame) -> DataFrame:
    # Expected orders since the last one at the customer's average rate. Adding 30 days smooths it for new accounts.
    missed_orders = (
        F.col("recency_days") * F.col("prior_orders") / (F.col("tenure_days") + 30)
    )
    features = (
        "prior_orders",
        "recency_days",
        "tenure_days",
        "recent_orders",
        missed_orders,
    )
    return customers.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, features)))
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the last 90 days, returning each customer's predicted order probability and actual outcome."""
    view = CurrentView(spark, data_dir)
    return predict_repeat_orders(view.orders, F.date_sub(view.today, HORIZON_DAYS))
