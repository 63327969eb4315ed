"""Order anomaly scoring against per-customer baselines.

Baselines are leave-one-out: an order is compared with the customer's other orders. They are smoothed with a global
prior, so a first order is scored against all customers and a frequent customer's mostly against their own history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import total
from strata.layers.current import CurrentView
from strata.operators.joins import lookup_join
from strata.sources.scratch import materialize

# Weight of the global prior, as a pseudo-count of the customer's own orders.
SHOP_WEIGHT = 5
REVIEW_SCORE = 4.0
_ORDER = ("order_id", "customer_id", "order_date")
_ASPECTS = ("size", "value", "mix")


def score_orders(priced_lines: DataFrame) -> DataFrame:
    """Return the ``units``, ``order_value`` and anomaly scores of each order that has lines.

    ``size_score`` and ``value_score`` are log-scale z-scores against the customer's baseline. ``mix_score`` is
    the z-score of the order's category surprisal, floored at 0. Each is 0 where it cannot be computed.
    ``score`` is their Euclidean norm, ``main_reason`` names the largest in magnitude, and ``needs_review``
    flags scores of at least ``REVIEW_SCORE``.
    """
    orders = materialize(_measure_orders(priced_lines))
    prior = orders.agg(
        *(
            F.struct(F.avg(name), F.avg(F.col(name) ** 2)).alias(name)
            for name in _ASPECTS
        )
    ).first()
    customer_stats = orders.groupBy("customer_id").agg(
        *(_aggregate_moments(name).alias(f"all_{name}") for name in _ASPECTS)
    )

    z_scores = {
        f"{name}_score": _smoothed_z_score(
            F.col(name), F.col(f"all_{name}"), *prior[name]
        )
        for name in _ASPECTS
    }
    z_scores["mix_score"] = F.greatest(z_scores["mix_score"], F.lit(0.0))
    score = F.sqrt(sum(F.col(name) ** 2 for name in z_scores))
    reasons = [
        F.struct(F.abs(f"{name}_score").alias("weight"), F.lit(name).alias("name"))
        for name in _ASPECTS
    ]
    return (
        lookup_join(orders, customer_stats, "customer_id")
        .withColumns(z_scores)
        .select(
            *_ORDER,
            "units",
            "order_value",
            *z_scores,
            score.alias("score"),
            F.when(score > 0, F.greatest(*reasons)["name"]).alias("main_reason"),
            (score >= REVIEW_SCORE).alias("needs_review"),
        )
    )


def _measure_orders(priced_lines: DataFrame) -> DataFrame:
    """Compute each order's log-scaled ``size`` and ``value``, and its mean category surprisal as ``mix``."""
    by_category = priced_lines.groupBy(*_ORDER, "category")
    subtotals = materialize(
        by_category.agg(
            F.sum("quantity").alias("units"), total("amount").alias("value")
        )
    )
    global_shares = subtotals.groupBy("category").agg(
        (F.count("*") / subtotals.count()).alias("shop_share")
    )
    customer_counts = subtotals.groupBy("customer_id", "category").agg(
        (F.count("*") - 1).alias("other_parts")
    )
    customer_totals = subtotals.groupBy("customer_id").agg(
        F.count("*").alias("all_parts")
    )

    log_smoothed_count = F.log(F.col("other_parts") + SHOP_WEIGHT * F.col("shop_share"))
    orders = (
        lookup_join(
            lookup_join(subtotals, global_shares, "category"),
            customer_counts,
            ["customer_id", "category"],
        )
        .groupBy(*_ORDER)
        .agg(
            F.sum("units").alias("units"),
            total("value").alias("order_value"),
            F.count("*").alias("parts"),
            F.avg(log_smoothed_count).alias("familiarity"),
        )
    )
    return lookup_join(orders, customer_totals, "customer_id").select(
        *_ORDER,
        "units",
        "order_value",
        # asinh behaves like log for large amounts, but is also defined for returns and empty orders.
        F.asinh("units").alias("size"),
        F.asinh("order_value").alias("value"),
        (
            F.log(F.col("all_parts") - F.col("parts") + SHOP_WEIGHT)
            - F.col("familiarity")
        ).alias("mix"),
    )


def _aggregate_moments(name: str) -> Column:
    return F.struct(
        F.count(name).alias("count"),
        F.sum(name).alias("sum"),
        F.sum(F.col(name) ** 2).alias("squares"),
    )


def _smoothed_z_score(
    value: Column,
    moments: Column,
    prior_mean: float | None,
    prior_mean_sq: float | None,
) -> Column:
    """Return the leave-one-out z-score of ``value``, smoothed with a global prior of weight ``SHOP_WEIGHT``."""
    weight = moments["count"] - 1 + SHOP_WEIGHT
    mean = (moments["sum"] - value + SHOP_WEIGHT * F.lit(prior_mean)) / weight
    variance = (
        moments["squares"] - value**2 + SHOP_WEIGHT * F.lit(prior_mean_sq)
    ) / weight - mean**2
    return F.when(variance > 1e-9, (value - mean) / F.sqrt(variance)).otherwise(0.0)


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current order for anomalies in size, value and product mix, and flag outliers for review."""
    return score_orders(CurrentView(spark, data_dir).priced_lines)
