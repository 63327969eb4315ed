"""Product centrality in the co-purchase graph.

The edge between two products is weighted by the number of baskets that contain both. Edges are never
materialized: a product's neighbour sum is the sum over its baskets minus its own contribution.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.concurrency import run_concurrently
from strata.graphs.baskets import basket_members, join_basket_contents
from strata.layers.current import CurrentView
from strata.operators.blocks import Blocks, in_blocks
from strata.operators.joins import lookup_join, with_shuffle_hint
from strata.sources.scratch import IterationState, materialize

DAMPING = 0.85
# Maximum relative error of any score compared with its converged value.
TOLERANCE = 5e-4


def copurchase_rank(orders: DataFrame) -> DataFrame:
    """Return the number of ``neighbours`` and the weighted PageRank ``score`` of each product in any basket."""
    members = materialize(basket_members(orders))
    products = members.groupBy("product_id").agg(
        F.sum(F.col("size") - 1).alias("degree"),
        F.max(F.struct("size", "basket_id")).alias("widest"),
    )
    products = materialize(
        products.sortWithinPartitions("widest").withColumn(
            "slot", F.monotonically_increasing_id()
        )
    )

    linked_members = members.filter(F.col("size") > 1)
    linked_products = products.filter(F.col("degree") > 0)
    metrics = [_unnormalized_pagerank, _count_neighbours]
    raw_scores, neighbours = run_concurrently(
        orders.sparkSession, lambda fn: fn(linked_members, linked_products), metrics
    )
    ranked = products.select("product_id").join(
        with_shuffle_hint(neighbours), "product_id", "left"
    )
    ranked = ranked.join(with_shuffle_hint(raw_scores), "product_id", "left").fillna(
        {"neighbours": 0, "visits": 1.0}
    )
    total_score = ranked.agg(F.sum("visits")).scalar()
    return ranked.select(
        "product_id", "neighbours", (F.col("visits") / total_score).alias("score")
    )


def _unnormalized_pagerank(members: DataFrame, products: DataFrame) -> DataFrame:
    """Compute unnormalized PageRank as ``visits``, on a scale where an isolated product scores 1.

    With degrees D and edge weights W, the scores are D x where (D - DAMPING W) x = 1. The system is symmetric,
    so the conjugate gradient method needs far fewer passes over the baskets than power iteration. If every
    residual is at most e in magnitude, every score has a relative error of at most e.
    """
    degree, residual, direction, matvec = map(
        F.col, ("degree", "residual", "direction", "image")
    )
    state = products.select(F.col("product_id").alias("node"), "degree").withColumns(
        {"x": F.lit(0.0), "residual": F.lit(1.0), "direction": F.lit(0.0)}
    )
    with in_blocks(
        members.select("basket_id", "product_id").toDF("group", "node")
    ) as blocks:
        iterations, previous_rho = IterationState(), None
        while True:
            max_residual, rho = state.agg(
                F.max(F.abs(residual)), F.sum(residual * residual / degree)
            ).first()
            if max_residual is None or max_residual <= TOLERANCE / 2:
                return state.select(
                    F.col("node").alias("product_id"),
                    (F.col("x") * degree).alias("visits"),
                )
            if not math.isfinite(rho):
                raise ArithmeticError("the residual of the rank is not finite")
            beta = rho / previous_rho if previous_rho else 0.0
            state = state.withColumn("direction", residual / degree + beta * direction)
            state = iterations.advance(_with_matrix_vector_product(state, blocks))
            step_size = rho / state.agg(F.sum(direction * matvec)).first()[0]
            updates = {
                "x": F.col("x") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
            state = state.withColumns(updates).drop("image")
            previous_rho = rho


def _with_matrix_vector_product(state: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``image``, the product of the matrix D - DAMPING W and the ``direction`` vector."""

    def sum_neighbours(members: pa.Table, nodes: pa.Table) -> pa.Table:
        node_idx = pc.index_in(members["node"], nodes["node"]).to_numpy()
        basket_idx = pc.index_in(members["group"], members["group"]).to_numpy()
        contributions = nodes["direction"].to_numpy()[node_idx]
        incoming = np.bincount(basket_idx, contributions)[basket_idx] - contributions
        return pa.table(
            {
                "node": nodes["node"].cast(pa.int64()),
                "received": np.bincount(node_idx, incoming),
            }
        )

    partial_sums = blocks.apply(
        state.select("node", "direction"),
        sum_neighbours,
        "node bigint, received double",
    )
    neighbour_sums = partial_sums.groupBy("node").agg(
        F.sum("received").alias("received")
    )
    matvec = F.col("degree") * F.col("direction") - DAMPING * F.col("received")
    return state.join(with_shuffle_hint(neighbour_sums), "node").select(
        *state.columns, matvec.alias("image")
    )


def _count_neighbours(members: DataFrame, products: DataFrame) -> DataFrame:
    """Count each product's distinct neighbours without expanding its largest basket.

    The largest basket contributes its size minus one, and the other baskets add the products not in it.
    Baskets are unioned as bitmaps with 64 products per word. The products of a large basket have nearby
    ``slot`` numbers, so its bitmap needs few words.
    """
    members = lookup_join(
        members,
        with_shuffle_hint(products.select("product_id", "slot", "widest")),
        "product_id",
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (F.col("slot") % 64).cast("int")
    )
    bitmaps = members.groupBy(
        "basket_id", "size", F.shiftright("slot", 6).alias("word")
    ).agg(F.bit_or(bit).alias("bits"))
    bitmaps = materialize(bitmaps)

    other_baskets = members.filter(
        F.col("basket_id") != F.col("widest.basket_id")
    ).drop("slot")
    neighbour_bitmaps = (
        join_basket_contents(other_baskets, bitmaps)
        .groupBy("product_id", F.col("widest.basket_id").alias("basket_id"), "word")
        .agg(F.bit_or("bits").alias("reached"))
    )
    extra_neighbours = F.bit_count(
        F.col("reached").bitwiseAND(F.bitwise_not(F.coalesce("bits", F.lit(0))))
    )
    counts = lookup_join(
        neighbour_bitmaps, with_shuffle_hint(bitmaps), ["basket_id", "word"]
    )
    counts = counts.select("product_id", extra_neighbours.alias("partners"))
    counts = counts.union(products.select("product_id", F.col("widest.size") - 1))
    return materialize(
        counts.groupBy("product_id").agg(F.sum("partners").alias("neighbours"))
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph."""
    return copurchase_rank(CurrentView(spark, data_dir).orders)
