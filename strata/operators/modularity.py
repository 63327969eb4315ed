"""Community detection on group memberships, using the Louvain method with synchronous node updates.

See Blondel et al., "Fast unfolding of communities in large networks" (2008), and for the weights Kumar et al.,
"Hypergraph clustering by iteratively reweighted modularity maximization" (2020). A node has one unit of weight per
group, split among the group's other members, so large groups produce weak edges; in a singleton group, the unit is
a self-loop. Modularity counts only intra-community weight above that expected for the community's volume, so hubs
do not merge everything into one community.

Node pairs are never materialized. Each group counts its members per community and gives each member its best other
community as a candidate. Memberships stay in their blocks, and an iteration shuffles only nodes and edge weights
pre-aggregated per block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.blocks import Blocks, in_blocks
from strata.operators.joins import lookup_join, with_shuffle_hint
from strata.sources.scratch import IterationState

# Moving every node at once would make neighbours swap communities indefinitely. One node in each swap moves to the
# lower-volume community, so only this fraction of such moves is applied, and none in the first iteration.
LIGHTER_MOVE_SHARE = 0.3
# Degree per salt bucket, used to spread a hub's candidate communities across tasks.
_LANE_DEGREE = 10_000


class _CommunityAssignment(NamedTuple):
    """Nodes with their current and preferred community.

    ``modularity`` omits a constant term. ``prospect`` sums each node's potential gain if no other node moved.
    """

    nodes: DataFrame
    modularity: float
    prospect: float


def find_communities(members: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Assign each ``node`` a ``community``, given integer columns ``group``, ``size`` (of the group) and ``node``.

    Each level moves nodes between communities, then contracts the communities into the nodes of the next level. Both
    loops converge when the gain in modularity, which is at most 1, falls below ``tolerance``.
    """
    level_state = IterationState()
    label_state = IterationState()
    move_state = IterationState(keep=2)
    members = members.select(
        *(F.col(name).cast("bigint") for name in ("group", "size", "node"))
    )
    members = members.withColumn("weight", F.lit(1))
    total_weight = members.count()
    labels = members.select("node").distinct().withColumn("community", F.col("node"))
    while total_weight:
        with in_blocks(members) as blocks:
            level_labels, gain = _move_nodes(
                blocks, total_weight, tolerance, move_state
            )
            labels = label_state.advance(_relabel(labels, level_labels))
            if gain < tolerance:
                break
            members = level_state.advance(_contract_graph(blocks, level_labels))
    level_state.clear()
    move_state.clear()
    return labels


def _move_nodes(
    blocks: Blocks, total_weight: int, tolerance: float, state: IterationState
) -> tuple[DataFrame, float]:
    """Run the local moving phase to convergence and return the community labels and modularity gain."""
    nodes = (
        blocks.members.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", F.col("node"))
    )
    initial = best = _evaluate_moves(nodes, blocks, total_weight, state)
    iteration, move_fraction = 0, 1.0
    while best.prospect * move_fraction >= tolerance:
        iteration += 1
        random_value = F.pmod(F.xxhash64("node", F.lit(iteration)), 2**30) / 2**30
        damping = LIGHTER_MOVE_SHARE if iteration > 1 else 0
        should_move = random_value < move_fraction * F.when(
            F.col("prefers_heavier"), 1.0
        ).otherwise(damping)
        candidate = _evaluate_moves(
            _apply_moves(best.nodes, should_move), blocks, total_weight, state
        )
        if candidate.modularity > best.modularity:
            best = candidate
        else:
            # Each move improves modularity on its own, so these conflicted. Roll back and retry with fewer.
            state.undo()
            move_fraction /= 2
    # Remaining singletons gain too little to justify another iteration, but can join a larger community without one.
    final_nodes = _apply_moves(best.nodes, F.col("is_alone") & F.col("prefers_heavier"))
    return final_nodes.drop("degree"), best.modularity - initial.modularity


def _apply_moves(nodes: DataFrame, should_move: Column) -> DataFrame:
    community = F.when(should_move, F.col("preferred")).otherwise(F.col("community"))
    return nodes.select("node", "degree", community.alias("community"))


def _evaluate_moves(
    nodes: DataFrame, blocks: Blocks, total_weight: int, state: IterationState
) -> _CommunityAssignment:
    """Score each node's current and candidate communities by edge weight above that expected for their volume."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    weights = _compute_community_weights(
        lookup_join(nodes, with_shuffle_hint(volumes), "community"),
        blocks,
        total_weight,
    )
    is_current = F.col("option.community") == F.col("community")
    degree = F.col("degree")
    expected = (
        degree
        / total_weight
        * (F.col("option.volume") - F.when(is_current, degree).otherwise(0))
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(F.col("tie") - expected, 9)
    current_score = F.max(F.when(is_current, score))
    current = F.max(F.when(is_current, F.col("option")))
    preferred = F.max_by("option", F.struct(score, is_current, "option"))
    scored = weights.groupBy("node", "degree", "community").agg(
        preferred["community"].alias("preferred"),
        (preferred > current).alias("prefers_heavier"),
        (current["volume"] == degree).alias("is_alone"),
        (current_score / total_weight).alias("modularity"),
        (2 * (F.max(score) - current_score) / total_weight).alias("prospect"),
    )
    scored = state.advance(scored)
    return _CommunityAssignment(
        scored, *scored.agg(F.round(F.sum("modularity"), 9), F.sum("prospect")).first()
    )


def _compute_community_weights(
    nodes: DataFrame, blocks: Blocks, total_weight: int
) -> DataFrame:
    """Compute each node's edge weight (``tie``) to its current community and its groups' candidates (``option``)."""

    def compute_block_weights(members: pa.Table, nodes: pa.Table) -> pa.Table:
        # Index communities by volume and id, which break ties between equal scores.
        nodes = nodes.sort_by([("volume", "ascending"), ("community", "ascending")])
        node = pc.index_in(members["node"], nodes["node"]).to_numpy().astype(np.int64)
        community = pc.index_in(nodes["community"], nodes["community"]).to_numpy()[node]
        group = (
            pc.index_in(members["group"], members["group"].unique())
            .to_numpy()
            .astype(np.int64)
        )
        weight = members["weight"].to_numpy()
        num_peers = np.maximum(members["size"].to_numpy() - 1, 1)

        _, first_idx, inverse_idx = np.unique(
            group * len(nodes) + community, return_index=True, return_inverse=True
        )
        totals = np.bincount(inverse_idx, weight)[inverse_idx]
        score = (
            totals / num_peers - nodes["volume"].to_numpy()[community] / total_weight
        )
        # Rank one representative per community in each group, best last. Members of the best get the runner-up.
        ranked = first_idx[np.lexsort((score[first_idx], group[first_idx]))]
        num_communities = np.bincount(group[first_idx])
        best_idx = (np.cumsum(num_communities) - 1)[group]
        src = np.flatnonzero(num_communities[group] > 1)
        dst = ranked[(best_idx - (community[ranked[best_idx]] == community))[src]]

        pairs = np.concatenate(
            [node * len(nodes) + community, node[src] * len(nodes) + community[dst]]
        )
        pair_weights = np.concatenate(
            [
                weight * (totals - weight) / num_peers,
                weight[src] * totals[dst] / num_peers[src],
            ]
        )
        pairs, pair_idx = np.unique(pairs, return_inverse=True)
        src_nodes = nodes.select(["node", "degree", "community"]).take(
            pairs // len(nodes)
        )
        candidates = nodes.select(["volume", "community"]).take(pairs % len(nodes))
        names = [*src_nodes.column_names, "volume", "option", "tie"]
        return pa.table(
            [
                *src_nodes.columns,
                *candidates.columns,
                np.bincount(pair_idx, pair_weights),
            ],
            names,
        )

    schema = "node bigint, degree bigint, community bigint, volume bigint, option bigint, tie double"
    return (
        blocks.apply(nodes, compute_block_weights, schema)
        .withColumn(
            "lane", F.pmod(F.xxhash64("option"), F.ceil(F.col("degree") / _LANE_DEGREE))
        )
        .repartition("node", "lane")
        .groupBy("node", "lane", "degree", "community", "volume", "option")
        .agg(F.sum("tie").alias("tie"))
        .withColumn("option", F.struct("volume", F.col("option").alias("community")))
    )


def _contract_graph(blocks: Blocks, level_labels: DataFrame) -> DataFrame:
    """Build the next level's memberships by collapsing communities into nodes and summing ``weight`` per group."""

    def contract_block(members: pa.Table, nodes: pa.Table) -> pa.Table:
        joined = members.join(nodes, "node", use_threads=False)
        sums = joined.group_by(
            ["group", "size", "community"], use_threads=False
        ).aggregate([("weight", "sum")])
        return sums.rename_columns({"community": "node", "weight_sum": "weight"})

    schema = "group bigint, size bigint, node bigint, weight bigint"
    return blocks.apply(
        level_labels.select("node", "community"), contract_block, schema
    )


def _relabel(labels: DataFrame, level_labels: DataFrame) -> DataFrame:
    """Map each ``community``, which is a node at this level, to its newly assigned community."""
    joined = lookup_join(
        labels, with_shuffle_hint(level_labels.toDF("community", "_label")), "community"
    )
    return joined.select("node", F.col("_label").alias("community"))
