"""Iterative processing of group memberships without shuffling them or broadcasting on each iteration.

Memberships are hash-partitioned by group into blocks once and cached. Each iteration sends a node's values once to
every block that contains the node, regardless of how many of the block's groups it belongs to.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import with_shuffle_hint

# Target rows per block. A task holds one block in memory at a time, so larger inputs get more blocks.
BLOCK_ROWS = 2_000_000


class Blocks(NamedTuple):
    """Cached ``members`` with their ``block``, node-to-block ``routes``, and the ``number`` of blocks."""

    members: DataFrame
    routes: DataFrame
    number: int

    def apply(
        self,
        nodes: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's members and matching rows of ``nodes``, which must be unique by ``node``."""
        routed = nodes.join(with_shuffle_hint(self.routes), "node").select(
            *nodes.columns, F.explode("blocks")
        )
        # Re-alias the columns to avoid ambiguous references, since they may share lineage with the members.
        partitioned = routed.toDF(*nodes.columns, "block").repartitionById(
            self.number, "block"
        )
        return (
            self.members.groupBy("block")
            .cogroup(partitioned.groupBy("block"))
            .applyInArrow(func, schema)
        )


@contextmanager
def in_blocks(members: DataFrame) -> Iterator[Blocks]:
    """Partition (``group``, ``node``) rows into cached blocks. The input is read twice, so it should be a scan."""
    num_blocks = max(
        members.sparkSession.sparkContext.defaultParallelism,
        math.ceil(members.count() / BLOCK_ROWS),
    )
    blocks_df = members.withColumn(
        "block", F.pmod(F.xxhash64("group"), F.lit(num_blocks)).cast("int")
    )
    blocks_df = (
        blocks_df.repartitionById(num_blocks, "block")
        .sortWithinPartitions("block")
        .persist()
    )
    routes = (
        blocks_df.select("block", "node")
        .distinct()
        .groupBy("node")
        .agg(F.collect_list("block").alias("blocks"))
    )
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        routes.persist().count()
        yield Blocks(blocks_df, routes, num_blocks)
    finally:
        routes.unpersist()
        blocks_df.unpersist()
