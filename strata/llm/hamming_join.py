"""Hamming distance join on signatures using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Each signature is split into chunks. By the pigeonhole principle, two signatures that differ in fewer than
``chunks * (errors + 1)`` symbols have a chunk with at most ``errors`` mismatches. Each way of omitting that many
symbols from a chunk is a *mask*, and signatures that match under a mask share a *bucket*. Every pair within the
distance threshold is therefore guaranteed to share a bucket.

A bucket's full set of pairs is never materialized. Members are first paired with a single member, the *pivot*,
which connects a near-duplicate cluster of any size in linear time. Only members that remain disconnected are then
compared pairwise, in tiles of bounded size.

A *node* is a row with a unique long ``node``, a ``signature`` and the ``block`` that stores its data. Output pairs
are grouped by block: ``left_block``, ``right_block`` and the arrays ``lefts`` and ``rights``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import list_array, run_starts
from strata.operators.joins import lookup_join

PAIRS_SCHEMA = (
    "left_block long, right_block long, lefts array<long>, rights array<long>"
)

_COMPARISON_BATCH_SIZE = 8192
_PAIRS_PER_BATCH = 500_000


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index defined by the signature layout and the number of bucket members per tile side."""

    chunks: int = 26
    chunk_symbols: int = 5
    errors: int = 1
    tile_side: int = 1024

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    @cached_property
    def masks(self) -> list[list[int]]:
        """The symbol positions selected by each mask, ordered by chunk."""
        chunks = (
            range(start, start + self.chunk_symbols)
            for start in range(0, self.symbols, self.chunk_symbols)
        )
        return [
            list(positions)
            for chunk in chunks
            for positions in combinations(chunk, self.chunk_symbols - self.errors)
        ]

    def memberships(self, signatures: DataFrame) -> DataFrame:
        """Return ``bucket``, ``mask``, ``node`` and ``pivot`` for each bucket member, excluding singleton buckets."""
        masks = F.from_json(F.lit(str(self.masks)), "array<array<int>>")
        symbols = [
            F.col("signature")[F.col("kept")[idx]] for idx in range(len(self.masks[0]))
        ]
        # Encode the mask in the low bits of the bucket ID to avoid shuffling it as a separate column.
        mask_bits = len(self.masks).bit_length()
        bucket = (
            F.shiftleft(F.xxhash64(*symbols), mask_bits)
            .bitwiseOR(F.col("mask"))
            .alias("bucket")
        )
        masked = signatures.select(
            "node", "signature", F.posexplode(masks).alias("mask", "kept")
        )
        entries = masked.select(bucket, "node")
        bucket_stats = entries.groupBy("bucket").agg(
            F.min("node").alias("pivot"), F.count("*").alias("size")
        )
        shared_buckets = bucket_stats.filter(F.col("size") > 1).drop("size")
        return lookup_join(entries, shared_buckets, "bucket", "inner").withColumn(
            "mask", F.col("bucket").bitwiseAND(2**mask_bits - 1)
        )

    def pivot_pairs(self, memberships: DataFrame, nodes: DataFrame) -> DataFrame:
        """Pair each bucket's pivot with the other members that are within ``max_distance`` of it."""
        non_pivots = memberships.filter(F.col("node") != F.col("pivot"))
        pairs = non_pivots.select("pivot", "node").distinct().toDF("left", "right")
        for side in ("right", "left"):
            node_attrs = nodes.select("node", "signature", "block").toDF(
                side, f"{side}_signature", f"{side}_block"
            )
            pairs = lookup_join(pairs, node_attrs, side, "inner")
        mismatches = F.filter(
            F.zip_with("left_signature", "right_signature", lambda a, b: a != b),
            lambda x: x,
        )
        close_pairs = pairs.filter(F.size(mismatches) <= self.max_distance)
        array_cols = (F.array(side).alias(f"{side}s") for side in ("left", "right"))
        return close_pairs.select("left_block", "right_block", *array_cols)

    def other_pairs(
        self, memberships: DataFrame, nodes: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return non-pivot pairs within ``max_distance`` not connected in ``components`` (``node``, ``component``).

        Members outside a bucket's largest component are the queries and all members are candidates, so a few
        outliers in a bucket with a huge component take linear time.
        """
        labelled_nodes = lookup_join(nodes, components, "node").withColumn(
            "component", F.coalesce("component", "node")
        )
        non_pivots = memberships.filter(F.col("node") != F.col("pivot")).select(
            "bucket", "mask", "node"
        )
        members = non_pivots.join(
            labelled_nodes.select("node", "block", "component", "signature"), "node"
        )
        component_sizes = members.groupBy("bucket", "component").count()
        largest_component = F.max(F.struct("count", "component")).alias("top")
        bucket_stats = component_sizes.groupBy("bucket").agg(
            largest_component, F.sum("count").alias("all")
        )
        mixed_buckets = bucket_stats.filter(F.col("all") > F.col("top.count")).select(
            "bucket",
            F.col("top.component").alias("largest"),
            F.ceil((F.col("all") - F.col("top.count")) / self.tile_side).alias("rows"),
            F.ceil(F.col("all") / self.tile_side).alias("columns"),
        )

        def get_tile_id(row: Column, column: Column) -> Column:
            return row * F.col("columns") + column

        def build_range(count_col: str) -> Column:
            return F.sequence(F.lit(0), F.col(count_col) - 1)

        node_row, node_column = (
            F.pmod(F.xxhash64("node"), count_col) for count_col in ("rows", "columns")
        )
        is_outlier = F.col("component") != F.col("largest")
        row_tiles = F.transform(
            build_range("columns"), lambda column: get_tile_id(node_row, column)
        )
        column_tiles = F.transform(
            build_range("rows"), lambda row: get_tile_id(row, node_column)
        )
        tiles = F.when(is_outlier, F.array_union(row_tiles, column_tiles)).otherwise(
            column_tiles
        )
        tiled_members = lookup_join(
            members, mixed_buckets, "bucket", "inner"
        ).withColumn("tile", F.explode(tiles))
        role_flags = [
            is_outlier.alias("stray"),
            (
                is_outlier & (F.floor(F.col("tile") / F.col("columns")) == node_row)
            ).alias("asks"),
            (F.col("tile") % F.col("columns") == node_column).alias("answers"),
        ]
        member_list = F.collect_list(
            F.struct("node", "block", "component", *role_flags, "signature")
        ).alias("members")
        return (
            tiled_members.groupBy("bucket", "mask", "tile")
            .agg(member_list)
            .mapInArrow(self._join_tiles, PAIRS_SCHEMA)
        )

    def _join_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_pairs = [], 0
        for pairs in (pairs for batch in batches for pairs in self._close_pairs(batch)):
            buffer.append(pairs)
            n_pairs += pairs.shape[1]
            if n_pairs >= _PAIRS_PER_BATCH:
                yield _group_pairs_by_block(np.hstack(buffer))
                buffer, n_pairs = [], 0
        if buffer:
            yield _group_pairs_by_block(np.hstack(buffer))

    def _close_pairs(self, tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield matching pairs as arrays with four rows: left block, right block, left node and right node."""
        *fields, signatures = tiles["members"].flatten().flatten()
        node, block, component, is_outlier, is_query, is_candidate = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        signatures = signatures.flatten().to_numpy().reshape(-1, self.symbols)
        offsets = tiles["members"].offsets.to_numpy()
        for mask, (start, end) in zip(
            tiles["mask"].to_pylist(), pairwise(offsets - offsets[0])
        ):
            queries, candidates = start + np.flatnonzero(
                is_query[start:end]
            ), start + np.flatnonzero(is_candidate[start:end])
            candidate_signatures = signatures[candidates].T.copy()
            batch_size = 1 + _COMPARISON_BATCH_SIZE // (len(candidates) + 1)
            for query_batch in (
                queries[offset : offset + batch_size]
                for offset in range(0, len(queries), batch_size)
            ):
                rows, columns = np.nonzero(
                    self._reported(
                        signatures[query_batch, :, None] != candidate_signatures, mask
                    )
                )
                left = query_batch[rows]
                right = candidates[columns]
                should_emit = (component[left] != component[right]) & (
                    ~is_outlier[right] | (node[left] < node[right])
                )
                if should_emit.any():
                    endpoints = np.where(
                        block[left] <= block[right], [left, right], [right, left]
                    )[:, should_emit]
                    yield np.vstack([block[endpoints], node[endpoints]])

    def _reported(self, mismatches: np.ndarray, mask: int) -> np.ndarray:
        """Flag pairs within ``max_distance`` that match under no earlier mask. Input axes are (left, symbol, right)."""
        n_left, _, n_right = mismatches.shape
        by_chunk = mismatches.view(np.uint8).reshape(
            n_left, self.chunks, self.chunk_symbols, n_right
        )
        chunk_distances = by_chunk.sum(axis=2, dtype=np.uint8)
        chunk_idx, mask_offset = divmod(mask, len(self.masks) // self.chunks)
        should_report = (
            chunk_distances.sum(axis=1, dtype=np.uint16) <= self.max_distance
        )
        should_report &= (chunk_distances[:, :chunk_idx] > self.errors).all(axis=1)
        for earlier_mask in self.masks[mask - mask_offset : mask]:
            should_report &= mismatches[:, earlier_mask].any(axis=1)
        return should_report


def _group_pairs_by_block(pairs: np.ndarray) -> pa.RecordBatch:
    left_block, right_block, lefts, rights = pairs[:, np.lexsort(pairs[:2])]
    group_starts = np.flatnonzero(run_starts(left_block) | run_starts(right_block))
    offsets = np.append(group_starts, len(lefts))
    array_cols = {
        "lefts": list_array(lefts, offsets),
        "rights": list_array(rights, offsets),
    }
    return pa.record_batch(
        {
            "left_block": left_block[group_starts],
            "right_block": right_block[group_starts],
            **array_cols,
        }
    )
