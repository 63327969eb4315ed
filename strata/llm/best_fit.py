"""Best-fit decreasing bin packing in bulk-synchronous passes.

Each pass range-sorts the pending items together with the gaps (remaining capacity) of the open bins, largest first,
and pairs them by bracket matching: a gap opens a bracket, and an item closes the innermost open one. That is the
item's successor, the smallest gap that fits and is not taken by a larger item. Items competing for a gap are thus
assigned in rank order. Bracket depth is a prefix sum, so all range partitions are processed in parallel, and an
item's gap is the preceding bracket at the same depth. Gaps are then updated, and unmatched items go to the next pass.

A gap opens one bracket for each copy of the largest pending item it could hold, so a bin can take many small items
per pass. A pass opens only as many new bins as a lower bound for the pending items requires. The number of passes
depends on the size distribution, not the number of items; a typical corpus takes about ten. Only counts are
collected to the driver: two rows per size, and one per range partition.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.execution import store


def best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Assign each item a zero-based ``bin`` and an ``offset`` within it, packing items contiguously from offset 0.

    ``items`` must have a unique long ``id``, a ``size`` from 1 to ``capacity`` and a long ``rank`` that breaks ties
    on size. The result has the columns ``id``, ``bin`` and ``offset``, and is empty if there are no items.
    """
    null_long = F.lit(None).cast("long")
    initial_cols = {
        "size": F.col("size").cast("long"),
        "bin": null_long,
        "offset": null_long,
    }
    # State rows are pending items (id only), gaps (bin only) or newly placed items (both id and bin).
    state = items.select("id", "rank", "size").withColumns(initial_cols)
    states = []
    num_bins = 0
    while True:
        states.append(state := _range_sort(state))
        active_df = state.filter(F.col("offset").isNull())
        runs = _size_runs(active_df)
        sizes, counts, is_item = (
            runs[name].to_numpy() for name in ("size", "count", "is_item")
        )
        if not is_item.any():
            placed = reduce(DataFrame.unionByName, states).filter(
                F.col("offset").isNotNull()
            )
            return placed.select("id", "bin", "offset")
        if not 1 <= sizes.min() <= sizes.max() <= capacity:
            raise ValueError(f"sizes must lie between 1 and {capacity}")
        num_new_bins = new_bins_lower_bound(sizes, counts, is_item, capacity)
        state = _apply_bin_assignments(
            _sweep(active_df, runs, range(num_bins, num_bins + num_new_bins), capacity),
            capacity,
        )
        num_bins += num_new_bins


def new_bins_lower_bound(
    sizes: np.ndarray, counts: np.ndarray, is_item: np.ndarray, capacity: int
) -> int:
    """Compute a lower bound on the number of new bins needed in addition to the existing gaps.

    Items of at least a given size fit only into gaps of at least that size. Any excess over what those gaps can
    hold, by volume or by item count, requires new bins.

    While there are items that fit only one, two or three to a bin, bins are opened for the largest such size class
    only. Items in that class then share bins, instead of each taking a bin that smaller items would fill better.
    """
    items_per_bin = capacity // sizes[is_item].max()
    if items_per_bin <= 3:
        counts = np.where(sizes > capacity // (items_per_bin + 1), counts, 0)

    def suffix_sum_by_size(values: np.ndarray) -> np.ndarray:
        by_size = np.zeros(capacity + 1, np.int64)
        np.add.at(by_size, sizes, values)
        return by_size[::-1].cumsum()[::-1]

    item_counts = suffix_sum_by_size(counts * is_item)
    gap_counts = suffix_sum_by_size(counts * ~is_item)
    volume_bound = -(
        -suffix_sum_by_size(np.where(is_item, counts, -counts) * sizes).max()
        // capacity
    )
    count_bounds = (
        -((gap_counts[size::size].sum() - item_counts[size]) // (capacity // size))
        for size in set(sizes[is_item])
    )
    return int(max(0, volume_bound, *count_bounds))


def _range_sort(state: DataFrame) -> DataFrame:
    """Sort by descending size, gaps before items, adding a ``position`` that is consecutive within each ``range``."""
    sort_cols = [F.desc("size"), F.col("id").isNotNull(), F.col("rank"), F.col("id")]
    sorted_df = state.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return store(
        sorted_df.withColumns(
            {
                "range": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )


def _size_runs(active_df: DataFrame) -> pa.Table:
    """Collect the runs of equal-sized gaps or items within each range partition, in sort order."""
    runs = active_df.groupBy("range", "size", F.col("id").isNotNull().alias("is_item"))
    return (
        runs.agg(F.min("position").alias("first"), F.count("*").alias("count"))
        .toArrow()
        .sort_by("first")
    )


def _sweep(
    active_df: DataFrame, runs: pa.Table, new_bins: range, capacity: int
) -> DataFrame:
    """Return all gaps, including new bins, and all items, each with the ``bin`` of its successor gap, if any."""
    spark = active_df.sparkSession
    sizes, counts, is_item = (
        runs[name].to_numpy() for name in ("size", "count", "is_item")
    )
    max_item_size = int(sizes[is_item].max())
    steps = np.where(is_item, -1, np.maximum(sizes // max_item_size, 1))
    new_bin_step = capacity // max_item_size
    start_depths = (
        len(new_bins) * new_bin_step + np.cumsum(steps * counts) - steps * counts
    )
    runs_df = spark.createDataFrame(
        runs.append_column("step", [steps]).append_column("before", [start_depths])
    )

    columns = ["id", "rank", "size", "bin", "position", "step"]
    flagged_df = active_df.withColumn("is_item", F.col("id").isNotNull())
    existing_df = flagged_df.join(F.broadcast(runs_df), ["range", "size", "is_item"])
    depth = F.col("before") + (F.col("position") - F.col("first")) * F.col("step")
    # New bins sort before all other rows, with the lowest bin IDs innermost.
    bin_id = new_bins.stop - 1 - F.col("id")
    new_bins_df = spark.range(len(new_bins)).select(
        F.lit(None),
        -bin_id,
        F.lit(capacity),
        bin_id,
        F.lit(-1),
        F.lit(new_bin_step),
        F.col("id") * new_bin_step,
    )
    combined_df = existing_df.select(*columns, depth.alias("depth")).union(new_bins_df)

    levels = F.when(F.col("step") < 0, F.array("depth")).otherwise(
        F.sequence(F.col("depth") + 1, _top_level())
    )
    brackets = combined_df.withColumn("level", F.explode(levels))
    # Window partitions stay bounded: a level has at most one gap and one item per size, regardless of row count.
    previous_bin = F.lag("bin").over(Window.partitionBy("level").orderBy("position"))
    matched = brackets.withColumn("bin", F.coalesce("bin", previous_bin))
    return matched.filter(
        (F.col("step") < 0) | (F.col("level") == _top_level())
    ).select("id", "rank", "size", "bin")


def _top_level() -> Column:
    return F.col("depth") + F.col("step")


def _apply_bin_assignments(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to each bin's items and subtract their sizes from its gap. Drop the gap rows of full bins."""
    is_gap = F.col("id").isNull()
    is_pending = F.col("bin").isNull()
    bin_window = Window.partitionBy("bin", F.when(is_pending, F.col("id"))).orderBy(
        ~is_gap, F.desc("size"), "rank", "id"
    )
    running_window = bin_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    free_space = F.sum(F.when(is_gap, F.col("size")).otherwise(-F.col("size")))
    offset = F.when(
        ~is_gap & ~is_pending,
        capacity - free_space.over(running_window) - F.col("size"),
    )
    size = F.when(is_gap, free_space.over(full_window)).otherwise(F.col("size"))
    return matched.select(
        "id", "rank", size.alias("size"), "bin", offset.alias("offset")
    ).filter(F.col("size") > 0)
