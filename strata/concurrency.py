"""Parallelism helpers: run independent jobs concurrently, repartition small scans, and limit task size for large ones."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Rows stored as hash table keys take about 30 times their compressed on-disk size.
SMALL_TASK_BYTES = 8 * 2**20


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to all items concurrently in the caller's job group. All calls finish before an error is raised."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def repartition_small_scan(
    df: DataFrame, *unique_key: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition a scan across all cores if it would leave at least half of them idle; otherwise return it as is.

    Spark sizes splits by compressed bytes, and repeated snapshots compress so well that a single split can
    hold a million order lines. ``in_ranges`` uses range partitioning to colocate adjacent keys and write fewer files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    repartition = df.repartitionByRange if in_ranges else df.repartition
    return (
        repartition(num_cores, *unique_key)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def small_task_session(
    spark: SparkSession, read_input: Callable[[SparkSession], DataFrame]
) -> SparkSession:
    """Return a copy of the session tuned for exact distinct counts over the scan that ``read_input`` returns.

    An exact distinct count holds nearly every row of a task in memory, both before and after the shuffle. The new
    session uses small splits and scales shuffle partitions with the split count, so more input produces more tasks
    rather than larger ones. ``spark`` is not modified.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name) or session.conf.get(name, None) is None:
            session.conf.set(name, value)
    for name in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        session.conf.set(
            name, min(_parse_byte_size(spark.conf.get(name)), SMALL_TASK_BYTES)
        )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * read_input(session).rdd.getNumPartitions(),
    )
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``64m`` or ``128MB`` to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
