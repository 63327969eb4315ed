"""Deterministically shuffle rows into evenly sized shards using only DataFrame functions.

Rows are numbered in ``doc_id`` order, and a keyed Feistel network permutes the row numbers. Shard and slot are
derived arithmetically from the permuted number, so a loader can locate any row without a lookup. The network
operates on a ``width * height`` domain just large enough for all rows, and out-of-range values are permuted
again until they are in range (cycle walking). See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.corpus import row_hash
from strata.llm.execution import bind, store_with_row_ids
from strata.operators.running import running_totals

FEISTEL_STEPS = 8


def shuffled_position(row_number: Column, row_count: int, seed: int) -> Column:
    """Map ``row_number`` to its position in a seeded permutation of the range 0 to ``row_count - 1``."""
    width = math.isqrt(row_count) + 1
    height = row_count // width + 1

    def feistel_round(value: Column, round_no: Column) -> Column:
        # Each round swaps the two halves along with their moduli.
        low_size = F.when(round_no % 2 == 0, width).otherwise(height).cast("long")
        high_size = width + height - low_size
        high = F.call_function("div", value, low_size)
        low = value % low_size
        return (
            low * high_size
            + (high + F.pmod(F.xxhash64(F.lit(seed), round_no, low), high_size))
            % high_size
        )

    def permute(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(FEISTEL_STEPS - 1)), value, feistel_round
        )

    def cycle_walk(start: Column) -> Column:
        # Each out-of-range value is visited at most once, which bounds the number of iterations.
        iterations = F.sequence(F.lit(1), F.lit(width * height - row_count))
        position = F.aggregate(
            iterations,
            start,
            lambda acc, _: F.when(acc < row_count, acc).otherwise(permute(acc)),
        )
        return F.when(start < row_count, start).otherwise(position)

    return bind(permute(row_number.cast("long")), cycle_walk)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct with its zero-based ``row_number``, ``shard`` and ``slot``.

    Shard row counts differ by at most one, and slots are contiguous. The result depends on the rows and the seed,
    not on input order or partitioning. Null ``doc_id`` values sort first, ties on ``doc_id`` are broken by a
    hash of all columns, and duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = store_with_row_ids(
        docs.select("doc_id", row_hash().alias("tie"), F.struct("*").alias("row")), "id"
    )
    # Sort only these three key columns, not the full rows.
    sort_keys = [F.col("doc_id"), F.col("tie"), F.col("id")]
    ranked = running_totals(rows.select(*sort_keys), sort_keys, rank=F.lit(1))
    row_numbers = ranked.select("id", (F.col("rank") - 1).alias("row_number"))
    positions = row_numbers.withColumn(
        "position", shuffled_position(F.col("row_number"), rows.count(), seed)
    )
    return rows.join(positions, "id").select(
        "row",
        "row_number",
        (F.col("position") % num_shards).cast("int").alias("shard"),
        F.call_function("div", F.col("position"), F.lit(num_shards)).alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write ``slot`` and ``row`` as Parquet, with a new ``path/shard=<n>`` partition directory per shard.

    A shard may be written by multiple tasks. Reading its files in name order returns the rows in slot order.
    """
    sharded = assign_shards(docs, num_shards, seed).select("shard", "slot", "row")
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
