"""Tests for the generic operators: results against brute-force references, and skew handling in query plans."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from strata.concurrency import repartition_small_scan
from strata.layers.bronze import flatten_orders
from strata.layers.current import CurrentView
from strata.layers.gold import customer_revenue
from strata.operators.components import connected_components
from strata.operators.joins import join_next, lookup_join
from strata.operators.running import running_totals, with_quantile_scores
from strata.operators.versions import earliest, latest, latest_parts
from tests.builders import make_df, order
from tests.support import assert_same_rows, get_executed_plan, to_sorted_rows, settings


@pytest.fixture
def large(spark):
    """Yield a session that plans as if tables were too large to broadcast or coalesce into one partition."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, conf):
        yield spark


def test_latest_and_earliest_return_whole_rows_including_nulls(spark):
    rows = [
        order(1, 5, pull=2),
        order(1, None, pull=2),
        order(1, 6),
        order(1, 7),
        order(None, 8),
    ]
    snapshots_df = make_df(spark, "order_snapshots", rows)
    assert to_sorted_rows(
        latest(snapshots_df, "id").select("id", "user_id", "record_no")
    ) == [(1, None, 2)]
    assert to_sorted_rows(
        earliest(snapshots_df, "id").select("id", "user_id", "record_no")
    ) == [(1, 6, 3)]


def test_latest_parts_returns_deduplicated_lines_of_latest_version(spark):
    rows = [
        order(1, lines=[(5, 1)] * 3, pull=2),
        order(1, lines=[(6, 1)] * 2, pull=2),
        order(1),
        order(None),
    ]
    lines_df = flatten_orders(make_df(spark, "order_snapshots", rows))
    latest_df = latest_parts(lines_df.union(lines_df), "order_id", part="line_no")
    assert to_sorted_rows(latest_df.select("line_no", "product_id")) == [(1, 6), (2, 6)]
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(latest_df))


def test_revenue_prunes_columns_and_deduplicates_before_shuffle(spark, shops):
    current_view = CurrentView(spark, shops["sample"])
    plan = get_executed_plan(
        customer_revenue(current_view.lines, current_view.products)
    )
    scanned_columns = " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    assert "price" in scanned_columns and not re.search(
        "order_date|description|title", scanned_columns
    )
    assert "partial_max_by" in plan


def test_lookup_join_splits_skewed_partition_unlike_plain_join(large):
    skewed_key = (
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    fact_df = large.range(0, 200_000, 1, 8).select(
        skewed_key, F.xxhash64("id").alias("value")
    )
    dimension_df = large.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()

    def get_join_plan(joined_df):
        return get_executed_plan(joined_df.agg(F.max("value"), F.sum("count")))

    assert "skew=true" not in get_join_plan(fact_df.join(dimension_df, "key", "left"))
    assert "skew=true" in get_join_plan(lookup_join(fact_df, dimension_df, "key"))


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df = spark.range(0, 1000, 1, 1)
    parallel_df = spark.range(0, 1000, 1, parallelism)
    assert repartition_small_scan(parallel_df, "id") is parallel_df
    assert (
        repartition_small_scan(single_partition_df, "id").rdd.getNumPartitions()
        == parallelism
    )


def test_join_next_matches_next_timestamp_across_buckets(large):
    rng = random.Random(1)
    left = [(rng.choice("abc"), rng.randrange(-50, 300)) for _ in range(200)] + [
        ("a", None)
    ]
    right = [(rng.choice("abd"), rng.randrange(-40, 250)) for _ in range(40)] + [
        ("a", None)
    ]

    def make_events(rows, time_col):
        df = large.createDataFrame(rows, f"key string, {time_col} int")
        return df.withColumn(f"{time_col}_at", F.timestamp_seconds(time_col))

    def find_next_time(left_key, left_ts):
        candidates = (
            ts
            for key, ts in right
            if key == left_key and None not in (left_ts, ts) and ts >= left_ts
        )
        return min(candidates, default=None)

    joined_df = join_next(
        make_events(left, "ask"),
        make_events(right, "offer"),
        ["key"],
        "ask_at",
        "offer_at",
        bucket_seconds=10,
    )
    assert_same_rows(
        joined_df.select("key", "ask", "offer"),
        [(*row, find_next_time(*row)) for row in left],
    )


def test_running_totals_accumulate_across_range_partitions(large):
    rng = random.Random(1)
    rows = [(key, rng.choice([5, rng.randrange(-9, 99)])) for key in range(500)]
    ordered = sorted(rows, key=lambda row: (-row[1], row[0]))
    sums = accumulate(value for _, value in ordered)
    df = large.createDataFrame(rows, "key int, value int")
    totals_df = running_totals(
        df, [F.desc("value"), F.col("key")], rank=F.lit(1), sum=F.col("value")
    )
    assert_same_rows(
        totals_df,
        [
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(ordered, sums), start=1)
        ],
    )


def test_equal_values_get_equal_quantile_scores(large):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, 9]), rng.randrange(100)) for _ in range(203)]
    scored_df = with_quantile_scores(
        large.createDataFrame(rows, "a int, b int"),
        {"x": F.col("a"), "y": -F.col("b")},
        5,
    )
    ranks = [
        (sum(a < row[0] for a, _ in rows), sum(b > row[1] for _, b in rows))
        for row in rows
    ]
    assert_same_rows(
        scored_df,
        [
            (*row, 1 + 5 * x // 203, 1 + 5 * y // 203)
            for row, (x, y) in zip(rows, ranks)
        ],
    )


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    nodes = random.Random(1).sample(range(-1000, 1000), 500)
    chain = nodes[:300]
    cycle = nodes[300:400]
    star = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((max(star), node) for node in star),
    ]
    expected = [
        (node, min(group))
        for group in (chain, cycle, star)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges * 2, "a long, b long")),
        expected,
    )
