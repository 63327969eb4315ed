"""Tests that exact distinct counts scale with input size by adding tasks rather than enlarging them."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.layers.gold import gold_popular_products
from strata.quality.profiles import silver_orders_profile
from tests.builders import make_df, order, product, write_datasets
from tests.support import to_sorted_rows, settings

# Spark counts each file as at least 4 MB, so this many small files are planned like a large table.
NUM_FILES = 24


def get_shuffle_partition_count(plans, key):
    """Return the partition count of the single shuffle whose last partitioning column is ``key``."""
    (num_partitions,) = set(
        re.findall(rf"hashpartitioning\([^)]*\b{key}#\w+, (\d+)\)", "".join(plans))
    )
    return int(num_partitions)


def test_profile_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, written_plans
):
    orders_df = make_df(
        spark,
        "order_snapshots",
        [order(order_id, 1, [(7, 1), (8, 1)]) for order_id in range(NUM_FILES)],
    )
    orders_df.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "order_snapshots.parquet")
    )
    original_conf = spark.conf.getAll
    result_df = silver_orders_profile(spark, str(tmp_path))
    assert get_shuffle_partition_count(written_plans, "value") >= NUM_FILES
    assert result_df.sparkSession is spark and spark.conf.getAll == original_conf
    order_id_stats_df = result_df.filter("column_name = 'order_id'").drop(
        "pulled_at", "column_name"
    )
    assert to_sorted_rows(order_id_stats_df) == [
        (2 * NUM_FILES, 0, NUM_FILES, 0, NUM_FILES - 1)
    ]


def test_popular_products_shuffle_partitions_scale_with_silver_size(
    spark, tmp_path, written_plans
):
    orders = [order(order_id, 1, [(7, 2)]) for order_id in range(NUM_FILES)]
    data_dir = write_datasets(
        tmp_path, order_snapshots=orders, product_snapshots=[product(7)]
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        result_df = gold_popular_products(spark, data_dir)
    assert get_shuffle_partition_count(written_plans, "order_id") >= NUM_FILES
    assert result_df.sparkSession is spark
    assert to_sorted_rows(
        result_df.select("product_id", "total_quantity_sold", "total_orders")
    ) == [(7, 2 * NUM_FILES, NUM_FILES)]


def test_large_table_file_is_splittable_across_tasks(spark, lake):
    table = lake.table("numbers")
    table.append(
        spark.range(2_500_000, numPartitions=1).select(F.xxhash64("id").alias("number"))
    )
    (file,) = Path(table.folder.path).rglob("*.parquet")
    assert pq.ParquetFile(file).num_row_groups >= 3
