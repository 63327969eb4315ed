"""Recovery drills that inject failures into the production loads, using real data in a scratch lake.

Run them to validate a new cluster or file system before deploying the hourly pipeline. Each returns counts from
the tables it wrote, which show whether any rows were lost or duplicated.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.audit.commits import summarize_commits
from strata.layers import bronze, silver
from strata.layers.landing import restore_files, split_at_last_file
from strata.operators.joins import lookup_join
from strata.operators.versions import split_at_latest_pull
from strata.plans import hourly
from strata.schemas import get_gold_table_path
from strata.sources.commit_logs import read_lake_log
from strata.sources.datasets import read_landed, read_responses, read_snapshots
from strata.sources.lake import Lake
from strata.sources.tables import Batch
from strata.streaming.loads import Load, consume_stream, run_loads


class DrillFailure(RuntimeError):
    """Raised by a drill to simulate a failure."""


def crash_after_write(load: Load) -> None:
    """Run a load, failing its next micro-batch after the write but before the checkpoint commit."""

    def write_then_fail(batch_df: DataFrame, batch: Batch) -> None:
        load.write(batch_df, batch)
        raise DrillFailure("stopped before the checkpoint was updated")

    try:
        consume_stream(load.stream, load.checkpoint, write_then_fail)
    except StreamingQueryException as error:
        if DrillFailure.__name__ not in str(error):
            raise


def bronze_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze orders load three times: without the last file, with no new files, and with the last file.

    Returns the table's line count and units per source file after each run.
    """
    lake, snapshots = Lake(spark), []
    earlier_files, last_file = split_at_last_file(
        read_landed(spark, data_dir, "orders")
    )
    for run_no, new_files in enumerate([earlier_files, None, last_file], start=1):
        if new_files is not None:
            restore_files(new_files, "orders", lake.landing)
        run_loads(bronze.load(lake, "orders"))
        snapshots.append(
            lake.table("bronze/orders").read().withColumn("run_no", F.lit(run_no))
        )
    return (
        reduce(DataFrame.union, snapshots)
        .groupBy("run_no", "source_file")
        .agg(F.count("*").alias("line_rows"), F.sum("quantity").alias("units"))
    )


def bronze_replay_new_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first order file, then simulate checkpoint loss and load all files into the same table.

    Returns each file's line, unit and order counts, and the number of checkpoints it was loaded under. The
    first file should be loaded twice, and no other file should be skipped.
    """
    lake = Lake(spark)
    landed = read_landed(spark, data_dir, "orders")
    is_first_file = F.col("source_file") == F.lit(
        landed.agg(F.min("source_file")).first()[0]
    )
    restore_files(landed.filter(is_first_file), "orders", lake.landing)
    run_loads(bronze.load(lake, "orders"))
    restore_files(landed.filter(~is_first_file), "orders", lake.landing)
    run_loads(
        replace(
            bronze.load(lake, "orders"),
            checkpoint=lake.checkpoint("bronze/orders_reloaded"),
        )
    )

    commits = summarize_commits(read_lake_log(lake)).select(
        F.col("commit_version").alias("table_version"), "query_id"
    )
    lines = lake.table("bronze/orders").read(with_version=True)
    file_stats = lines.groupBy("source_file").agg(
        F.count("*").alias("line_rows"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )
    load_counts = (
        lookup_join(
            lines.select("source_file", "table_version").distinct(),
            commits,
            "table_version",
        )
        .groupBy("source_file")
        .agg(F.count_distinct("query_id").cast("int").alias("loads"))
    )
    return file_stats.join(load_counts, "source_file")


def silver_retry_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the latest pull's silver load after its write and restart it, while a downstream stream reads silver.

    Returns the silver row count, silver units and downstream row count for each pull.
    """
    lake = Lake(spark)
    bronze_table, silver_table, sink_table = map(
        lake.table, ("bronze/orders", "silver/orders", "downstream/orders")
    )

    def run_downstream_load() -> None:
        run_loads(
            Load(
                silver_table.read_stream(),
                sink_table,
                lake.checkpoint("downstream/orders"),
            )
        )

    earlier_pulls, latest_pull = split_at_latest_pull(
        read_snapshots(spark, data_dir, "orders")
    )
    for new_snapshots, runner in [
        (earlier_pulls, run_loads),
        (latest_pull, crash_after_write),
        (None, run_loads),
    ]:
        if new_snapshots is not None:
            bronze_table.append(bronze.from_snapshots(new_snapshots, "orders"))
        runner(silver.load(lake, "orders"))
        run_downstream_load()

    silver_by_pull = silver_table.read().groupBy("pulled_at")
    downstream_counts = (
        sink_table.read()
        .groupBy("pulled_at")
        .agg(F.count("*").alias("downstream_rows"))
    )
    return silver_by_pull.agg(
        F.count("*").alias("silver_rows"), F.sum("quantity").alias("units")
    ).join(downstream_counts, "pulled_at", "full")


def hourly_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly pipeline twice; in the second run, silver fails after loading orders and is retried.

    Returns the gold customer revenue table, built from the latest version of each record.
    """
    lake = Lake(spark)
    responses = read_responses(spark, data_dir)
    earlier_pulls, _ = split_at_latest_pull(responses)
    hourly.run_once(lake, earlier_pulls)

    def fail_after_orders() -> None:
        run_loads(silver.load(lake, "orders"))
        raise DrillFailure("stopped before customers and products were loaded")

    stages = hourly.stages(lake, responses, dedupe=True)
    silver_attempts = iter([fail_after_orders, stages["silver"]])
    hourly.run_stages(
        {**stages, "silver": lambda: next(silver_attempts)()}, retry_delay=0
    )
    return lake.table(get_gold_table_path("customer_revenue", dedupe=True)).read()
