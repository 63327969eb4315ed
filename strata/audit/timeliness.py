"""Data freshness and outage reports for each lake's gold layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.audit.actions import (
    COMMIT_KEY,
    commit_time,
    first_commit_info,
    parse_actions,
)
from strata.functions.dates import SECONDS_PER_HOUR
from strata.operators.joins import join_next
from strata.sources.datasets import read_commit_log
from strata.sources.scratch import materialize


def commit_times(log: DataFrame) -> DataFrame:
    """Return each commit's timestamp as ``committed_at``, dropping commits without one."""
    return (
        parse_actions(log, "commitInfo")
        .groupBy(*COMMIT_KEY)
        .agg(commit_time(first_commit_info()).alias("committed_at"))
        .filter(F.isnotnull("committed_at"))
    )


def freshness_lag(
    log: DataFrame,
    bronze: str = "bronze/orders",
    silver: str = "silver/orders",
    gold: str = "gold/customer_revenue",
) -> DataFrame:
    """Compute the lag from each timestamped ``bronze`` commit through the next ``silver`` and then ``gold`` commit."""
    commits = materialize(
        commit_times(log.filter(F.col("table_path").isin(bronze, silver, gold)))
    )

    def select_commits(table: str, time_col: str, *extra_cols: str) -> DataFrame:
        return commits.filter(F.col("table_path") == table).select(
            "lake", *extra_cols, F.col("committed_at").alias(time_col)
        )

    bronze_commits = select_commits(bronze, "bronze_at", "commit_version")
    silver_to_gold = join_next(
        select_commits(silver, "silver_at"),
        select_commits(gold, "gold_at"),
        ["lake"],
        "silver_at",
        "gold_at",
    )
    bronze_to_gold = join_next(
        bronze_commits, materialize(silver_to_gold), ["lake"], "bronze_at", "silver_at"
    )
    return bronze_to_gold.withColumn(
        "lag_ms", F.unix_millis("gold_at") - F.unix_millis("bronze_at")
    )


def find_outages(log: DataFrame, period_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Find ranges of consecutive periods without a gold commit, between each lake's first and last commit.

    ``missed_runs`` counts the periods from ``outage_start`` to ``outage_end`` (exclusive). ``failed_runs`` counts
    those with a commit to another table, meaning the run started but did not finish. The rest have no commits.
    """
    period = F.col("period")
    is_published = F.col("published")
    # Pre-aggregate so the window has one row per period, regardless of how many commits a lake has.
    periods = (
        commit_times(log)
        .groupBy(
            "lake",
            F.floor(F.unix_seconds("committed_at") / period_seconds).alias("period"),
        )
        .agg(F.bool_or(F.col("table_path").startswith("gold/")).alias("published"))
    )
    lake_window = Window.partitionBy("lake").orderBy("period")
    start = F.min(F.when(is_published, period + 1).otherwise(period))
    end = F.max("next_active")
    return (
        periods.withColumn("publications", F.count_if(is_published).over(lake_window))
        .withColumn(
            "next_active", F.coalesce(F.lead(period).over(lake_window), period + 1)
        )
        .groupBy("lake", "publications")
        .agg(
            F.timestamp_seconds(start * period_seconds).alias("outage_start"),
            F.timestamp_seconds(end * period_seconds).alias("outage_end"),
            (end - start).alias("missed_runs"),
            F.count_if(~is_published).alias("failed_runs"),
        )
        .filter(F.col("missed_runs") > 0)
        .drop("publications")
    )


def layer_freshness_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each bronze orders load took to reach the gold customer revenue table."""
    return freshness_lag(read_commit_log(spark, data_dir))


def missed_hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lake's hours without a gold commit, distinguishing failed runs from runs that never started."""
    return find_outages(read_commit_log(spark, data_dir))
