"""Reports on each table's latest version, commit history and streaming writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.audit.actions import (
    COMMIT_KEY,
    TABLE_KEY,
    commit_time,
    first_commit_info,
    null_unless_files_logged,
    parse_integer,
    parse_actions,
)
from strata.operators.joins import lookup_join
from strata.schemas import LAKE_TABLES
from strata.sources.datasets import read_commit_log
from strata.sources.scratch import materialize


def latest_versions(
    log: DataFrame, tables: Sequence[str] = LAKE_TABLES, lakes: DataFrame | None = None
) -> DataFrame:
    """Return the latest version of each of ``tables`` per lake, with that commit's timestamp and operation.

    A table without log lines has the status "missing". ``lakes`` defaults to those in the log.
    """
    has_commit_info = F.col("commitInfo").isNotNull()
    precedence = F.struct(
        "commit_version", has_commit_info, -F.col("line_no").cast("bigint")
    )
    latest_commits = (
        parse_actions(log.filter(F.col("table_path").isin(*tables)), "commitInfo")
        .groupBy(*TABLE_KEY)
        .agg(
            F.max("commit_version").alias("latest_version"),
            F.max_by("commitInfo", precedence).alias("info"),
        )
    )
    lakes = log.select("lake").distinct() if lakes is None else lakes
    expected_tables = lakes.select(
        "lake", F.explode(F.lit(list(tables))).alias("table_path")
    )
    return expected_tables.join(latest_commits, list(TABLE_KEY), "left").select(
        *TABLE_KEY,
        F.when(F.col("latest_version").isNull(), "missing")
        .otherwise("ok")
        .alias("status"),
        "latest_version",
        commit_time(F.col("info")).alias("committed_at"),
        "info.operation",
    )


def summarize_commits(log: DataFrame) -> DataFrame:
    """Return one row per commit with its timestamp, operation, streaming query, and row, byte and file counts."""
    num_added = null_unless_files_logged(F.count("add"))
    num_removed = null_unless_files_logged(F.count("remove"))
    return (
        parse_actions(log, "commitInfo", "add", "remove", "contents")
        .groupBy(*COMMIT_KEY)
        .agg(
            first_commit_info().alias("info"),
            num_added.alias("files_added"),
            num_removed.alias("files_removed"),
        )
        .select(
            *COMMIT_KEY,
            commit_time(F.col("info")).alias("committed_at"),
            "info.operation",
            F.col("info.operationParameters.queryId").alias("query_id"),
            parse_integer(F.col("info.operationParameters.epochId")).alias("epoch_id"),
            parse_integer(F.col("info.operationMetrics.numOutputRows")).alias(
                "output_rows"
            ),
            parse_integer(F.col("info.operationMetrics.numOutputBytes")).alias(
                "output_bytes"
            ),
            "files_added",
            "files_removed",
        )
    )


def summarize_stream_writers(log: DataFrame) -> DataFrame:
    """Return one row per table and checkpoint query id, flagging each query after a table's first as a replay."""
    actions = parse_actions(log, "commitInfo", "txn").select(
        *COMMIT_KEY,
        "line_no",
        F.col("commitInfo")
        .dropFields("timestamp", "operation", "operationParameters")
        .alias("commitInfo"),
        F.col("txn.appId").alias("query_id"),
        parse_integer(F.col("txn.version")).alias("epoch"),
    )
    actions = materialize(actions)
    row_counts = actions.groupBy(*COMMIT_KEY).agg(
        parse_integer(first_commit_info()["operationMetrics"]["numOutputRows"]).alias(
            "rows"
        )
    )
    transactions = (
        actions.filter(F.col("query_id").isNotNull())
        .groupBy(*COMMIT_KEY, "query_id")
        .agg(F.max("epoch").alias("epoch"))
    )
    streams = (
        lookup_join(transactions, row_counts, COMMIT_KEY)
        .groupBy(*TABLE_KEY, "query_id")
        .agg(
            F.min("commit_version").alias("first_version"),
            F.max("commit_version").alias("last_version"),
            F.count("*").alias("commits"),
            F.max("epoch").alias("last_epoch"),
            F.sum("rows").alias("rows_written"),
            F.min_by("rows", "commit_version").alias("first_commit_rows"),
        )
    )
    first_stream_commits = transactions.groupBy(*TABLE_KEY).agg(
        F.min("commit_version").alias("opened_by")
    )
    is_replay = F.col("first_version") > F.col("opened_by")
    return lookup_join(streams, first_stream_commits, TABLE_KEY).select(
        *streams.columns, is_replay.alias("is_replay")
    )


def table_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest version, timestamp and operation of each lake's nine tables, including missing ones."""
    return latest_versions(read_commit_log(spark, data_dir))


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's commits with their writers and metrics."""
    return summarize_commits(read_commit_log(spark, data_dir))


def stream_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the streams that wrote to each table, flagging those that restarted with a new checkpoint."""
    return summarize_stream_writers(read_commit_log(spark, data_dir))
