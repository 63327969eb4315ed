"""Merge a new pull into stored tables, with one commit per merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layers.current import current_customers, current_orders, order_lines
from strata.operators.diff import diff
from strata.operators.versions import VERSION, latest, split_at_latest_pull
from strata.sources.datasets import read_snapshots
from strata.sources.lake import Lake
from strata.sources.scratch import materialize
from strata.sources.tables import Table


def upsert(table: Table, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``table`` without overwriting rows that came from a newer pull.

    Returns the ``diff`` of the values, with target-only rows marked "kept".
    """
    before = table.read()
    _upsert_latest(table, source, key)
    merged = table.read().join(source, list(key), "left_semi")
    return diff(before.drop(*VERSION), merged.drop(*VERSION), key, target_only="kept")


def synchronize(table: Table, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply inserts, updates and deletes so that ``table`` matches ``source``, and return the ``diff``."""
    changes = materialize(diff(table.read(), source, key))
    action = F.col("merge_action")
    table.merge(
        changes.filter(action.isin("inserted", "updated")).drop("merge_action"),
        replacing=changes.filter(action.isin("updated", "deleted")).select(*key),
    )
    return changes


def _upsert_latest(table: Table, source: DataFrame, key: Sequence[str]) -> None:
    table.overwrite(
        latest(table.read().unionByName(source), *key) if table.exists() else source
    )


def _build_merge_result(
    table: Table, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored and deleted rows, each labelled with its ``merge_action``."""
    stored = (
        table.read()
        .drop(*VERSION)
        .join(changes.select(*key, "merge_action"), list(key), "left")
    )
    deleted = changes.filter(F.col("merge_action") == "deleted")
    return stored.fillna({"merge_action": "unchanged"}).unionByName(deleted)


def customer_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the latest pull into a table with one row per customer, and return each row with its merge action.

    Earlier pulls are backfilled first, so it does not matter how many arrived since the last run.
    """

    def build_customers(snapshots: DataFrame) -> DataFrame:
        return current_customers(snapshots).drop("full_name", "is_valid_email")

    earlier_pulls, latest_pull = split_at_latest_pull(
        read_snapshots(spark, data_dir, "customers")
    )
    table = Lake(spark, lake_dir).table("current/customers")
    key = ["customer_id"]
    _upsert_latest(table, build_customers(earlier_pulls), key)
    return _build_merge_result(
        table, upsert(table, build_customers(latest_pull), key), key
    )


def order_lines_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Synchronize the order lines table with the latest pull, and return each line with its merge action.

    The first run initializes the table from the earlier pulls.
    """
    key = ["order_id", "line_no"]
    value_cols = ["customer_id", "order_date", "product_id", "quantity"]

    def build_order_lines(snapshots: DataFrame) -> DataFrame:
        return order_lines(current_orders(snapshots)).select(*key, *value_cols)

    earlier_pulls, latest_pull = split_at_latest_pull(
        read_snapshots(spark, data_dir, "orders")
    )
    table = Lake(spark, lake_dir).table("current/order_lines")
    if not table.exists():
        table.overwrite(build_order_lines(earlier_pulls))
    return _build_merge_result(
        table, synchronize(table, build_order_lines(latest_pull), key), key
    )
