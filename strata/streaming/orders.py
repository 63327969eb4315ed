"""Streaming order jobs: version deduplication, sessionization and late-arrival metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_day
from strata.layers.current import order_units
from strata.operators.joins import lookup_join
from strata.operators.versions import build_pull_sequence, drop_null_keys
from strata.sources.datasets import stream_snapshots
from strata.sources.lake import Lake
from strata.sources.scratch import materialize
from strata.sources.tables import Batch
from strata.streaming.ledger import LedgerChanges, OrderLedger
from strata.streaming.loads import consume_stream

SESSION_GAP_MINUTES = 30


def update_order_versions(lake: Lake, orders: DataFrame) -> DataFrame:
    """Append to ``live/order_versions`` each version of an order that was never seen before, and return it.

    The table itself says what has been seen, by a digest of each version, so a lost checkpoint repeats nothing.
    """
    versions = drop_null_keys(orders, "id").select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        "order_date",
        F.array_size("products").alias("line_count"),
        order_units(F.col("products")).alias("units"),
        F.unhex(
            F.sha2(F.to_json(F.struct("id", "user_id", "order_date", "products")), 256)
        ).alias("digest"),
    )
    table_name = "live/order_versions"
    table = lake.table(table_name)
    table.create_if_missing(versions.schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(
            batch_df.join(table.read(), "digest", "left_anti")
            .distinct()
            .select(*versions.columns),
            batch,
        )

    consume_stream(versions, lake.checkpoint(table_name), process_batch)
    return table.read().drop("digest")


def sessionize_orders(
    orders: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each customer's orders into sessions separated by more than ``gap_minutes`` of inactivity.

    Orders in the same time bucket of that length always share a session, so they are pre-aggregated before the
    shuffle. This limits skew: even a hot key such as a guest account sends at most one row per bucket to the window.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    buckets = orders.groupBy(
        "customer_id", F.floor(F.unix_seconds("order_date") / (60 * gap_minutes))
    ).agg(
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
        F.count("*").alias("total_orders"),
        F.sum("units").alias("units"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_order_at")
    return (
        buckets.withColumn(
            "after_pause",
            F.col("first_order_at")
            > F.lag("last_order_at").over(customer_window) + gap,
        )
        .withColumn("session_no", F.count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("first_order_at").alias("first_order_at"),
            F.max("last_order_at").alias("last_order_at"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("units").alias("units"),
        )
        .drop("session_no")
    )


def update_sessions(
    lake: Lake, orders: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Apply a stream of order snapshots to ``live/order_sessions`` and return that table.

    Uses the first version of each order. A customer's sessions are recomputed from the earliest one that a
    changed order can affect, so a late order can merge two sessions while older ones stay unchanged.
    """

    def summarize_lines(df: DataFrame) -> DataFrame:
        return df.withColumn("units", order_units(F.col("products"))).drop("products")

    table_name = "live/order_sessions"
    ledger = OrderLedger(lake.table("state/order_sessions"), "first", summarize_lines)
    table = lake.table(table_name)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        changes = ledger.compare(batch_df)
        table.create_if_missing(sessionize_orders(changes.entered).schema)
        session_keys, affected_orders = _reopen_sessions(
            table.read(), changes, gap_minutes
        )
        table.merge(
            sessionize_orders(affected_orders, gap_minutes), session_keys, batch
        )
        ledger.record(changes, batch)

    consume_stream(orders, lake.checkpoint(table_name), process_batch)
    return table.read()


def _reopen_sessions(
    sessions: DataFrame, changes: LedgerChanges, gap_minutes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of the stored sessions that ``changes`` can affect, and the orders needed to recompute them."""
    changed = drop_null_keys(changes.signed, "customer_id", "order_date").select(
        "customer_id", "order_date"
    )
    is_affected = F.col("last_order_at") + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    ) >= F.col("since")
    reopened = lookup_join(
        sessions,
        _get_earliest_order_dates(changed),
        "customer_id",
        "left_semi",
        where=is_affected,
    )
    reopened = materialize(reopened.select("customer_id", "first_order_at"))

    start_dates = _get_earliest_order_dates(changed.union(reopened))
    needs_recompute = F.col("order_date") >= F.col("since")
    return reopened, lookup_join(
        changes.outcome, start_dates, "customer_id", "left_semi", where=needs_recompute
    )


def _get_earliest_order_dates(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(F.min("order_date").alias("since"))


def compute_lateness_metrics(first_versions: DataFrame, pulls: DataFrame) -> DataFrame:
    """Count the new orders in each pull, and how many of them are undated, future-dated or late.

    ``pulls`` comes from ``build_pull_sequence``. An order is late if it is dated at or before the
    previous pull, which should have included it.
    """
    order_date = F.col("order_date")
    is_late = order_date <= F.col("previous_pull")
    counts = {
        "new_orders": F.count("*"),
        "undated_orders": F.count_if(order_date.isNull()),
        "future_orders": F.count_if(order_date > F.col("pulled_at")),
        "late_orders": F.count_if(is_late),
    }
    delay_days = F.when(is_late, F.datediff(utc_day("pulled_at"), utc_day(order_date)))
    pull_metrics = (
        lookup_join(first_versions, pulls, "pulled_at")
        .groupBy("pulled_at")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    return (
        pulls.select("pulled_at")
        .join(pull_metrics, "pulled_at", "left")
        .fillna(0, list(counts))
    )


def update_lateness(lake: Lake, orders: DataFrame) -> DataFrame:
    """Apply a stream of order snapshots to ``live/late_orders`` and return that table.

    An out-of-order pull changes which pull an order first appeared in, as well as the next pull's lateness
    cutoff, so the per-pull counts are fully recomputed from the ledger.
    """
    table_name = "live/late_orders"
    ledger = OrderLedger(lake.table("state/late_orders"), "first")
    table = lake.table(table_name)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        changes = ledger.compare(batch_df)
        pulls = batch_df.select("pulled_at")
        if table.exists():
            pulls = pulls.union(table.read().select("pulled_at"))
        table.overwrite(
            compute_lateness_metrics(
                changes.outcome, materialize(build_pull_sequence(pulls), lake.spark)
            ),
            batch,
        )
        ledger.record(changes, batch)

    consume_stream(
        orders.drop("user_id", "products"), lake.checkpoint(table_name), process_batch
    )
    return table.read()


def stream_order_dedup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the order snapshots and deduplicate order versions across pulls."""
    return update_order_versions(
        Lake(spark, lake_dir), stream_snapshots(spark, data_dir, "orders")
    )


def stream_order_sessions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the order snapshots into shopping sessions, which reveal split and repeated checkouts."""
    return update_sessions(
        Lake(spark, lake_dir), stream_snapshots(spark, data_dir, "orders")
    )


def stream_late_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the order snapshots and count each pull's new orders that are late, undated or future-dated."""
    return update_lateness(
        Lake(spark, lake_dir), stream_snapshots(spark, data_dir, "orders")
    )
