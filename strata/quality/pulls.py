"""Check that each pull is a complete snapshot.

Merges treat records missing from a pull as deleted, so a pull with missing pages must be detected
before it is merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.versions import build_pull_sequence
from strata.schemas import ENTITIES
from strata.sources.datasets import read_snapshots
from strata.sources.scratch import materialize

TOLERATED_LOSS_PERCENT = 10


def compare_pulls(
    records: DataFrame, max_loss_percent: int = TOLERATED_LOSS_PERCENT
) -> DataFrame:
    """Count the ids added and removed in each pull, given rows of ``entity``, ``pulled_at`` and ``id``.

    An id is new if no earlier pull contains it, and returned if an earlier pull does but the previous one does not.
    A pull is flagged ``is_suspect`` if more than ``max_loss_percent`` of the previous pull's ids are missing.
    """
    # Aggregate duplicates first so each window partition has at most one row per pull, even for null ids.
    id_window = Window.partitionBy("entity", "id").orderBy("pulled_at")
    id_occurrences = (
        records.groupBy("entity", "id", "pulled_at")
        .agg(F.count("*").alias("copies"))
        .withColumn("last_seen", F.lag("pulled_at").over(id_window))
    )
    has_id = F.isnotnull("id")
    pull_stats = (
        lookup_join(
            id_occurrences,
            materialize(build_pull_sequence(records, "entity")),
            ["entity", "pulled_at"],
        )
        .groupBy("entity", "pulled_at")
        .agg(
            F.sum("copies").alias("records"),
            F.sum(F.when(has_id, 0).otherwise(F.col("copies"))).alias(
                "records_without_id"
            ),
            F.count("id").alias("distinct_ids"),
            F.count_if(has_id & F.isnull("last_seen")).alias("new_ids"),
            F.count_if(has_id & (F.col("last_seen") < F.col("previous_pull"))).alias(
                "returned_ids"
            ),
        )
    )
    previous_count = F.lag("distinct_ids", default=0).over(
        Window.partitionBy("entity").orderBy("pulled_at")
    )
    missing_count = (
        previous_count
        + F.col("new_ids")
        + F.col("returned_ids")
        - F.col("distinct_ids")
    )
    is_suspect = missing_count * 100 > previous_count * max_loss_percent
    return pull_stats.withColumns(
        {"vanished_ids": missing_count, "is_suspect": is_suspect}
    )


def pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returned and missing ids per entity and pull, flagging pulls that appear truncated."""
    records = (
        read_snapshots(spark, data_dir, entity).select(
            F.lit(entity).alias("entity"), "pulled_at", "id"
        )
        for entity in ENTITIES
    )
    return compare_pulls(reduce(DataFrame.union, records))
