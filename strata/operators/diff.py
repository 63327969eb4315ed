"""Row-level change detection between a target table and a newer source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    target_only: str = "deleted",
) -> DataFrame:
    """Return the rows that differ between two tables with the same columns and unique, non-null keys.

    ``merge_action`` is "inserted" or "updated", with the source's values, or ``target_only``, with the
    target's. The comparison is null-safe. Unchanged rows are omitted.
    """
    values = F.struct(*(name for name in target.columns if name not in key))
    old, new = F.col("_old"), F.col("_new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), target_only)
        .otherwise("updated")
    )
    return (
        target.select(*key, values.alias("_old"))
        .join(source.select(*key, values.alias("_new")), list(key), "full")
        .filter(~old.eqNullSafe(new))
        .withColumn("_values", F.coalesce(new, old))
        .select(*key, "_values.*", action.alias("merge_action"))
        .select(*target.columns, "merge_action")
    )
