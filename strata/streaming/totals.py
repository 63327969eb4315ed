"""Persisted incremental aggregates that support retractions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import Batch, Table


class IncrementalAggregate:
    """A table grouped by ``keys``, with a row count named ``count`` and ``sums`` (output column to input column).

    Each sum tracks its number of non-null inputs, so it reverts to null rather than zero when all of them
    are retracted. A key is deleted once all of its rows are retracted.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], count: str, sums: Mapping[str, str]
    ):
        self.table = table
        self._keys = keys
        self._count = count
        self._sums = sums
        self._value_counts = {name: f"{name}_values" for name in sums}
        self._measures = [count, *sums, *self._value_counts.values()]

    def add(self, signed_df: DataFrame, batch: Batch) -> None:
        """Add the rows whose ``sign`` is 1 and retract those whose ``sign`` is -1."""
        sign = F.col("sign")
        deltas = signed_df.groupBy(*self._keys).agg(
            F.sum(sign).alias(self._count),
            *(
                F.sum(sign * F.col(column)).alias(name)
                for name, column in self._sums.items()
            ),
            *(
                F.sum(F.when(F.isnotnull(column), sign).otherwise(0)).alias(
                    self._value_counts[name]
                )
                for name, column in self._sums.items()
            ),
        )
        self.table.overwrite(
            self._combine(
                deltas.union(self.table.read()) if self.table.exists() else deltas
            ),
            batch,
        )

    def read(self) -> DataFrame:
        """Return the keys, row counts and sums."""
        return self.table.read().drop(*self._value_counts.values())

    def _combine(self, partial_aggregates: DataFrame) -> DataFrame:
        return (
            partial_aggregates.groupBy(*self._keys)
            .agg(*(F.sum(name).alias(name) for name in self._measures))
            .filter(F.col(self._count) > 0)
            .withColumns(
                {
                    name: F.when(F.col(count_col) > 0, F.col(name))
                    for name, count_col in self._value_counts.items()
                }
            )
        )
