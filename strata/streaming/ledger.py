"""Track which version of each order a stream has counted, so that it can be retracted later.

Watermarks do not work for full snapshots: a pull may update an order of any age and may arrive out of
order. Instead, the ledger is a state table with one row per order. Since a pull contains nearly every order,
comparing it with the ledger costs about as much as reading the pull, regardless of the number of earlier pulls.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.layers.current import normalize_orders
from strata.operators.versions import VERSION, earliest, latest
from strata.sources.scratch import materialize
from strata.sources.tables import Batch, Table

KeepPolicy = Literal["first", "latest"]


@dataclass(frozen=True)
class LedgerChanges:
    """Ledger changes produced by one micro-batch.

    ``held`` is the existing ledger, ``entered`` contains the upserts, and ``withdrawn`` the entries they replace.
    """

    held: DataFrame
    entered: DataFrame
    withdrawn: DataFrame

    @property
    def signed(self) -> DataFrame:
        """The changelog, with a ``sign`` of 1 for upserts and -1 for retractions."""
        return self.entered.withColumn("sign", F.lit(1)).union(
            self.withdrawn.withColumn("sign", F.lit(-1))
        )

    @property
    def outcome(self) -> DataFrame:
        """The full ledger after applying the changes."""
        return self.held.join(self.withdrawn, "order_id", "left_anti").unionByName(
            self.entered
        )


@dataclass(frozen=True)
class OrderLedger:
    """State table with the first or latest version of each order seen so far.

    ``describe`` maps each order to exactly one ledger entry and passes extra columns through. A job must
    commit its output table before calling ``record``: if it crashes in between, the retried micro-batch
    reads the same ledger state and computes the same changes.
    """

    table: Table
    keep: KeepPolicy
    describe: Callable[[DataFrame], DataFrame] = lambda orders: orders

    def compare(self, batch_df: DataFrame) -> LedgerChanges:
        """Compute the ledger changes for a micro-batch of order snapshots without applying them."""
        candidates = normalize_orders(
            (earliest if self.keep == "first" else latest)(batch_df, "id")
        )
        self.table.create_if_missing(self.describe(candidates).schema)
        existing_df = self.table.read()

        version = F.struct(*VERSION)
        existing_version = F.struct(*(f"displaced.{name}" for name in VERSION))
        should_replace = (
            version < existing_version
            if self.keep == "first"
            else version > existing_version
        )
        lookup_df = existing_df.select(
            "order_id", F.struct(*existing_df.columns).alias("displaced")
        )
        upserts = candidates.join(lookup_df, "order_id", "left").filter(
            F.isnull("displaced") | should_replace
        )
        entries = materialize(self.describe(upserts), self.table.spark)
        return LedgerChanges(
            existing_df,
            entries.drop("displaced"),
            entries.filter(F.isnotnull("displaced")).select("displaced.*"),
        )

    def record(self, changes: LedgerChanges, batch: Batch) -> None:
        """Commit the changes to the ledger."""
        self.table.overwrite(changes.outcome, batch)
