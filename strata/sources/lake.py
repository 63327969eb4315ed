"""Data lake folder layout for a single deployment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.versions import VERSION
from strata.sources.folders import Folder
from strata.sources.landing import LandingZone
from strata.sources.scratch import new_scratch
from strata.sources.tables import Table


class Lake:
    """A landing zone, tables and streaming checkpoints under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root) if root else new_scratch(spark)
        self.landing = LandingZone(self.folder / "raw")

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """The table with a name such as ``silver/orders``."""
        return Table(self.spark, (self.folder / name).path, partition_by)

    def checkpoint(self, name: str, generation: int = 0) -> str:
        """Return the checkpoint location of the stream that writes table ``name``, for one source ``generation``."""
        return (
            self.folder
            / "checkpoints"
            / (f"{name}_{generation}" if generation else name)
        ).path

    def backfill(self, layer: str, entity: str, df: DataFrame) -> None:
        """Append records to ``<layer>/<entity>``, skipping those already in bronze or silver to avoid duplicates.

        Pulls already loaded from landed files are skipped entirely because their records are numbered differently.
        """
        for table in (self.table(f"bronze/{entity}"), self.table(f"silver/{entity}")):
            if table.exists():
                existing_df = table.read()
                landed_pulls = (
                    existing_df.filter(F.isnotnull("source_file"))
                    .select("pulled_at")
                    .distinct()
                )
                df = lookup_join(df, landed_pulls, "pulled_at", "left_anti")
                df = lookup_join(
                    df, existing_df.select(*VERSION).distinct(), VERSION, "left_anti"
                )
        self.table(f"{layer}/{entity}").append(df)
