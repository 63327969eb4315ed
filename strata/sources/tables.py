"""Versioned Parquet tables with atomic commits.

Each commit is written to a hidden staging folder and published by renaming it to
``<table>/table_version=<n>``. Readers never see partial writes, a crash leaves the table unchanged, and
if two writers race for the same version, one fails. Files are never overwritten or deleted, so earlier versions
stay readable. Like a streaming checkpoint, a table requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.concurrency import SMALL_TASK_BYTES
from strata.operators.joins import lookup_join
from strata.sources.folders import Folder, FolderSequence, file_stream

VERSION_PREFIX = "table_version="
COMMIT_FILE = "_commit/actions.json"


class Batch(NamedTuple):
    """Micro-batch identifier: the query ID from the stream's checkpoint and the batch ID within that query."""

    query_id: str
    number: int


@dataclass(frozen=True)
class _VersionManifest:
    """Metadata for a table version, whose data spans the folders from ``first_version`` through ``version``."""

    version: int = -1
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    first_version: int = 0
    last_batches: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.query_id, -1) >= batch.number
        )

    def emptied(self) -> _VersionManifest:
        return replace(self, first_version=self.version + 1)


class Table:
    """A versioned table at ``path``. ``partition_by`` is set by the first commit and stored in the manifest.

    Every write accepts an optional ``batch`` and is a no-op if that batch is already committed, which makes
    micro-batch retries idempotent. A new checkpoint has a new query ID, so all its batches are treated as new.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._versions = FolderSequence(self.folder, VERSION_PREFIX)
        self._partition_by = tuple(partition_by)

    def latest_version(self) -> int | None:
        """Return the latest zero-based commit version, or ``None`` if the table does not exist."""
        count = len(self._versions)
        return count - 1 if count else None

    def exists(self) -> bool:
        return self._versions[0].exists()

    def generation(self) -> int:
        """Return the version of the last full rewrite, or 0 if the table has only been appended to."""
        return self._head().first_version

    def last_batch(self, query_id: str) -> int | None:
        """Return the last batch ID committed by ``query_id``, or ``None`` if there is none."""
        return self._head().last_batches.get(query_id)

    def read(self, version: int | None = None, with_version: bool = False) -> DataFrame:
        """Read the table as of ``version`` (default: latest). ``with_version`` adds each row's commit version."""
        manifest = self._existing() if version is None else self._contents(version)
        df = self._scan(manifest)
        return df if with_version else df.drop("table_version")

    def read_stream(self, **options: str) -> DataFrame:
        """Stream each row of the current ``generation`` once. Each generation requires a new checkpoint.

        ``options`` are passed to the file source, e.g. ``maxBytesPerTrigger``.
        """
        manifest = self._existing()
        if manifest.partition_by:
            raise ValueError(
                f"only unpartitioned tables can be streamed: {self.folder.path}"
            )
        reader = file_stream(self.spark, **options).schema(
            StructType.fromJson(manifest.schema)
        )
        df = reader.parquet(self.folder.path, recursiveFileLookup=True)
        if manifest.first_version == 0:
            return df
        version = F.substring_index(
            F.substring_index("_metadata.file_path", VERSION_PREFIX, -1), "/", 1
        )
        return df.filter(version.cast("bigint") >= manifest.first_version)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        manifest = self._head()
        if manifest.schema is None:
            with self.folder.staging() as staging_folder:
                self._publish(
                    staging_folder,
                    replace(manifest, schema=schema.jsonValue()),
                    "CREATE TABLE",
                )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` to the table."""
        manifest = self._head()
        if not manifest.includes(batch):
            self._commit(df, manifest, "STREAMING UPDATE" if batch else "APPEND", batch)

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table's data and schema. ``df`` may be derived from the table itself."""
        manifest = self._head()
        if not manifest.includes(batch):
            self._commit(df, replace(manifest.emptied(), schema=None), "WRITE", batch)

    def merge(
        self, df: DataFrame, replacing: DataFrame, batch: Batch | None = None
    ) -> None:
        """Delete rows that match the keys in ``replacing`` and insert ``df``, rewriting the table in one commit."""
        manifest = self._existing()
        if not manifest.includes(batch):
            unmatched_df = lookup_join(
                self._scan(manifest).drop("table_version"),
                replacing,
                replacing.columns,
                "left_anti",
            )
            self._commit(
                unmatched_df.unionByName(df), manifest.emptied(), "MERGE", batch
            )

    def _head(self) -> _VersionManifest:
        version = self.latest_version()
        return (
            _VersionManifest(partition_by=self._partition_by)
            if version is None
            else self._contents(version)
        )

    def _existing(self) -> _VersionManifest:
        manifest = self._head()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return manifest

    def _contents(self, version: int) -> _VersionManifest:
        folder = self._versions[version]
        if not folder.exists():
            raise FileNotFoundError(f"no version {version} of {self.folder.path}")
        return _VersionManifest(
            **json.loads(folder.read_text(COMMIT_FILE).splitlines()[-1])["contents"]
        )

    def _scan(self, manifest: _VersionManifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add("table_version", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        first = manifest.first_version
        last = manifest.version
        if first == last:
            return reader.parquet(self._versions[last].path).select(*schema.names)
        return (
            reader.parquet(self.folder.path)
            .filter(F.col("table_version").between(first, last))
            .select(*schema.names)
        )

    def _commit(
        self,
        df: DataFrame,
        base_manifest: _VersionManifest,
        operation: str,
        batch: Batch | None,
    ) -> None:
        if base_manifest.schema is not None:
            expected_schema = StructType.fromJson(base_manifest.schema).simpleString()
            if df.schema.simpleString() != expected_schema:
                raise ValueError(
                    f"{self.folder.path} holds {expected_schema}, not {df.schema.simpleString()}"
                )
        with self.folder.staging() as staging_folder:
            # Limit the row group size: a task reads whole row groups, regardless of the split size.
            writer = df.write.option("parquet.block.size", SMALL_TASK_BYTES)
            writer.partitionBy(*base_manifest.partition_by).parquet(staging_folder.path)
            self._publish(
                staging_folder,
                replace(base_manifest, schema=df.schema.jsonValue()),
                operation,
                batch,
            )

    def _publish(
        self,
        staging_folder: Folder,
        base_manifest: _VersionManifest,
        operation: str,
        batch: Batch | None = None,
    ) -> None:
        # The commitInfo and txn actions follow the Delta log format that the audit reports read.
        manifest = replace(base_manifest, version=base_manifest.version + 1)
        commit_info = {"timestamp": time.time_ns() // 1_000_000, "operation": operation}
        actions = [{"commitInfo": commit_info}]
        if batch:
            commit_info["operationParameters"] = {
                "queryId": batch.query_id,
                "epochId": str(batch.number),
            }
            actions.append({"txn": {"appId": batch.query_id, "version": batch.number}})
            manifest = replace(
                manifest,
                last_batches={
                    **base_manifest.last_batches,
                    batch.query_id: batch.number,
                },
            )
        actions.append({"contents": asdict(manifest)})
        staging_folder.write_text(
            COMMIT_FILE, "".join(f"{json.dumps(action)}\n" for action in actions)
        )
        staging_folder.publish_as(self._versions[manifest.version])
