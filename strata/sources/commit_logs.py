"""Read a lake's commit logs into the schema expected by the audit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.lake import Lake
from strata.sources.tables import COMMIT_FILE, VERSION_PREFIX

# Glob patterns for commit files under <layer>/<name>: one for this library's tables, one for Delta tables.
_COMMIT_FILES = (
    f"*/*/{VERSION_PREFIX}*/{COMMIT_FILE}",
    f"*/*/_delta_log/{'[0-9]' * 20}.json",
)
_TABLE_AND_VERSION = (
    rf"/([^/]+/[^/]+)/(?:{VERSION_PREFIX}|_delta_log/)(\d+)(?:/{COMMIT_FILE}|\.json)\z"
)


def read_lake_log(lake: Lake) -> DataFrame:
    """Read one row per JSON commit line: ``lake``, ``table_path``, ``commit_version``, ``line_no``, ``raw_line``.

    Delta logs are read without the Delta library. Commits removed by log cleanup are not included.
    """
    paths = [
        (lake.folder / pattern).path
        for pattern in _COMMIT_FILES
        if lake.folder.last_match(pattern)
    ]
    file_path = F.col("_metadata.file_path")
    commits = lake.spark.read.text(paths, wholetext=True).select(
        F.lit(lake.folder.path).alias("lake"),
        F.regexp_extract(file_path, _TABLE_AND_VERSION, 1).alias("table_path"),
        F.regexp_extract(file_path, _TABLE_AND_VERSION, 2)
        .cast("bigint")
        .alias("commit_version"),
        F.posexplode(F.split(F.btrim("value", F.lit("\r\n")), r"\r?\n")).alias(
            "line_no", "raw_line"
        ),
    )
    return commits.withColumn("line_no", F.col("line_no") + 1)
