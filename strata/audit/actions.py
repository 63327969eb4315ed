"""Parse actions from commit log lines. A line that is not a single JSON object yields no actions."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.json_text import parse_objects
from strata.schemas import TEXT, record

TABLE_KEY = ("lake", "table_path")
COMMIT_KEY = (*TABLE_KEY, "commit_version")

# Writers log some numbers as strings, so all numbers are read as strings and cast by ``parse_integer``.
_ACTION_SCHEMAS = {
    "commitInfo": record(
        timestamp=TEXT,
        operation=TEXT,
        operationParameters=record(queryId=TEXT, epochId=TEXT),
        operationMetrics=record(numOutputRows=TEXT, numOutputBytes=TEXT),
    ),
    "add": record(path=TEXT, size=TEXT, stats=TEXT),
    "remove": record(path=TEXT, size=TEXT),
    "txn": record(appId=TEXT, version=TEXT),
    # This library's own commits list whole directories here instead of logging individual files.
    "contents": record(version=TEXT),
}


def parse_actions(log: DataFrame, *action_types: str) -> DataFrame:
    """Parse log lines into one struct column per action type, null where a line has no such action."""
    line = F.col("raw_line")
    # Most of a log is file statistics, so only parse lines that name a requested action type or have Unicode
    # escapes that could encode one.
    should_parse = reduce(
        or_,
        (
            line.contains(marker)
            for marker in (*(f'"{name}"' for name in action_types), "\\u")
        ),
    )
    schema = record(**{name: _ACTION_SCHEMAS[name] for name in action_types})
    masked_log = log.withColumn("raw_line", F.when(should_parse, line))
    return parse_objects(masked_log, line, schema, "action").select(
        *COMMIT_KEY, "line_no", "action.*"
    )


def parse_integer(text: Column) -> Column:
    """Cast a logged value to bigint, returning null if it is malformed."""
    return text.try_cast("bigint")


def commit_time(commit_info: Column) -> Column:
    """Convert the epoch milliseconds in a ``commitInfo`` struct to a timestamp."""
    return F.timestamp_micros(
        F.try_multiply(parse_integer(commit_info["timestamp"]), F.lit(1000))
    )


def first_commit_info() -> Column:
    """Return an aggregate expression that selects a commit's first non-null ``commitInfo`` by line number."""
    return F.min_by(
        "commitInfo", F.when(F.col("commitInfo").isNotNull(), F.col("line_no"))
    )


def null_unless_files_logged(metric: Column) -> Column:
    """Return ``metric``, an aggregate over file actions, or null (unknown) if any commit does not log its files."""
    return F.when(F.count("contents") == 0, metric)
