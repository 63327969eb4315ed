"""Helpers for comparing Spark results with SQL and plain Python reference results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from strata.schemas import INTEGER, NUMBER
from strata.sql import with_definitions

LOCAL_SPARK_CONFIG = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    # Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the directory of the generated sample data for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for dataset in Path(data_dir).glob("*.parquet"):
            files = dataset / "*.parquet" if dataset.is_dir() else dataset
            connection.read_parquet(str(files)).create_view(dataset.stem)
        return connection.sql(query).to_arrow_table()


def ask(query: str, data_dir: str) -> list[tuple]:
    """Run a query that may reference the shared SQL definitions and return its sorted rows."""
    return to_sorted_rows(run_sql(with_definitions(query), data_dir))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return a table's rows in deterministic order, with timestamps as naive UTC."""
    table = _strip_timezones(table)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order. If ``expected`` is a table, also compare column names and types."""
    actual = _strip_timezones(actual)
    if isinstance(expected, list):
        expected_rows = sorted(expected, key=_sort_key)
    else:
        expected = _strip_timezones(expected)
        assert _describe_columns(actual) == _describe_columns(
            expected
        ), f"{_describe_columns(actual)} is not {_describe_columns(expected)}"
        expected_rows = to_sorted_rows(expected)
    actual_rows = to_sorted_rows(actual)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows are not {len(expected_rows)}"


def coerce_to_type(value: object, data_type: DataType) -> object:
    """Coerce a JSON value to a Spark data type, replacing incompatible values with null."""
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            field.name: coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return (
            [coerce_to_type(element, data_type.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if data_type == INTEGER:
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if data_type == NUMBER:
        return float(value) if type(value) in (int, float) else None
    return None if value is None else str(value)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, including adaptive query execution changes."""
    df.collect()
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def _strip_timezones(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    naive_columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return pa.table(naive_columns, names=table.column_names)


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values before floats, which may have rounding differences. Nulls sort first."""
    exact_key = [
        (value is not None, value)
        for value in (None if isinstance(value, float) else value for value in row)
    ]
    return exact_key, [
        value if isinstance(value, float) and value == value else -math.inf
        for value in row
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
