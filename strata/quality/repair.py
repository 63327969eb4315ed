"""Recover quarantined order lines whose only defect is integers sent as the wrong type, such as "7" or 7.0.

Regular loads stay strict so that upstream changes are detected. Type coercion is deliberately a separate step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from strata.functions.dates import parse_instant
from strata.layers.silver import LINE_KEYS
from strata.operators.json_text import parse_objects
from strata.operators.versions import drop_null_keys
from strata.quality.quarantine import quarantine_order_lines
from strata.schemas import TEXT, record
from strata.sources.lake import Lake

_ORDER_AS_TEXT = record(
    id=TEXT,
    userId=TEXT,
    date=TEXT,
    products=ArrayType(record(productId=TEXT, quantity=TEXT)),
)
# At or above this limit, floating-point conversion may have rounded an integer to a nearby value.
_DOUBLE_EXACT_INT_LIMIT = 2**53


def repair_lines(quarantined: DataFrame) -> DataFrame:
    """Coerce whole numbers of any JSON type to integers and return the quarantined lines with all three keys."""
    # Parse each record once, however many of its lines were rejected. The list is bounded by its line count.
    records = (
        quarantined.filter(F.col("line_no") > 0)
        .groupBy("record_no", "source_file", "raw_line")
        .agg(F.collect_list("line_no").alias("rejected"))
    )
    parsed = parse_objects(records, F.col("raw_line"), _ORDER_AS_TEXT, "record")
    line = F.col("record.products")[F.col("line_no") - 1]
    lines = parsed.withColumn("line_no", F.explode("rejected")).select(
        "record_no",
        "line_no",
        "source_file",
        _parse_integer(F.col("record.id")).alias("order_id"),
        _parse_integer(F.col("record.userId")).alias("customer_id"),
        parse_instant("record.date").alias("order_date"),
        _parse_integer(line["productId"]).alias("product_id"),
        _parse_integer(line["quantity"]).alias("quantity"),
    )
    return drop_null_keys(lines, *LINE_KEYS)


def _parse_integer(text: Column) -> Column:
    """Parse text in any numeric notation as an integer; null if it is fractional or non-numeric."""
    number = text.try_cast("decimal(38,18)")
    is_exact = ~text.contains(".") | (F.abs(number) < _DOUBLE_EXACT_INT_LIMIT)
    return F.when((number % 1 == 0) & is_exact, number.try_cast("bigint"))


def repaired_order_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid landed order lines, and write those that can be repaired to ``repaired/orders``."""
    lake = Lake(spark, lake_dir)
    table = lake.table("repaired/orders")
    table.overwrite(
        repair_lines(quarantine_order_lines(spark, data_dir, lake.folder.path))
    )
    return table.read()
