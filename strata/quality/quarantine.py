"""Quarantine landed records that bronze and silver would silently drop, with their rejection reasons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.concurrency import run_concurrently, repartition_small_scan
from strata.layers.bronze import FLATTENERS, parse_lines
from strata.layers.silver import CLEANERS, LINE_KEYS, clean_orders
from strata.operators.json_text import is_blank, read_json
from strata.schemas import TEXT, record
from strata.sources.datasets import read_landed
from strata.sources.lake import Lake
from strata.sources.scratch import materialize


def list_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the rules whose failure condition is true, or null if there are none."""
    return F.nullif(
        F.concat_ws(
            ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
        ),
        F.lit(""),
    )


def validate_order_lines(landed: DataFrame) -> DataFrame:
    """Explode orders into line items and validate them. A record with no items yields one row with ``line_no`` 0.

    ``reasons`` and ``raw_line`` are null for the rows that silver would accept.
    """
    order_lines = (
        parse_lines(landed.filter(~is_blank(F.col("raw_line"))), "orders")
        .select("*", F.posexplode_outer("record.products").alias("position", "line"))
        .select(
            "record_no",
            F.coalesce(F.col("position") + 1, F.lit(0)).alias("line_no"),
            "source_file",
            "raw_line",
            F.col("record").isNull().alias("malformed"),
            F.col("record.id").alias("order_id"),
            F.col("record.user_id").alias("customer_id"),
            "record.order_date",
            "line.*",
        )
    )
    reasons = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("line_no") == 0, "no_lines")
        .otherwise(
            list_failed_rules(
                {f"missing_{key}": F.col(key).isNull() for key in LINE_KEYS}
            )
        )
    )
    return (
        order_lines.withColumn("reasons", reasons)
        .withColumn("raw_line", F.when(F.col("reasons").isNotNull(), F.col("raw_line")))
        .drop("malformed")
    )


def validate_records(landed: DataFrame, entity: str) -> DataFrame:
    """Parse the declared fields of each non-blank line, adding a rejection ``reason`` if it has no valid id.

    The raw line is dropped because customer records contain passwords.
    """
    raw_id = read_json(F.col("raw_line"), record(id=TEXT))["id"]
    reason = F.when(F.col("record").isNull(), "malformed").when(
        F.col("record.id").isNull(),
        F.when(raw_id.isNull(), "missing_id").otherwise("wrong_type_id"),
    )
    parsed = parse_lines(landed.filter(~is_blank(F.col("raw_line"))), entity)
    return parsed.select("record_no", "source_file", "record.*", reason.alias("reason"))


def quarantine_order_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Split the landed orders into ``clean/orders`` and ``quarantine/orders``, and return the latter."""
    lake = Lake(spark, lake_dir)
    landed = repartition_small_scan(read_landed(spark, data_dir, "orders"), "record_no")
    validated = materialize(validate_order_lines(landed))
    is_valid = F.col("reasons").isNull()
    lake.table("clean/orders").overwrite(
        clean_orders(validated.filter(is_valid).drop("reasons", "raw_line"))
    )
    quarantine = lake.table("quarantine/orders")
    quarantine.overwrite(
        validated.filter(~is_valid).select(
            "record_no", "line_no", "source_file", "reasons", "raw_line"
        )
    )
    return quarantine.read()


def quarantine_customers_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid customers and products to ``clean/``, and return each quarantined record's location and reason."""
    lake = Lake(spark, lake_dir)

    def validate_and_write(entity: str) -> DataFrame:
        validated = materialize(
            validate_records(read_landed(spark, data_dir, entity), entity)
        )
        is_valid = F.col("reason").isNull()
        lake.table(f"clean/{entity}").overwrite(
            CLEANERS[entity](FLATTENERS[entity](validated.filter(is_valid)))
        )
        return validated.filter(~is_valid).select(
            F.lit(entity).alias("entity"), "record_no", "source_file", "reason"
        )

    rejected_customers, rejected_products = run_concurrently(
        spark, validate_and_write, ["customers", "products"]
    )
    quarantine = lake.table("quarantine/records")
    quarantine.overwrite(rejected_customers.union(rejected_products))
    return quarantine.read()
