"""Schema evolution: add undeclared fields to bronze and silver, for both historical data and future loads."""

from __future__ import annotations

import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.layers import bronze, silver
from strata.layers.landing import restore_files, split_at_last_file
from strata.schemas import RAW_SCHEMAS, NUMBER, TEXT, record
from strata.sources.datasets import read_landed
from strata.sources.lake import Lake
from strata.streaming.loads import run_loads

CHECKOUT_FIELDS = record(coupon=TEXT, shipping=record(mode=TEXT, fee=NUMBER))


def widen_schema(lake: Lake, entity: str, fields: StructType) -> None:
    """Add ``fields`` to an entity's schema in this lake, and backfill bronze and silver from the landed files.

    The added fields are persisted in the lake, and each widened schema gets new checkpoints. A backfill is therefore
    a regular load that rereads all files in one micro-batch and overwrites the table in one commit; later loads
    resume from there. Calling this again completes an interrupted backfill, and otherwise loads only new files.
    """
    if conflicts := set(fields.names) & set(RAW_SCHEMAS[entity].names):
        raise ValueError(f"{entity} already have {sorted(conflicts)}")
    tables = (lake.table(f"{layer}/{entity}") for layer in ("bronze", "silver"))
    if any(
        table.exists() and not table.read().filter(F.isnull("source_file")).isEmpty()
        for table in tables
    ):
        raise ValueError(
            f"some {entity} were backfilled from snapshots, and have no landed files to be read again"
        )

    schema_table = lake.table(f"schemas/{entity}")
    stored_fields = schema_table.read().schema if schema_table.exists() else record()
    if new_fields := [
        field for field in fields if field.name not in stored_fields.names
    ]:
        schema_table.overwrite(
            _create_empty_df(lake.spark, StructType([*stored_fields, *new_fields]))
        )
    for layer in (bronze, silver):
        load = replace(
            layer.load(lake, entity, maxBytesPerTrigger=str(sys.maxsize)),
            may_widen=True,
        )
        run_loads(load)
        if load.table.read().isEmpty():
            load.table.overwrite(
                _create_empty_df(lake.spark, load.finish(load.stream).schema)
            )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def order_schema_backfill(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load all order files except the last, backfill the coupon and shipping fields, then load the last file.

    Returns the silver order lines, which match the result of a single load with the widened schema.
    """
    lake = Lake(spark, lake_dir)
    earlier_files, last_file = split_at_last_file(
        read_landed(spark, data_dir, "orders")
    )
    restore_files(earlier_files, "orders", lake.landing)
    silver.load_landed(lake, "orders")
    widen_schema(lake, "orders", CHECKOUT_FIELDS)
    restore_files(last_file, "orders", lake.landing)
    return silver.load_landed(lake, "orders").select(
        *(
            "source_file",
            "order_id",
            "customer_id",
            "order_date",
            "product_id",
            "quantity",
        ),
        *("coupon", "shipping_mode", "shipping_fee"),
    )
