"""Erase customers from a lake whose files and table versions are immutable.

All retained data is copied to a new lake, which has no version history and whose loads resume where the old ones
stopped. Deleting the old lake then erases the remaining data, including leftover files. A crash before that point
loses no data. The library only deletes scratch lakes it created; any other lake must be deleted by its owner.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.concurrency import run_concurrently
from strata.layers import bronze, silver
from strata.layers.landing import restore_files, split_at_last_file
from strata.operators.joins import lookup_join
from strata.operators.json_text import is_blank, parse_objects
from strata.schemas import ENTITIES, INTEGER, record
from strata.sources.datasets import read_landed
from strata.sources.lake import Lake
from strata.sources.scratch import materialize, new_scratch
from strata.streaming.loads import consume_stream

LAYERS = ("landed", "bronze", "silver")


def find_closed_accounts(lake: Lake, full_pull: DataFrame) -> DataFrame:
    """Return each ``customer_id`` in silver that is missing from the ``raw_line`` records of a full pull."""
    silver_ids = lake.table("silver/customers").read().select("customer_id").distinct()
    return silver_ids.join(_with_customer_id(full_pull), "customer_id", "left_anti")


def copy_lake_excluding_customers(
    lake: Lake, customers: DataFrame, target_lake: Lake
) -> None:
    """Copy the landing, bronze and silver layers to an empty ``target_lake``, excluding the given customers' records.

    ``customers`` must have a ``customer_id`` column. All other rows are copied unchanged, including orders that
    reference an excluded id. No load may run on ``lake`` during the copy. The next hourly run rebuilds the
    latest-version and gold tables.
    """
    if target_lake.folder.names():
        raise FileExistsError(f"{target_lake.folder.path} is not empty")

    def exclude_customers(df: DataFrame, entity: str) -> DataFrame:
        return (
            lookup_join(df, customers, "customer_id", "left_anti")
            if entity == "customers"
            else df
        )

    def read_retained_lines(entity: str) -> DataFrame:
        lines = exclude_customers(
            bronze.number_records(_with_customer_id(lake.landing.read(entity))), entity
        )
        page = F.coalesce("record_no.page", "record_no.offset").alias("page")
        positioned_lines = lines.select(
            "source_file", page, F.col("record_no").alias("position"), "raw_line"
        )
        constants = {"entity": F.lit(entity), "is_receipt": F.lit(False)}
        return positioned_lines.repartitionByRange("source_file", "page").withColumns(
            constants
        )

    lake.landing.resume()
    entities = lake.landing.entities()
    # Copy the receipts so that pages containing the erased records are not ingested again.
    lines = lake.landing.read_receipts().withColumns(
        {"is_receipt": F.lit(True), "page": F.lit(0)}
    )
    for entity in entities:
        lines = read_retained_lines(entity).unionByName(lines, allowMissingColumns=True)
    if entities:
        target_lake.landing.add(lines)

    def copy_tables(entity: str) -> None:
        silver.load_landed(lake, entity)
        for name, layer in (("bronze", bronze), ("silver", silver)):
            target_lake.table(f"{name}/{entity}").append(
                exclude_customers(lake.table(f"{name}/{entity}").read(), entity)
            )
            # The table already reflects its input, so advance the checkpoint without writing.
            load = layer.load(target_lake, entity)
            consume_stream(
                load.stream, load.checkpoint, lambda batch_df, batch_id: None
            )

    run_concurrently(
        lake.spark, copy_tables, [entity for entity in ENTITIES if entity in entities]
    )
    if lake.table(bronze.EMPTY_ORDERS).exists():
        target_lake.table(bronze.EMPTY_ORDERS).append(
            lake.table(bronze.EMPTY_ORDERS).read()
        )


def count_customers_by_layer(lake: Lake) -> DataFrame:
    """Count stored ``rows`` and distinct ``customers`` per ``layer`` and ``source_file``, ignoring blank lines."""
    lines = _with_customer_id(
        lake.landing.read("customers").filter(~is_blank(F.col("raw_line")))
    )
    layer_dfs = zip(
        LAYERS,
        (
            lines,
            lake.table("bronze/customers").read(),
            lake.table("silver/customers").read(),
        ),
    )
    labeled_dfs = (
        df.select(F.lit(layer).alias("layer"), "source_file", "customer_id")
        for layer, df in layer_dfs
    )
    by_file = reduce(DataFrame.union, labeled_dfs).groupBy("layer", "source_file")
    return by_file.agg(
        F.count("*").alias("rows"), F.count_distinct("customer_id").alias("customers")
    )


def _with_customer_id(lines: DataFrame) -> DataFrame:
    parsed = parse_objects(lines, F.col("raw_line"), record(id=INTEGER), "customer_id")
    return parsed.withColumn("customer_id", F.col("customer_id.id"))


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all customer files except the last, erase the accounts missing from the last file, then load it.

    Runs in scratch lakes and returns row counts per layer and file, before the erasure and after the final load.
    """
    landed = read_landed(spark, data_dir, "customers")
    source_scratch = new_scratch(spark)
    earlier_files, last_file = split_at_last_file(landed)
    lake = Lake(spark, source_scratch.path)
    target_lake = Lake(spark)
    restore_files(earlier_files, "customers", lake.landing)
    silver.load_landed(lake, "customers")
    before = materialize(
        count_customers_by_layer(lake).select(
            "layer", "source_file", F.col("rows").alias("rows_before")
        )
    )

    copy_lake_excluding_customers(
        lake, find_closed_accounts(lake, last_file), target_lake
    )
    source_scratch.remove()

    restore_files(last_file, "customers", target_lake.landing)
    silver.load_landed(target_lake, "customers")
    after = count_customers_by_layer(target_lake).withColumnsRenamed(
        {"rows": "rows_after", "customers": "customers_after"}
    )
    layers = F.explode(F.lit(list(LAYERS))).alias("layer")
    expected = landed.select("source_file").distinct().select(layers, "source_file")
    return (
        expected.join(before, expected.columns, "left")
        .join(after, expected.columns, "left")
        .fillna(0)
    )
