"""Bronze layer: landing records parsed with their declared schema and flattened, without cleaning or filtering.

Every row carries lineage columns. ``pulled_at`` and ``record_no`` order the versions of a record.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.concurrency import repartition_small_scan
from strata.functions.dates import snapshot_time
from strata.layers.landing import restore_files
from strata.operators.json_text import is_blank, parse_objects
from strata.operators.versions import VERSION
from strata.schemas import RAW_SCHEMAS, TYPED_SCHEMAS
from strata.sources.datasets import read_landed
from strata.sources.lake import Lake
from strata.sources.tables import Batch, Table
from strata.streaming.loads import Load, run_loads

LINEAGE_COLUMNS = ("source_file", "pulled_at", "record_no", "line_no")
EMPTY_ORDERS = "bronze/empty_orders"


def parse_lines(
    lines: DataFrame, entity: str, added_fields: StructType | None = None
) -> DataFrame:
    """Parse ``raw_line`` into the entity's typed ``record`` struct, or null if it is not a single JSON object.

    Any ``added_fields`` beyond the declared schema are flattened into the nested ``added`` struct.
    """
    parsed = parse_objects(
        lines,
        F.col("raw_line"),
        StructType([*RAW_SCHEMAS[entity], *(added_fields or [])]),
        "record",
    )
    record = F.col("record")
    if not added_fields:
        return parsed.withColumn("record", record.cast(TYPED_SCHEMAS[entity]))
    typed_record = record.dropFields(*added_fields.names).cast(TYPED_SCHEMAS[entity])
    return parsed.withColumn(
        "record",
        typed_record.withField("added", F.struct(*_leaf_columns(record, added_fields))),
    )


def _leaf_columns(
    struct_col: Column, schema: StructType, prefix: str = ""
) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_columns(
                struct_col[field.name], field.dataType, f"{prefix}{field.name}_"
            )
        else:
            yield struct_col[field.name].alias(f"{prefix}{field.name}")


def flatten_orders(records: DataFrame) -> DataFrame:
    """Explode ``products`` into rows numbered by ``line_no``. A null or empty array produces no rows."""
    lines = records.select("*", F.posexplode("products").alias("position", "line"))
    return _project(
        lines.withColumn("line_no", F.col("position") + 1),
        order_id="id",
        customer_id="user_id",
        order_date="order_date",
        product_id="line.product_id",
        quantity="line.quantity",
    )


def flatten_customers(records: DataFrame) -> DataFrame:
    """Flatten each record's name and address into top-level columns, omitting the coordinates."""
    return _project(
        records,
        customer_id="id",
        username="username",
        email="email",
        phone="phone",
        first_name="name.firstname",
        last_name="name.lastname",
        city="address.city",
        street="address.street",
        street_number="address.number",
        zipcode="address.zipcode",
    )


def flatten_products(records: DataFrame) -> DataFrame:
    """Flatten each record's rating into top-level columns."""
    return _project(
        records,
        product_id="id",
        title="title",
        price="price",
        description="description",
        category="category",
        image="image",
        rating_rate="rating.rate",
        rating_count="rating.count",
    )


def _project(records: DataFrame, **paths: str) -> DataFrame:
    lineage_columns = [name for name in LINEAGE_COLUMNS if name in records.columns]
    added_columns = ["added.*"] if "added" in records.columns else []
    return records.select(
        *(F.col(path).alias(name) for name, path in paths.items()),
        *added_columns,
        *lineage_columns,
    )


FLATTENERS = {
    "orders": flatten_orders,
    "customers": flatten_customers,
    "products": flatten_products,
}


@dataclass(frozen=True, kw_only=True)
class _OrderLoad(Load):
    """Order load that also records orders with no silver lines, whose older versions would otherwise stay current."""

    empty_orders: Table

    def write(self, rows: DataFrame, batch: Batch) -> None:
        has_lines = F.isnotnull("user_id") & F.exists(
            "products.product_id", F.isnotnull
        ).eqNullSafe(True)
        # Cache the micro-batch so that it is parsed once for both tables.
        rows.persist()
        try:
            empty_orders = number_records(rows).filter(F.isnotnull("id") & ~has_lines)
            self.empty_orders.append(
                empty_orders.select(F.col("id").alias("order_id"), *VERSION), batch
            )
            super().write(rows, batch)
        finally:
            rows.unpersist()


def load(lake: Lake, entity: str, **source_options: str) -> Load:
    """Build the streaming load of an entity's new landing files into ``bronze/<entity>``, skipping blank lines."""
    table_name = f"bronze/{entity}"
    flatten = FLATTENERS[entity]
    schema_table = lake.table(f"schemas/{entity}")
    added_fields, generation = (
        (schema_table.read().schema, schema_table.latest_version() + 1)
        if schema_table.exists()
        else (None, 0)
    )

    lines = lake.landing.read_stream(entity, **source_options).filter(
        ~is_blank(F.col("raw_line"))
    )
    pulled_at = snapshot_time(F.col("source_file")).alias("pulled_at")
    records = parse_lines(lines, entity, added_fields).select(
        "record.*", "source_file", pulled_at, "file_split"
    )
    args = (
        records,
        lake.table(table_name),
        lake.checkpoint(table_name, generation),
        lambda rows: flatten(number_records(rows)),
    )
    return (
        _OrderLoad(*args, empty_orders=lake.table(EMPTY_ORDERS))
        if entity == "orders"
        else Load(*args)
    )


def number_records(micro_batch: DataFrame) -> DataFrame:
    """Replace ``file_split`` with a ``record_no`` that orders a snapshot by page, then by position in the file.

    Within a page the values depend on how Spark split the files, so they are not comparable across loads.
    """
    # A single task reads each split sequentially, so the generated id increases in line order within a split.
    position = _record_position(
        F.col("file_split.page"),
        F.col("file_split.offset"),
        F.monotonically_increasing_id(),
    )
    return micro_batch.withColumn("record_no", position).drop("file_split")


def _record_position(page: Column, offset: Column, row_id: Column) -> Column:
    return F.struct(page, offset, row_id).cast(
        "struct<page bigint, offset bigint, row bigint>"
    )


def from_snapshots(snapshots: DataFrame, entity: str) -> DataFrame:
    """Convert typed snapshots to bronze rows with a null ``source_file``, to backfill when landing files are gone."""
    lineage = {
        "source_file": F.lit(None).cast("string"),
        "record_no": _record_position(F.lit(0), F.lit(0), F.col("record_no")),
    }
    return FLATTENERS[entity](
        repartition_small_scan(snapshots, "record_no").withColumns(lineage)
    )


def bronze_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the order landing files into bronze and return the table, with one row per order line."""
    return _restore_and_load(spark, data_dir, lake_dir, "orders").drop(*LINEAGE_COLUMNS)


def bronze_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the customer landing files into bronze and return the table. Malformed lines become all-null rows."""
    return _restore_and_load(spark, data_dir, lake_dir, "customers").drop(
        *LINEAGE_COLUMNS
    )


def bronze_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the product landing files into bronze and return the table. Malformed lines become all-null rows."""
    return _restore_and_load(spark, data_dir, lake_dir, "products").drop(
        *LINEAGE_COLUMNS
    )


def order_line_lineage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load bronze orders and return each line with its source file, snapshot timestamp and line number."""
    return _restore_and_load(spark, data_dir, lake_dir, "orders").select(
        "source_file",
        F.col("pulled_at").alias("snapshot_at"),
        "line_no",
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
    )


def _restore_and_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None, entity: str
) -> DataFrame:
    lake = Lake(spark, lake_dir)
    restore_files(read_landed(spark, data_dir, entity), entity, lake.landing)
    entity_load = load(lake, entity)
    run_loads(entity_load)
    return entity_load.table.read()
