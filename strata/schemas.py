"""Schemas for source records and input datasets, and the names of the lake tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INTEGER = LongType()
NUMBER = DoubleType()
TEXT = StringType()
INSTANT = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# JSON fields read from the shop API. Any other field, such as a password, is never read.
RAW_SCHEMAS = {
    "orders": record(
        id=INTEGER,
        userId=INTEGER,
        date=TEXT,
        products=ArrayType(record(productId=INTEGER, quantity=INTEGER)),
    ),
    "customers": record(
        id=INTEGER,
        email=TEXT,
        username=TEXT,
        phone=TEXT,
        name=record(firstname=TEXT, lastname=TEXT),
        address=record(
            city=TEXT,
            street=TEXT,
            number=INTEGER,
            zipcode=TEXT,
            geolocation=record(lat=TEXT, long=TEXT),
        ),
    ),
    "products": record(
        id=INTEGER,
        title=TEXT,
        price=NUMBER,
        description=TEXT,
        category=TEXT,
        image=TEXT,
        rating=record(rate=NUMBER, count=INTEGER),
    ),
}

# The same fields, with the column names used in the typed snapshot datasets.
TYPED_SCHEMAS = {
    **RAW_SCHEMAS,
    "orders": record(
        id=INTEGER,
        user_id=INTEGER,
        order_date=TEXT,
        products=ArrayType(record(product_id=INTEGER, quantity=INTEGER)),
    ),
}

ENTITIES = tuple(RAW_SCHEMAS)

_PULL_METADATA_SCHEMA = record(record_no=INTEGER, pulled_at=INSTANT)
_LANDED_LINE_SCHEMA = record(record_no=INTEGER, source_file=TEXT, raw_line=TEXT)
DATASET_SCHEMAS = {
    "api_responses": record(
        response_no=INTEGER, entity=TEXT, pulled_at=INSTANT, body=TEXT
    ),
    "landed_orders": _LANDED_LINE_SCHEMA,
    "landed_customers": _LANDED_LINE_SCHEMA,
    "landed_products": _LANDED_LINE_SCHEMA,
    "order_snapshots": StructType([*_PULL_METADATA_SCHEMA, *TYPED_SCHEMAS["orders"]]),
    "customer_snapshots": StructType(
        [*_PULL_METADATA_SCHEMA, *TYPED_SCHEMAS["customers"]]
    ),
    "product_snapshots": StructType(
        [*_PULL_METADATA_SCHEMA, *TYPED_SCHEMAS["products"]]
    ),
    "commit_log": record(
        lake=TEXT,
        table_path=TEXT,
        commit_version=INTEGER,
        line_no=IntegerType(),
        raw_line=TEXT,
    ),
}

LATEST_TABLES = {
    "orders": "newest/order_lines",
    "customers": "newest/customers",
    "products": "newest/products",
}
GOLD_TABLES = ("customer_revenue", "popular_products", "category_revenue")


def get_gold_table_path(name: str, dedupe: bool) -> str:
    """Return a gold table's path. Deduplicated metrics are stored separately from those that count all versions."""
    return f"gold/latest_{name}" if dedupe else f"gold/{name}"


def list_lake_tables(dedupe: bool) -> tuple[str, ...]:
    """Return the paths of the nine tables maintained by the hourly run."""
    entity_tables = (
        f"{layer}/{entity}" for layer in ("bronze", "silver") for entity in ENTITIES
    )
    return (
        *entity_tables,
        *(get_gold_table_path(name, dedupe) for name in GOLD_TABLES),
    )


LAKE_TABLES = list_lake_tables(dedupe=False)
