"""Silver layer: cast and standardise bronze rows, and drop those with null keys. Duplicates are retained.

Values that cannot be cast become null, so a malformed record never fails a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.bands import PRICE_BANDS, RATING_BANDS
from strata.functions.dates import parse_instant, utc_day
from strata.functions.money import to_price
from strata.layers import bronze
from strata.operators.versions import drop_null_keys
from strata.sources.datasets import read_snapshots
from strata.sources.lake import Lake
from strata.streaming.loads import Load, run_loads

LINE_KEYS = ("order_id", "customer_id", "product_id")
DATE_PARTS = {"order_year": F.year, "order_month": F.month, "order_day": F.dayofmonth}


def with_date_parts(rows: DataFrame) -> DataFrame:
    """Add UTC year, month and day columns derived from the ``order_date`` timestamp."""
    utc_date = utc_day("order_date")
    return rows.withColumns(
        {name: extract(utc_date) for name, extract in DATE_PARTS.items()}
    )


def clean_orders(lines: DataFrame) -> DataFrame:
    """Drop order lines with any null key, parse ``order_date`` and add date parts. Null dates are retained."""
    return with_date_parts(
        drop_null_keys(lines, *LINE_KEYS).withColumn(
            "order_date", parse_instant("order_date")
        )
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Drop customers with a null ID, title-case the address and full name, and flag whether the email contains "@"."""
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    title_case_cols = {"city": "city", "street": "street", "full_name": full_name}
    return drop_null_keys(customers, "customer_id").withColumns(
        {
            **{name: F.initcap(column) for name, column in title_case_cols.items()},
            "is_valid_email": F.contains("email", F.lit("@")),
        }
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Drop products with a null ID, round prices to cents, title-case categories and add price and rating bands."""
    price = to_price(F.col("price"))
    return drop_null_keys(products, "product_id").withColumns(
        {
            "price": price,
            "category": F.initcap("category"),
            "price_category": PRICE_BANDS.label(price),
            "rating_category": RATING_BANDS.label(F.col("rating_rate")),
        }
    )


CLEANERS = {
    "orders": clean_orders,
    "customers": clean_customers,
    "products": clean_products,
}


def from_bronze(rows: DataFrame, entity: str) -> DataFrame:
    """Clean bronze rows and add ``ingested_at``, which is the micro-batch timestamp when streaming."""
    return CLEANERS[entity](rows).withColumn("ingested_at", F.current_timestamp())


def load(lake: Lake, entity: str, **source_options: str) -> Load:
    """Build the streaming load of new ``bronze/<entity>`` rows into ``silver/<entity>``."""
    source = lake.table(f"bronze/{entity}")
    target_name = f"silver/{entity}"
    cleaned_df = from_bronze(source.read_stream(**source_options), entity)
    return Load(
        cleaned_df,
        lake.table(target_name),
        lake.checkpoint(target_name, source.generation()),
    )


def load_landed(lake: Lake, entity: str) -> DataFrame:
    """Load an entity's newly landed files through bronze into silver, and return the silver table."""
    run_loads(bronze.load(lake, entity))
    run_loads(load(lake, entity))
    return lake.table(f"silver/{entity}").read()


def silver_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill bronze from the order snapshots, stream it into silver and return the silver order lines."""
    return _backfill_and_load(spark, data_dir, lake_dir, "orders")


def silver_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill bronze from the customer snapshots, stream it into silver and return the silver customers."""
    return _backfill_and_load(spark, data_dir, lake_dir, "customers")


def silver_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill bronze from the product snapshots, stream it into silver and return the silver products."""
    return _backfill_and_load(spark, data_dir, lake_dir, "products")


def _backfill_and_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None, entity: str
) -> DataFrame:
    lake = Lake(spark, lake_dir)
    lake.backfill(
        "bronze",
        entity,
        bronze.from_snapshots(read_snapshots(spark, data_dir, entity), entity),
    )
    entity_load = load(lake, entity)
    run_loads(entity_load)
    return entity_load.table.read().drop(*bronze.LINEAGE_COLUMNS)
