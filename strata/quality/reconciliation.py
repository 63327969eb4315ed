"""Reconcile row counts and revenue across layers to account for duplicated or dropped data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.concurrency import repartition_small_scan
from strata.functions.money import ratio
from strata.layers.bronze import parse_lines
from strata.layers.current import CurrentView, line_count, unpivot_line_keys
from strata.layers.gold import category_revenue
from strata.operators.json_text import is_blank
from strata.schemas import ENTITIES
from strata.sources.datasets import read_landed


def reconcile(landed: DataFrame, entity: str) -> DataFrame:
    """Count each landed file's total, blank and malformed lines, and the bronze and silver rows they produce."""
    is_blank_line = F.col("blank")
    has_id = F.col("record.id").isNotNull()
    if entity == "orders":
        products = F.col("record.products")
        bronze_rows = F.sum(F.coalesce(F.array_size(products), F.lit(0)))
        silver_rows = F.sum(
            F.when(
                has_id & F.col("record.user_id").isNotNull(), line_count(products)
            ).otherwise(0)
        )
    else:
        bronze_rows = F.count_if(~is_blank_line)
        silver_rows = F.count_if(has_id)
    return (
        parse_lines(landed.withColumn("blank", is_blank(F.col("raw_line"))), entity)
        .groupBy(F.lit(entity).alias("entity"), "source_file")
        .agg(
            F.count("*").alias("raw_lines"),
            F.count_if(is_blank_line).alias("blank_lines"),
            F.count_if(~is_blank_line & F.col("record").isNull()).alias(
                "malformed_lines"
            ),
            bronze_rows.alias("bronze_rows"),
            silver_rows.alias("silver_rows"),
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw, bronze and silver row counts of every landed file."""

    def reconcile_entity(entity: str) -> DataFrame:
        return reconcile(
            repartition_small_scan(read_landed(spark, data_dir, entity), "record_no"),
            entity,
        )

    return reduce(DataFrame.union, map(reconcile_entity, ENTITIES))


def revenue_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units and revenue per category with and without snapshot deduplication."""
    view = CurrentView(spark, data_dir)

    def compute_totals(prefix: str, lines: DataFrame, products: DataFrame) -> DataFrame:
        totals = category_revenue(lines, products).select(
            "category", "total_units_sold", "total_revenue"
        )
        return totals.toDF(f"{prefix}_category", f"{prefix}_units", f"{prefix}_revenue")

    appended = compute_totals("appended", view.appended_lines, view.appended_products)
    latest = compute_totals("latest", view.lines, view.products)
    return appended.join(
        latest, F.col("appended_category").eqNullSafe(F.col("latest_category")), "full"
    ).select(
        F.coalesce("appended_category", "latest_category").alias("category"),
        "appended_units",
        "appended_revenue",
        "latest_units",
        "latest_revenue",
        ratio(F.col("appended_revenue"), F.col("latest_revenue")).alias("inflation"),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids that are referenced by current order lines but missing from every pull."""
    view = CurrentView(spark, data_dir)
    referenced_keys = (
        unpivot_line_keys(view.lines)
        .groupBy("entity", "key_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").alias("units"),
        )
    )
    customers = view.customer_snapshots.select(F.lit("customers"), "id")
    products = view.product_snapshots.select(F.lit("products"), "id")
    known_keys = customers.union(products).toDF("entity", "key_id").distinct()
    return referenced_keys.join(
        known_keys, ["entity", "key_id"], "left_anti"
    ).withColumnRenamed("key_id", "missing_id")
