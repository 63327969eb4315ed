"""Standard reports built from a lake's own cleaned tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.hourly import run_once
from strata.reports.customers import city_revenue, customer_profile
from strata.reports.products import top_products
from strata.sources.datasets import read_responses
from strata.sources.lake import Lake

REPORTS = (top_products, city_revenue, customer_profile)

_COLUMNS = (
    *("report", "rank_no", "product_id", "title", "category", "price"),
    *("customer_id", "full_name", "city", "is_valid_email", "buyers"),
    *(
        "total_quantity_sold",
        "total_orders",
        "total_revenue",
        "first_order_at",
        "last_order_at",
        "top_category",
    ),
)


def build_standard_reports(lake: Lake) -> DataFrame:
    """Run all ``REPORTS`` on a loaded lake and union them, labeled by ``report``, with nulls for missing columns."""
    report_dfs = (
        job(lake.spark, lake.folder.path).withColumn("report", F.lit(job.__name__))
        for job in REPORTS
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    ).select(*_COLUMNS)


def lake_reports(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the hourly pipeline, then report top products, city revenue and customer profiles using only the lake."""
    lake = Lake(spark, lake_dir)
    run_once(lake, read_responses(spark, data_dir))
    return build_standard_reports(lake)
