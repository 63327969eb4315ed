"""Product sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_month
from strata.functions.money import TOTAL, ratio, total
from strata.layers.current import CurrentView, filter_valid_dates, price_lines
from strata.layers.gold import (
    select_product_attributes,
    product_revenue,
    units_per_product,
)
from strata.operators.joins import lookup_join
from strata.operators.running import running_totals

# Cumulative revenue thresholds, in percent, for class A and for classes A and B combined.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

_BANDS = ["price_category", "rating_category"]


def get_best_sellers(
    lines: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by units sold, including those not in the catalog. Break ties by lowest ID."""
    sort_order = [F.desc_nulls_last("total_quantity_sold"), "product_id"]
    top_df = (
        units_per_product(lines)
        .join(select_product_attributes(products), "product_id", "left")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    # The unpartitioned window runs after the limit, so it ranks at most top_n rows.
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"),
        "*",
        product_revenue(),
    )


def get_monthly_top_products(
    lines: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each month and category. Break ties by lowest ID."""
    monthly_lines = filter_valid_dates(lines).withColumn(
        "month_start", utc_month("order_date")
    )
    sales = _revenue_per_product(monthly_lines, products, "month_start")
    # Spark also applies the rank limit before the shuffle, so a large category does not cause skew.
    rank_window = Window.partitionBy("month_start", "category").orderBy(
        F.desc("total_revenue"), "product_id"
    )
    return (
        sales.filter(F.isnotnull("total_revenue"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "month_start",
            "category",
            "rank_no",
            "product_id",
            F.col("quantity").alias("units"),
            "total_revenue",
        )
    )


def assign_abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share of higher-ranked products."""
    revenue = F.col("total_revenue")
    revenue_df = (
        _revenue_per_product(lines, products)
        .filter(revenue > 0)
        .select("product_id", "total_revenue")
    )
    ranked_df = running_totals(
        revenue_df,
        [revenue.desc(), F.col("product_id")],
        rank_no=F.lit(1),
        so_far=revenue,
    )
    ranked_df = ranked_df.withColumn(
        "overall", ranked_df.agg(total("total_revenue")).scalar()
    )
    scaled_prior_revenue = (F.col("so_far") - revenue) * 100
    grand_total = F.col("overall")
    abc_class = (
        F.when(scaled_prior_revenue < grand_total * CLASS_A_PERCENT, "A")
        .when(scaled_prior_revenue < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        "total_revenue",
        "rank_no",
        ratio(F.col("so_far"), grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _revenue_per_product(
    lines: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    # Each product has a single price, so quantities can be aggregated before the price lookup.
    units = lines.groupBy("product_id", *group_cols).agg(
        F.sum("quantity").alias("quantity")
    )
    return price_lines(units, products).withColumn(
        "total_revenue", F.col("amount").cast(TOTAL)
    )


def sales_by_band(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by price and rating band, with "All" for subtotals and "Unknown" for unmatched products."""

    def join_bands(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, products.select("product_id", "price", *_BANDS), "product_id"
        ).fillna("Unknown", _BANDS)

    product_units = join_bands(
        lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    )
    sales = (
        _with_subtotals(product_units)
        .groupBy(*_BANDS)
        .agg(
            F.count("*").alias("products_sold"),
            F.sum("units").alias("units"),
            total(F.col("units") * F.col("price")).alias("total_revenue"),
        )
    )

    # Each order covers a subset of the 13 band pairs. Pre-aggregate order counts by subset so that
    # only the distinct subsets are exploded for the subtotals.
    band_set = F.sort_array(F.collect_set(F.struct(*_BANDS))).alias("mix")
    band_set_counts = (
        join_bands(lines).groupBy("order_id").agg(band_set).groupBy("mix").count()
    )
    exploded_df = _with_subtotals(
        band_set_counts.select("*", F.inline("mix"))
    ).distinct()
    order_counts = exploded_df.groupBy(*_BANDS).agg(
        F.sum("count").alias("total_orders")
    )
    return sales.join(order_counts, _BANDS).select(
        *_BANDS, "products_sold", "total_orders", "units", "total_revenue"
    )


def _with_subtotals(df: DataFrame) -> DataFrame:
    """Explode each row into the original plus copies with either or both bands set to "All"."""
    for band in _BANDS:
        df = df.withColumn(band, F.explode(F.array(band, F.lit("All"))))
    return df


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold."""
    view = CurrentView(spark, data_dir)
    return get_best_sellers(view.lines, view.products)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each month and category."""
    view = CurrentView(spark, data_dir)
    return get_monthly_top_products(view.lines, view.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products with positive revenue as A, B or C by cumulative revenue share."""
    view = CurrentView(spark, data_dir)
    return assign_abc_classes(view.lines, view.products)


def band_sales_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales broken down by price band and rating band."""
    view = CurrentView(spark, data_dir)
    return sales_by_band(view.lines, view.products)
