"""Forecast daily demand per category as its recent level multiplied by shop-wide weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_day
from strata.layers.current import CurrentView
from strata.operators.versions import drop_null_keys
from strata.sources.scratch import materialize

HORIZON_DAYS = 28
LEVEL_DAYS = 8 * 7
SEASONALITY_DAYS = 26 * 7


def forecast_demand(
    priced_lines: DataFrame, cutoff: Column, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return daily ``forecast_units`` and ``actual_units`` per category from ``cutoff``, trained on earlier data.

    The level is a median, so a single bulk order does not inflate a month of forecasts. Seasonality is pooled
    across all categories because small categories have too few sales to estimate their own.
    """
    day = F.col("day")
    daily_sales = materialize(
        drop_null_keys(priced_lines, "category", "order_date")
        .groupBy("category", F.datediff(utc_day("order_date"), cutoff).alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    categories = (
        daily_sales.filter(day < 0)
        .groupBy("category")
        .agg(F.min(day).alias("first_day"))
    )
    day_offsets = F.sequence(
        F.greatest("first_day", F.lit(-LEVEL_DAYS)), F.lit(horizon_days - 1)
    )
    dense_sales = (
        categories.select("category", F.explode(day_offsets).alias("day"))
        .join(daily_sales, ["category", "day"], "left")
        .fillna({"units": 0})
        .withColumn("rhythm", F.lit(_weekly_seasonality(daily_sales))[F.pmod(day, 7)])
    )
    levels = (
        dense_sales.filter(day < 0)
        .groupBy("category")
        .agg(F.median(F.col("units") / F.col("rhythm")).alias("level"))
    )
    return (
        dense_sales.filter(day >= 0)
        .join(levels, "category")
        .select(
            "category",
            F.date_add(cutoff, day).alias("sales_day"),
            F.col("units").alias("actual_units"),
            (F.greatest("level", F.lit(0.0)) * F.col("rhythm")).alias("forecast_units"),
        )
    )


def _weekly_seasonality(daily_sales: DataFrame) -> list[float]:
    """Return seven positive day-of-week factors with a mean of 1, starting with the cutoff's weekday."""
    recent_sales = daily_sales.filter(
        F.col("day").between(-SEASONALITY_DAYS, -1) & (F.col("units") > 0)
    )
    units_by_weekday = dict(
        recent_sales.groupBy(F.pmod("day", 7)).agg(F.sum("units")).collect()
    )
    weights = [1 + units_by_weekday.get(weekday, 0) for weekday in range(7)]
    return [7 * weight / sum(weights) for weight in weights]


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on a holdout of the last four weeks, returning daily forecast and actual units per category."""
    view = CurrentView(spark, data_dir)
    return forecast_demand(view.priced_lines, F.date_sub(view.today, HORIZON_DAYS))
