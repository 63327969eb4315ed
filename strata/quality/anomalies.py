"""Detect anomalies in daily category sales, which can indicate missing pages, duplicate orders or a demand spike.

Each day is compared with the same weekday in preceding weeks. Medians prevent one outlier from masking the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_day
from strata.layers.current import CurrentView, filter_valid_dates

BASELINE_WEEKS = 7
ALERT_SCORE = 4.0
# Ratio of standard deviation to median absolute deviation (MAD) for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def score_days(priced_lines: DataFrame, today: Column) -> DataFrame:
    """Compute the line count, baseline median and robust z-score per category and day before ``today``.

    The median is ``usual_lines`` and the z-score is ``score``. A day is included, with or without sales, if the
    category had sales on that weekday in most of the baseline weeks.
    """
    daily_counts = (
        filter_valid_dates(priced_lines)
        .groupBy("category", utc_day("order_date").alias("day"))
        .count()
    )
    weeks_ago = F.col("weeks_ago")
    line_count = F.col("line_count")
    baseline_median = F.col("usual_lines")
    prior_counts = F.collect_list(F.when(weeks_ago > 0, F.col("count")))
    daily_stats = (
        daily_counts.withColumn(
            "weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
        )
        .groupBy("category", F.date_add("day", 7 * weeks_ago).alias("sales_day"))
        .agg(
            F.zeroifnull(F.sum(F.when(weeks_ago == 0, F.col("count")))).alias(
                "line_count"
            ),
            F.concat(
                prior_counts,
                F.array_repeat(F.lit(0), BASELINE_WEEKS - F.size(prior_counts)),
            ).alias("baseline"),
        )
        .withColumn("usual_lines", _median(F.col("baseline")))
        .filter((F.col("sales_day") < today) & (baseline_median > 0))
    )
    # Floor the deviation at sqrt(median): counts have Poisson noise even if all baseline weeks are equal.
    scaled_mad = _MAD_SCALE_FACTOR * _median(
        F.transform("baseline", lambda count: F.abs(count - baseline_median))
    )
    score = (line_count - baseline_median) / F.greatest(
        scaled_mad, F.sqrt(baseline_median)
    )
    return daily_stats.withColumns(
        {"score": score, "is_anomaly": F.abs(score) >= ALERT_SCORE}
    ).drop("baseline")


def _median(weekly_values: Column) -> Column:
    return F.sort_array(weekly_values)[BASELINE_WEEKS // 2]


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each category's daily order line count against the same weekday in the previous seven weeks."""
    view = CurrentView(spark, data_dir)
    return score_days(view.priced_lines, view.today)
