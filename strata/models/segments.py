"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import TOTAL
from strata.layers.current import CurrentView
from strata.reports.customers import compute_rfm_metrics
from strata.sources.scratch import materialize

FEATURES = ("spend", "frequency", "recency_days")


def segment_buyers(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` to the output of ``compute_rfm_metrics``, numbered from 0 by ascending spend.

    Negative spend is clipped to 0. Features are log-transformed and scaled to unit variance, so that neither
    their units nor an outlier such as a guest account dominates the clustering.
    """
    rfm_df = materialize(
        rfm_df.withColumn("spend", F.greatest("spend", F.lit(0).cast(TOTAL)))
    )
    log_features = [F.log1p(name) for name in FEATURES]
    stddevs = rfm_df.agg(*map(F.stddev_pop, log_features)).first()
    scaled_features = [
        feature / stddev for feature, stddev in zip(log_features, stddevs) if stddev
    ]
    if not scaled_features:
        return rfm_df.withColumn("segment", F.lit(0))

    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *rfm_df.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with orders to one of five segments, as of the latest pull."""
    view = CurrentView(spark, data_dir)
    return segment_buyers(compute_rfm_metrics(view.priced_lines, view.today))
