"""Vendor segmentation by order recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.times import days_between, timestamp_ntz_literal
from dockhand.runtime import materialize_with_metrics
from dockhand.sources.documents import current_orders, reporting_amount
from dockhand.sources.tables import Source, open_source

SEED = 1
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def vendor_segments(
    spark: SparkSession,
    source: Source,
    today: datetime = datetime(2026, 1, 1),
    segments: int = 5,
) -> DataFrame:
    """Segment vendors using k-means on standardised order count, order size and idle days."""
    activity = (
        current_orders(open_source(spark, source))
        .select("entity_id", "trandate", reporting_amount().alias("amount"))
        .dropna()
        .where(F.col("amount") > 0)
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("orders"),
            F.avg("amount").alias("mean_amount"),
            days_between(F.max("trandate"), timestamp_ntz_literal(today)).alias(
                "idle_days"
            ),
        )
    )
    features = {
        "frequency": F.log("orders"),
        "size": F.log("mean_amount"),
        "idle": F.col("idle_days"),
    }
    vendors, metrics = materialize_with_metrics(
        activity,
        **{f"{name}_mean": F.avg(feature) for name, feature in features.items()},
        **{
            f"{name}_spread": F.stddev_pop(feature)
            for name, feature in features.items()
        },
    )
    scaled_features = [
        (feature - metrics[f"{name}_mean"]) / metrics[f"{name}_spread"]
        for name, feature in features.items()
        if metrics[f"{name}_spread"]
    ]
    if not scaled_features:
        return vendors.withColumn("segment", F.lit(0))
    features_df = vendors.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(k=segments, seed=SEED, tol=TOLERANCE, predictionCol="segment")
    return kmeans.fit(features_df).transform(features_df).drop("features")
