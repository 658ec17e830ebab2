"""Cluster prescribers into peer groups using k-means on their numeric features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.concurrency import parallel_map
from rxlake.models.classifiers import for_fitting
from rxlake.models.features import NUMERIC_FEATURES


def segment_prescribers(
    examples: DataFrame, num_segments: int = 8, num_restarts: int = 3
) -> DataFrame:
    """Return each prescriber's ``segment`` and squared centroid distance on standardised features.

    K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost fit.
    """
    stat_exprs = [
        F.struct(F.avg(name), F.stddev_samp(name)) for name in NUMERIC_FEATURES
    ]
    row_count, *feature_stats = examples.agg(F.count("*"), *stat_exprs).first()
    standardised_cols = [
        ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for name, (mean, stddev) in zip(NUMERIC_FEATURES, feature_stats)
    ]
    features_df = examples.select("npi", *standardised_cols).withColumn(
        "features", array_to_vector(F.array(*NUMERIC_FEATURES))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
        )
        return kmeans.fit(for_fitting(features_df, row_count))

    if row_count:
        models = parallel_map(examples.sparkSession, fit_kmeans, range(num_restarts))
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    else:
        clustered_df = features_df.withColumn("segment", F.lit(0))

    centroids = clustered_df.groupBy("segment").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in NUMERIC_FEATURES]
    )
    squared_distance = sum(
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in NUMERIC_FEATURES
    )
    # The centroids are safe to broadcast: there is only one row per segment.
    return clustered_df.join(F.broadcast(centroids), "segment").select(
        "npi", "segment", squared_distance.alias("squared_distance")
    )
