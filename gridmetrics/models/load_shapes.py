"""Normalized daily load profiles per meter, with similarity search and clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import filter_valid_readings
from gridmetrics.functions.numeric import l2_norm
from gridmetrics.operators.neighbours import nearest_neighbours
from gridmetrics.session import materialize

_HOURS_PER_DAY = 24


def build_load_profiles(readings: DataFrame) -> DataFrame:
    """Build each meter's ``profile``: mean power per UTC hour of day, normalized to unit L2 norm.

    Meters with a missing hour or an all-zero profile are excluded.
    """
    return (
        filter_valid_readings(readings, "active_pow")
        .groupBy("meter_id", F.hour("event_time").alias("hour"))
        .agg(F.avg("active_pow").alias("power"))
        .groupBy("meter_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "power")))["power"].alias(
                "powers"
            )
        )
        .withColumn("length", l2_norm("powers"))
        .filter((F.array_size("powers") == _HOURS_PER_DAY) & (F.col("length") > 0))
        .select(
            "meter_id",
            F.transform("powers", lambda power: power / F.col("length")).alias(
                "profile"
            ),
        )
    )


def find_similar_meters(profiles: DataFrame, num_peers: int = 5) -> DataFrame:
    """Return each meter's nearest neighbours by profile dot product, ranked most similar first."""
    vectors = profiles.select(
        F.col("meter_id").alias("item"), F.col("profile").alias("vector")
    )
    return nearest_neighbours(vectors, num_peers).select(
        F.col("item").alias("meter_id"),
        "place",
        F.col("peer").alias("peer_id"),
        "similarity",
    )


def cluster_load_profiles(
    profiles: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each meter a k-means ``segment`` and compute its ``distance`` from the segment centroid.

    K-means can converge to a poor local optimum, so the best of several runs with different seeds is used.
    """
    features = materialize(profiles.withColumn("features", array_to_vector("profile")))
    if features.isEmpty():
        return features.select(
            "meter_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )

    kmeans = KMeans(
        k=num_segments, initSteps=num_segments, maxIter=50, predictionCol="cluster"
    )
    models = [kmeans.fit(features, {kmeans.seed: seed}) for seed in range(num_runs)]
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    assignments = best_model.transform(features)

    # One centroid per segment. Too few distinct profiles leave clusters empty, so segments are renumbered consecutively.
    non_empty_clusters = [
        cluster for cluster, size in enumerate(best_model.summary.clusterSizes) if size
    ]
    mean_profile = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(_HOURS_PER_DAY))
    )
    centroids = assignments.groupBy("cluster").agg(mean_profile.alias("centre"))
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "meter_id",
        (F.array_position(F.lit(non_empty_clusters), F.col("cluster")) - 1)
        .cast("int")
        .alias("segment"),
        l2_norm(
            F.zip_with("profile", "centre", lambda value, centroid: value - centroid)
        ).alias("distance"),
    )
