"""Cluster workspaces by their distribution of operation types."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.session import run_concurrently
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.activities import deduplicate_activities, read_activities
from tenantlens.sources.tables import Source

PROFILED_OPERATIONS = ["View", "Query", "Edit", "Run", "Export"]
# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3


def workspace_usage_clusters(
    spark: SparkSession, source: Source, clusters: int = 4, min_activities: int = 20
) -> DataFrame:
    """Cluster the workspaces with enough activity by their shares of the profiled operations."""
    activities = read_activities(spark, source, "workspace_id")
    shares = [
        F.count_if(F.col("operation") == name) / F.count("*")
        for name in PROFILED_OPERATIONS
    ]
    profiles = materialize(
        deduplicate_activities(activities, "workspace_id", "operation")
        .groupBy("workspace_id")
        .agg(F.count("*").alias("activities"), F.array(*shares).alias("shares"))
        .where(F.col("activities") >= min_activities)
    )
    return profiles.withColumn(
        "cluster_id", _nearest_centroid(_fit_centroids(profiles, clusters))
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means and return the centroids, sorted to keep cluster IDs stable between runs."""
    if profiles.isEmpty():
        return []
    features = profiles.select(array_to_vector(F.col("shares")).alias("features"))
    # The default block solver fails if there are fewer distinct points than clusters.
    estimators = [
        KMeans(k=num_clusters, seed=seed, solver="row")
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        profiles.sparkSession, *[partial(kmeans.fit, features) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col("shares")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
