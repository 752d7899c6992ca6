"""Cluster zones by their hourly pickup profiles using k-means."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.wallclock import HOURS_PER_DAY
from tripmill.scratch import materialize
from tripmill.session import run_concurrently

logger = logging.getLogger(__name__)

_RESTARTS = 4


def hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Compute `peak_hour` and a `profile` of 24 hourly shares for each zone with enough pickups."""
    hourly_counts = F.array(
        *(
            F.expr(f"sum(if(pickup_hour = {hour}, count, 0))")
            for hour in range(HOURS_PER_DAY)
        )
    )
    return (
        trips.groupBy("pu_location_id", "pickup_hour")
        .count()
        .groupBy("pu_location_id")
        .agg(F.sum("count").alias("trip_count"), hourly_counts.alias("hours"))
        .filter(F.col("trip_count") >= min_trips)
        .selectExpr(
            "pu_location_id",
            "trip_count",
            "int(array_position(hours, array_max(hours)) - 1) AS peak_hour",
            "transform(hours, pickups -> pickups / trip_count) AS profile",
        )
    )


def cluster_zones(
    trips: DataFrame,
    num_clusters: int = 4,
    min_trips: int = 20,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return each zone's cluster and squared distance to the centroid.

    The cluster ID is the smallest zone ID in the cluster.
    """
    profiles = materialize(hourly_profiles(trips, min_trips), "zone-profiles")
    cluster_hour_window = Window.partitionBy("cluster", "hour")
    return (
        _assign(profiles, num_clusters, max_iterations)
        .select("*", F.posexplode("profile").alias("hour", "share"))
        .withColumn("cluster_id", F.min("pu_location_id").over(cluster_hour_window))
        .withColumn(
            "deviation", F.col("share") - F.avg("share").over(cluster_hour_window)
        )
        .groupBy("pu_location_id", "trip_count", "peak_hour", "cluster_id")
        .agg(F.sum(F.col("deviation") ** 2).alias("squared_distance"))
    )


def _assign(profiles: DataFrame, num_clusters: int, max_iterations: int) -> DataFrame:
    """Add a `cluster` column from the best of several k-means restarts, each run to convergence."""
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("cluster", F.col("profile"))
    estimators = [
        KMeans(
            predictionCol="cluster",
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=max_iterations,
            tol=1e-12,
            seed=seed,
        )
        for seed in range(_RESTARTS)
    ]
    points = profiles.withColumn("features", array_to_vector("profile"))
    models = run_concurrently(
        profiles.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=_clustering_cost)
    if best_model.summary.numIter >= max_iterations:
        logger.warning("the clusters still move after %d iterations", max_iterations)
    return best_model.transform(points)


def _clustering_cost(model: KMeansModel) -> tuple[int, float]:
    """Return a sort key that ranks models by number of empty clusters, then by training cost."""
    return model.summary.clusterSizes.count(0), model.summary.trainingCost
