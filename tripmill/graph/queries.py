"""Named graph queries over the trips in a data folder's main delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.graph.communities import find_service_areas
from tripmill.graph.pagerank import rank_zones
from tripmill.graph.resent_trips import cluster_resent_trips
from tripmill.graph.travel_times import travel_times_from_airports
from tripmill.operators.metrics import to_trips_with_duplicates
from tripmill.operators.queries import trip_metrics
from tripmill.sources.tables import DataFolder


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank score in the trip graph."""
    return rank_zones(trip_metrics(spark, data_dir))


def airport_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shortest travel times over observed routes from each airport to reachable zones."""
    return travel_times_from_airports(trip_metrics(spark, data_dir))


def resent_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of near-duplicate trips that were resent with slightly shifted timestamps."""
    return cluster_resent_trips(
        to_trips_with_duplicates(DataFolder(spark, data_dir).raw())
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service areas: communities of zones that exchange trips mostly with each other."""
    return find_service_areas(
        trip_metrics(spark, data_dir), DataFolder(spark, data_dir).zones()
    )
