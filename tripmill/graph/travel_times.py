"""Compute shortest travel times over observed routes from a set of origin zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.frames import create_literal_df
from tripmill.operators.metrics import duration_seconds
from tripmill.operators.quantiles import exact_quantiles
from tripmill.schema import AIRPORT_ZONES, ROUTE
from tripmill.scratch import Scratch, materialize

_MIN_LEG_SECONDS = 60


def build_route_edges(trips: DataFrame, min_trips: int = 2) -> DataFrame:
    """Return inter-zone routes with enough trips, weighted by lower median duration in seconds."""
    eligible_trips = trips.withColumn("seconds", duration_seconds()).filter(
        f"seconds >= {_MIN_LEG_SECONDS} AND pu_location_id != do_location_id"
    )
    medians = exact_quantiles(eligible_trips, ROUTE, "seconds", {"cost": 50})
    eligible_routes = medians.filter(F.col("value_count") >= min_trips)
    return eligible_routes.select(*ROUTE, "cost").toDF("source", "target", "cost")


def shortest_paths(edges: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Return the minimum `travel_seconds` from each `origin` to each reachable `location_id`.

    Runs Bellman-Ford over (source, target, cost) edges, breaking ties by fewest `legs`. Only paths
    that improved in one iteration are extended in the next, and path length is unbounded.
    """
    spark = edges.sparkSession
    origins_df = create_literal_df(
        spark, [{"origin": zone} for zone in origins], "origin int"
    )
    best_paths = origins_df.selectExpr(
        "origin",
        "origin AS location_id",
        "0L AS travel_seconds",
        "0 AS legs",
        "true AS improved",
    )
    with Scratch(spark, "shortest-paths") as scratch:
        edges = scratch.keep(edges)
        while True:
            best_paths, metrics = scratch.keep_measured(
                _relax_edges(best_paths, edges), open=F.count_if("improved")
            )
            if not metrics["open"]:
                return materialize(best_paths.drop("improved"), "travel-times")


def _relax_edges(best_paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one round of edge relaxation. Ties keep the existing path, as false sorts before true."""
    candidate_paths = (
        best_paths.filter("improved")
        .join(edges, F.expr("location_id = source"))
        .selectExpr("origin", "target", "travel_seconds + cost", "legs + 1", "true")
    )
    return (
        best_paths.withColumn("improved", F.lit(False))
        .union(candidate_paths)
        .groupBy("origin", "location_id")
        .agg(F.expr("min(struct(travel_seconds, legs, improved)) AS chain"))
        .select("origin", "location_id", "chain.*")
    )


def travel_times_from_airports(trips: DataFrame) -> DataFrame:
    """Return shortest travel times over observed routes from each airport to reachable zones."""
    paths = shortest_paths(build_route_edges(trips), AIRPORT_ZONES)
    return paths.withColumnRenamed("origin", "airport_zone")
