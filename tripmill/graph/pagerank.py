"""Rank zones by weighted PageRank over the trips between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import explode_rows
from tripmill.operators.relational import align_totals_by_key, union_all
from tripmill.schema import ROUTE
from tripmill.scratch import Scratch, materialize

_STEPS_PER_CHECKPOINT = 8


def rank_zones(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return the outgoing trip count, incoming trip count and PageRank score of each zone.

    With probability `damping` the random walk follows a random trip out of the current zone;
    otherwise, or if the zone has no outgoing trips, it teleports to a random zone. Iteration stops
    when the L1 distance between the scores and the stationary distribution is within `tolerance`.
    """
    with Scratch(trips.sparkSession, "pagerank") as scratch:
        routes = scratch.keep(
            trips.groupBy(*ROUTE).count().toDF("source", "target", "trips")
        )
        trip_count = F.col("trips")
        endpoints = explode_rows(
            [
                {
                    "location_id": F.col("source"),
                    "trips_out": trip_count,
                    "trips_in": 0,
                },
                {
                    "location_id": F.col("target"),
                    "trips_out": 0,
                    "trips_in": trip_count,
                },
            ]
        )
        zones = scratch.keep(
            align_totals_by_key(["location_id"], [routes.select(endpoints)])
        )
        scores = _iterate_until_converged(
            zones,
            scratch.keep(_build_transition_edges(routes, zones)),
            damping,
            tolerance,
            scratch,
        )
        return materialize(scores, "pagerank-scores")


def _build_transition_edges(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each route's transition probability as its share of the source zone's trips.

    Zero-weight self-loops keep zones with no incoming trips from being dropped during iteration.
    """
    zone_id = F.col("location_id")
    transitions = routes.join(zones, F.col("source") == zone_id).select(
        "source", "target", (F.col("trips") / F.col("trips_out")).alias("share")
    )
    self_loops = zones.select(
        zone_id.alias("source"), zone_id.alias("target"), F.lit(0.0).alias("share")
    )
    return union_all([transitions, self_loops])


def _iterate_until_converged(
    zones: DataFrame,
    edges: DataFrame,
    damping: float,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    """Solve `visits = 1 + damping * inflow` iteratively and normalize the visits into scores.

    Teleportation is uniform, so it only sets the scale and an iteration needs no global sum. At
    each checkpoint the visits are rescaled so that the teleport mass equals the number of zones,
    which holds at the fixed point and removes the slowest-decaying error component.
    """
    visits = F.col("visits")
    teleport_mass = visits * F.when(F.col("trips_out") > 0, 1 - damping).otherwise(1.0)
    contraction = damping**_STEPS_PER_CHECKPOINT
    ranks = zones.withColumn("visits", F.lit(1 / (1 - damping)))
    while True:
        next_ranks = ranks
        for _ in range(_STEPS_PER_CHECKPOINT):
            next_ranks = _run_iteration(next_ranks, edges, damping)
        with_previous = next_ranks.join(
            ranks.withColumnRenamed("visits", "before"), "location_id"
        )
        ranks, metrics = scratch.keep_measured(
            with_previous,
            zones=F.count("*"),
            total=F.sum(visits),
            jumping=F.sum(teleport_mass),
            change=F.sum(F.abs(visits - F.col("before"))),
        )
        if not metrics["zones"]:
            return ranks.select(*zones.columns, visits.alias("score"))
        if (
            2 * metrics["change"] / metrics["total"] * contraction / (1 - contraction)
            <= tolerance
        ):
            return ranks.select(
                *zones.columns, (visits / metrics["total"]).alias("score")
            )
        ranks = ranks.drop("before").withColumn(
            "visits", visits * metrics["zones"] / metrics["jumping"]
        )


def _run_iteration(ranks: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    return (
        ranks.selectExpr("location_id AS source", "visits")
        .join(edges, "source")
        .groupBy(F.expr("target AS location_id"))
        .agg(F.expr(f"1 + {damping}D * sum(visits * share) AS visits"))
    )
