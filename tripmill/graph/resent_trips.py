"""Cluster near-duplicate trip records that were resent with slightly shifted timestamps.

Two trips match if they share a `RIDE_KEY` and both their pickup and dropoff times are within a
tolerance; clusters are the transitive closure of these matches. To avoid pairwise comparison,
the (pickup, dropoff) plane is bucketed into grid cells as wide as the tolerance, so:

* all trips in a cell match, and the cell represents them as a single node;
* matches can only span adjacent cells, and one sorted sweep over their trips detects them;
* clusters are the connected components of a graph with at most eight edges per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import any_of, explode_rows
from tripmill.functions.numbers import floor_div
from tripmill.functions.wallclock import MICROS_PER_SECOND, epoch_micros, epoch_seconds
from tripmill.graph.components import connected_components
from tripmill.operators.metrics import deduplicate_trips
from tripmill.operators.relational import (
    broadcast_if_small,
    window_partitioned_by,
    null_safe_join,
)
from tripmill.schema import ROUTE, TRIP_TIMES
from tripmill.scratch import Scratch, materialize

RIDE_KEY = ("vendor_id", *ROUTE, "trip_distance", "fare_amount")

_CELL_COORDINATES = ("cell_x", "cell_y")
_CELL_KEY = (*_CELL_COORDINATES, *RIDE_KEY)
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))
_TILE_CELLS = 256
_SLICE_MICROS = 8192


def cluster_resent_trips(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Return one row per cluster of two or more trips. Exact duplicates in `trips` count once."""
    cell_x, cell_y = (
        floor_div(epoch_seconds(time_col), tolerance_seconds) for time_col in TRIP_TIMES
    )
    cell_width_micros = tolerance_seconds * MICROS_PER_SECOND
    offset_x, offset_y = (
        F.pmod(epoch_micros(time_col), cell_width_micros) for time_col in TRIP_TIMES
    )
    bucketed_trips = trips.withColumns({"cell_x": cell_x, "cell_y": cell_y})
    with Scratch(trips.sparkSession, "resent-trips") as scratch:
        cells_with_ids = _find_candidate_cells(bucketed_trips).withColumn(
            "node", F.monotonically_increasing_id()
        )
        cells = scratch.keep(cells_with_ids)
        candidate_trips = deduplicate_trips(
            null_safe_join(
                bucketed_trips, broadcast_if_small(cells), _CELL_KEY, "inner"
            )
        )
        candidate_trips = scratch.keep(
            candidate_trips.select(
                "node",
                *RIDE_KEY,
                *TRIP_TIMES,
                offset_x.alias("offset_x"),
                offset_y.alias("offset_y"),
            )
        )
        components = connected_components(
            _links(scratch.keep(_find_adjacent_cells(cells)), candidate_trips), scratch
        )
        labelled_trips = candidate_trips.join(
            broadcast_if_small(components), "node", "left"
        )
        return materialize(_summarize_clusters(labelled_trips), "resent-clusters")


def _find_candidate_cells(bucketed_trips: DataFrame) -> DataFrame:
    """Return the cells that may belong to a cluster; all others contain a single isolated trip.

    The neighbour search is partitioned into square tiles to avoid skew when a ride key recurs
    all year. Cells on a tile boundary are always kept.
    """
    cell_x = F.col("cell_x")
    tile_window = window_partitioned_by(
        *RIDE_KEY, *(floor_div(axis, _TILE_CELLS) for axis in _CELL_COORDINATES)
    ).orderBy(cell_x)
    conditions = [
        F.col("count") > 1,
        cell_x - F.lag(cell_x).over(tile_window) <= 1,
        F.lead(cell_x).over(tile_window) - cell_x <= 1,
        *(
            F.pmod(axis, _TILE_CELLS).isin(0, _TILE_CELLS - 1)
            for axis in _CELL_COORDINATES
        ),
    ]
    cell_counts = bucketed_trips.groupBy(*_CELL_KEY).count()
    return (
        cell_counts.withColumn("crowded", any_of(conditions))
        .filter("crowded")
        .select(*_CELL_KEY)
    )


def _find_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return each pair (`a`, `b`) of adjacent cells once, with the grid step from a to b."""
    steps = explode_rows(
        {"step_x": step_x, "step_y": step_y} for step_x, step_y in _NEIGHBOUR_OFFSETS
    )
    shifted_cells = cells.select("*", steps).withColumns(
        {"cell_x": F.expr("cell_x + step_x"), "cell_y": F.expr("cell_y + step_y")}
    )
    cell_pairs = null_safe_join(
        shifted_cells, cells.withColumnRenamed("node", "b"), _CELL_KEY, "inner"
    )
    return cell_pairs.selectExpr("node AS a", "b", "step_x", "step_y")


def _links(cell_pairs: DataFrame, candidate_trips: DataFrame) -> DataFrame:
    """Return the pairs of adjacent cells connected by at least one pair of matching trips.

    Let `u` and `v` be a trip's offsets in its cell, multiplied by the step from cell a to cell b.
    A trip in b is within tolerance of a trip in a if and only if neither its `u` nor its `v` is
    larger. A sweep in ascending `u` therefore compares a's maximum `v` with b's running minimum.
    The sweep runs within narrow slices of `u` and then across them, so window partitions stay
    small regardless of how many trips the two cells contain.
    """
    pair_endpoints = broadcast_if_small(cell_pairs).withColumn(
        "node", F.explode(F.array("a", "b"))
    )
    points = candidate_trips.join(pair_endpoints, "node").selectExpr(
        "a",
        "b",
        "offset_x * step_x AS u",
        "if(node = a, offset_y * step_y, NULL) AS a_v",
        "if(node = b, offset_y * step_y, NULL) AS b_v",
    )
    v_bounds = F.max("a_v").alias("a_v"), F.min("b_v").alias("b_v")
    within_slice_window = Window.partitionBy("a", "b", "slice").orderBy("u")
    across_slices_window = Window.partitionBy("a", "b").orderBy("slice")
    preceding_slices_window = across_slices_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        points.groupBy("a", "b", "u")
        .agg(*v_bounds)
        .withColumn("slice", floor_div("u", _SLICE_MICROS))
        .withColumn("within", F.min("b_v").over(within_slice_window) <= F.col("a_v"))
        .groupBy("a", "b", "slice")
        .agg(*v_bounds, F.bool_or("within").alias("within"))
        .withColumn(
            "across", F.min("b_v").over(preceding_slices_window) <= F.col("a_v")
        )
        .filter("within OR across")
        .select("a", "b")
        .distinct()
    )


def _summarize_clusters(labelled_trips: DataFrame) -> DataFrame:
    clusters = labelled_trips.groupBy(F.coalesce("component", "node"), *RIDE_KEY).agg(
        F.min(F.struct(*TRIP_TIMES)).alias("first"),
        F.max("pickup_datetime").alias("last_pickup"),
        F.count("*").alias("trip_count"),
    )
    return clusters.filter(F.col("trip_count") > 1).select(
        *RIDE_KEY,
        F.col("first.pickup_datetime").alias("first_pickup"),
        F.col("first.dropoff_datetime").alias("first_dropoff"),
        "last_pickup",
        "trip_count",
    )
