"""Sliding windows and pickup sessionization, computed from fixed time slots.

Trips are pre-aggregated per slot, so downstream steps process a bounded number of rows per zone
and day, regardless of trip volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import floor_div
from tripmill.functions.wallclock import (
    SECONDS_PER_MINUTE,
    epoch_seconds,
    from_epoch_seconds,
)
from tripmill.operators.zones import with_borough
from tripmill.schema import ZONE_HOUR_KEY

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15
MAX_GAP_MINUTES = 10


def _pickup_slot(minutes: int) -> Column:
    return floor_div(
        epoch_seconds("pickup_datetime"), minutes * SECONDS_PER_MINUTE
    ).alias("slot")


def sliding_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and mean fare by borough in 1-hour windows every 15 minutes."""
    slot = F.col("slot")
    window_start_slots = F.sequence(slot - WINDOW_MINUTES // SLIDE_MINUTES + 1, slot)
    window_start = from_epoch_seconds(
        F.col("first_slot") * SLIDE_MINUTES * SECONDS_PER_MINUTE
    )
    return (
        with_borough(trips, zones, "pu_location_id", "borough")
        .groupBy(_pickup_slot(SLIDE_MINUTES), "borough")
        .agg(
            F.count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            F.sum("fare_amount").alias("fares"),
        )
        .withColumn("first_slot", F.explode(window_start_slots))
        .groupBy(window_start.alias("window_start"), "borough")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("passengers").alias("total_passengers"),
            (F.sum("fares") / F.sum("trips")).alias("avg_fare"),
        )
    )


def hourly_pickup_runs(
    trips: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Sessionize pickups within each zone-hour into runs with no gap over `max_gap_minutes`.

    The slot length equals the maximum gap, so all pickups in a slot belong to the same run.
    """
    slots = trips.groupBy(*ZONE_HOUR_KEY, _pickup_slot(max_gap_minutes)).agg(
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        F.count("*").alias("trip_count"),
        F.sum("passenger_count").alias("total_passengers"),
    )
    return merge_adjacent_runs(slots, ZONE_HOUR_KEY, max_gap_minutes)


def merge_adjacent_runs(
    runs: DataFrame, group_cols: Sequence[str], max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Merge runs at most `max_gap_minutes` apart within each group. Runs must not overlap."""
    window = Window.partitionBy(*group_cols).orderBy("first_pickup")
    gap = F.col("first_pickup") - F.lag("last_pickup").over(window)
    return (
        runs.withColumn("breaks", gap > F.expr(f"INTERVAL {max_gap_minutes} MINUTES"))
        .withColumn("run", F.count_if("breaks").over(window))
        .groupBy(*group_cols, "run")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("total_passengers").alias("total_passengers"),
        )
        .drop("run")
    )
