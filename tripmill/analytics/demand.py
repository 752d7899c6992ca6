"""Trip demand reports by time and zone."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.dates import DateRange
from tripmill.functions.columns import explode_rows, most_frequent
from tripmill.functions.numbers import floor_div
from tripmill.functions.wallclock import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    date_of,
    epoch_micros,
    epoch_seconds,
    from_epoch_seconds,
    iso_weekday,
)
from tripmill.operators.quantiles import summarize_histogram
from tripmill.operators.relational import align_totals_by_key
from tripmill.operators.rollups import count_zone_hours
from tripmill.operators.zones import with_zone
from tripmill.schema import ROUTE, ZONE_HOUR_KEY


def rank_zones_by_hour(
    trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` busiest pickup zones per hour of day and their most common destination."""
    hour_window = Window.partitionBy("pickup_hour")
    rank_window = hour_window.orderBy(F.desc("trip_count"), "pu_location_id")
    top_zones = (
        trips.groupBy("pickup_hour", *ROUTE)
        .count()
        .groupBy("pickup_hour", "pu_location_id")
        .agg(
            F.sum("count").alias("trip_count"),
            most_frequent("do_location_id", "count").alias("top_destination"),
        )
        .withColumn(
            "hour_share", F.col("trip_count") / F.sum("trip_count").over(hour_window)
        )
        .withColumn("zone_rank", F.row_number().over(rank_window))
        .filter(F.col("zone_rank") <= top_n)
    )
    return with_zone(top_zones, zones, "pu_location_id", zone_name="zone_name").select(
        "pickup_hour",
        "zone_rank",
        "pu_location_id",
        "zone_name",
        "trip_count",
        "hour_share",
        "top_destination",
    )


def compute_weekly_profile(trips: DataFrame, period: DateRange) -> DataFrame:
    """Compute the mean, stddev and max pickup count per zone, weekday and hour over `period`.

    Dates with no pickups count as 0 but are never materialized. Their count is known, so the
    overall variance can be derived from the mean and variance of the dates with pickups.
    """
    trip_count = F.col("trip_count")
    num_dates = period.weekday_count(F.col("iso_weekday"))
    active_ratio = F.count("*") / num_dates
    variance = (
        active_ratio * F.var_pop(trip_count)
        + active_ratio * (1 - active_ratio) * F.avg(trip_count) ** 2
    )
    return (
        count_zone_hours(trips.filter(period.contains("pickup_date")))
        .withColumn("iso_weekday", iso_weekday("pickup_date"))
        .groupBy("pu_location_id", "iso_weekday", "pickup_hour")
        .agg(
            (F.sum(trip_count) / num_dates).alias("mean_trips"),
            F.sqrt(variance).alias("stddev_trips"),
            F.max(trip_count).alias("max_trips"),
            F.count("*").cast("int").alias("active_days"),
        )
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total since midnight."""

    def build_event(zone_col: str, time_col: str, is_pickup: bool) -> dict[str, object]:
        hour = floor_div(epoch_seconds(time_col), SECONDS_PER_HOUR)
        return {"location_id": F.col(zone_col), "hour": hour, "is_pickup": is_pickup}

    pickup = build_event("pu_location_id", "pickup_datetime", True)
    dropoff = build_event("do_location_id", "dropoff_datetime", False)
    zone_day_window = Window.partitionBy("location_id", date_of("hour_start")).orderBy(
        "hour_start"
    )
    return (
        trips.select(explode_rows([pickup, dropoff]))
        .groupBy("location_id", "hour")
        .agg(
            from_epoch_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .drop("hour")
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_inflow", F.sum("net_inflow").over(zone_day_window))
    )


def count_active_trips(
    trips: DataFrame, period: DateRange, step_minutes: int = 15
) -> DataFrame:
    """Count active trips, passengers and airport trips at each time step in `period`.

    Each trip emits a positive delta at the first step at or after pickup and a negative delta at
    the first step at or after dropoff, so it produces two rows regardless of duration. The
    running sum is computed over time steps rather than individual trips.
    """
    step_seconds = step_minutes * SECONDS_PER_MINUTE
    num_steps = math.ceil(period.days * SECONDS_PER_DAY / step_seconds)
    weights = {
        "active_trips": F.lit(1),
        "active_passengers": F.col("passenger_count"),
        "active_airport_trips": F.col("is_airport_trip").cast("int"),
    }

    def ceil_to_step(time_col: str) -> Column:
        micros_until_start = period.start_second * MICROS_PER_SECOND - epoch_micros(
            time_col
        )
        return F.greatest(
            -floor_div(micros_until_start, step_seconds * MICROS_PER_SECOND), F.lit(0)
        )

    intervals = trips.withColumns(
        {
            "start": ceil_to_step("pickup_datetime"),
            "end": ceil_to_step("dropoff_datetime"),
        }
    )
    deltas = intervals.select(
        explode_rows(
            {
                "step": F.col(step_col),
                **{name: weight * sign for name, weight in weights.items()},
            }
            for step_col, sign in (("start", 1), ("end", -1))
        )
    )
    time_spine = trips.sparkSession.range(num_steps).toDF("step")
    step_deltas = align_totals_by_key(
        ["step"], [time_spine, deltas.filter(F.col("step") < num_steps)]
    )
    cumulative_window = Window.orderBy("step")
    return step_deltas.select(
        from_epoch_seconds(F.col("step") * step_seconds + period.start_second).alias(
            "at_time"
        ),
        *(F.sum(name).over(cumulative_window).alias(name) for name in weights),
    )


def compute_pickup_gaps(trips: DataFrame) -> DataFrame:
    """Summarize the seconds between consecutive same-day pickups per zone and hour.

    Pickups are pre-aggregated by second, so each zone-day window sorts at most 86,400 rows.
    Within a second, the first pickup gets the gap since the previous pickup and the rest get 0.
    """
    second = F.col("second")
    zone_day_window = Window.partitionBy("pu_location_id", "pickup_date").orderBy(
        second
    )
    gaps = explode_rows(
        [
            {"gap": F.col("wait"), "pickups": 1},
            {"gap": 0, "pickups": F.col("count") - 1},
        ]
    )
    group_cols = ["pu_location_id", "pickup_hour"]
    histogram = (
        trips.groupBy(*ZONE_HOUR_KEY, epoch_seconds("pickup_datetime").alias("second"))
        .count()
        .withColumn("wait", second - F.lag(second).over(zone_day_window))
        .select(*group_cols, gaps)
        .filter("gap IS NOT NULL AND pickups > 0")
        .groupBy(*group_cols, "gap")
        .agg(F.sum("pickups").alias("frequency"))
    )
    measures = {
        "avg_gap_seconds": F.sum(F.col("gap") * F.col("frequency"))
        / F.sum("frequency"),
        "max_gap_seconds": F.max("gap"),
    }
    return summarize_histogram(
        histogram, group_cols, "gap", {"median_gap_seconds": 50}, measures
    ).select(
        *group_cols,
        F.col("value_count").alias("gap_count"),
        "avg_gap_seconds",
        "median_gap_seconds",
        "max_gap_seconds",
    )
