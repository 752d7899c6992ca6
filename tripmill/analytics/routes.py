"""Route reports: origin-destination flows and travel times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import explode_rows, most_frequent
from tripmill.functions.numbers import sum_skipping_nan
from tripmill.functions.wallclock import date_of, is_weekend, month_start
from tripmill.operators.metrics import has_plausible_duration
from tripmill.operators.quantiles import summarize_histogram, with_quantiles
from tripmill.operators.zones import with_borough
from tripmill.schema import AIRPORT_ZONES, ROUTE

# Free-flow traffic hours, used as the congestion baseline.
NIGHT_HOURS = (21, 22, 23, 0, 1, 2, 3, 4, 5)


def _mean_of_sums(sum_col: str, count_col: str) -> Column:
    return F.sum(sum_col) / F.sum(count_col)


def summarize_routes(trips: DataFrame) -> DataFrame:
    """Build the origin-destination matrix: volume, fares, and exact median and p90 travel times."""
    histogram = trips.groupBy(*ROUTE, "trip_duration_minutes").agg(
        F.count("*").alias("frequency"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_distance").alias("miles"),
        F.sum("fare_amount").alias("fares"),
        sum_skipping_nan("total_amount").alias("revenue"),
    )
    measures = {
        "total_passengers": F.sum("passengers"),
        "avg_distance_miles": _mean_of_sums("miles", "frequency"),
        "avg_fare": _mean_of_sums("fares", "frequency"),
        "total_revenue": F.sum("revenue"),
    }
    percentiles = {"median_minutes": 50, "p90_minutes": 90}
    routes = summarize_histogram(
        histogram, ROUTE, "trip_duration_minutes", percentiles, measures
    )
    return routes.select(
        *ROUTE, F.col("value_count").alias("trip_count"), *measures, *percentiles
    )


def summarize_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate monthly trips, revenue, speed and share of the origin's trips per borough pair."""
    enriched = with_borough(trips, zones, "pu_location_id", "from_borough")
    enriched = with_borough(enriched, zones, "do_location_id", "to_borough")
    month = month_start("pickup_date").alias("month_start")
    flows = enriched.groupBy(month, "from_borough", "to_borough").agg(
        F.count("*").alias("trip_count"),
        sum_skipping_nan("total_amount").alias("total_revenue"),
        F.avg("speed_mph").alias("avg_speed_mph"),
    )
    origin_total = F.sum("trip_count").over(
        Window.partitionBy("month_start", "from_borough")
    )
    return flows.withColumn("origin_share", F.col("trip_count") / origin_total)


def summarize_airport_traffic(trips: DataFrame) -> DataFrame:
    """Aggregate daily trips from each airport by pickup time and to it by dropoff time."""
    endpoints = explode_rows(
        {"airport_zone": F.col(zone_col), "direction": direction, "at": F.col(time_col)}
        for zone_col, direction, time_col in [
            ("pu_location_id", "from", "pickup_datetime"),
            ("do_location_id", "to", "dropoff_datetime"),
        ]
    )
    hourly = (
        trips.filter("is_airport_trip")
        .select(endpoints, "passenger_count", "fare_amount", "trip_duration_minutes")
        .filter(F.col("airport_zone").isin(*AIRPORT_ZONES))
        .withColumns({"service_date": date_of("at"), "hour": F.hour("at")})
        .groupBy("airport_zone", "direction", "service_date", "hour")
        .agg(
            F.count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            F.sum("fare_amount").alias("fares"),
            F.sum("trip_duration_minutes").alias("minutes"),
        )
    )
    return hourly.groupBy("airport_zone", "direction", "service_date").agg(
        F.sum("trips").alias("trip_count"),
        F.sum("passengers").alias("total_passengers"),
        _mean_of_sums("fares", "trips").alias("avg_fare"),
        _mean_of_sums("minutes", "trips").alias("avg_duration_minutes"),
        most_frequent("hour", "trips").alias("peak_hour"),
    )


def measure_congestion(
    trips: DataFrame, zones: DataFrame, min_night_trips: int = 3
) -> DataFrame:
    """Compute travel time relative to a nighttime baseline, per borough, weekend flag and hour.

    A route's baseline is the lower median duration of its night trips. Using a per-route baseline
    keeps the index from rising merely because people travel further at some hours. A single
    aggregation feeds both sides of the ratio: only night trips are also grouped by duration.
    """
    duration = F.col("trip_duration_minutes")
    trip_count = F.col("trips")
    night_duration = F.when(F.col("pickup_hour").isin(*NIGHT_HOURS), duration)
    pre_aggregated = (
        trips.filter(has_plausible_duration())
        .withColumns(
            {"is_weekend": is_weekend("pickup_date"), "at_night": night_duration}
        )
        .groupBy(*ROUTE, "is_weekend", "pickup_hour", "at_night")
        .agg(
            F.count("*").alias("trips"),
            F.sum(duration).alias("minutes"),
            F.count("at_night").alias("frequency"),
        )
    )
    route_hours = (
        with_quantiles(pre_aggregated, ROUTE, "at_night", {"night_minutes": 50})
        .filter(F.col("value_count") >= min_night_trips)
        .groupBy(*ROUTE, "is_weekend", "pickup_hour", "night_minutes")
        .agg(F.sum(trip_count).alias("trips"), F.sum("minutes").alias("minutes"))
    )
    return (
        with_borough(route_hours, zones, "pu_location_id", "borough")
        .groupBy("borough", "is_weekend", "pickup_hour")
        .agg(
            F.sum(trip_count).alias("trip_count"),
            F.count("*").alias("route_count"),
            (F.sum("minutes") / F.sum(trip_count * F.col("night_minutes"))).alias(
                "delay_index"
            ),
        )
    )
