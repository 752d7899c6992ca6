"""Named queries that run analytics reports on a data directory's main trip dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.analytics import demand, revenue, routes
from tripmill.operators.queries import trip_metrics
from tripmill.scratch import Scratch
from tripmill.sinks.date_table import DatePartitionedTable, one_file_per_date
from tripmill.sources.tables import DELIVERED_PERIOD, DataFolder


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, fares and travel time percentiles per origin-destination zone pair."""
    return routes.summarize_routes(trip_metrics(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly traffic and revenue between boroughs."""
    zones = DataFolder(spark, data_dir).zones()
    return routes.summarize_borough_flows(trip_metrics(spark, data_dir), zones)


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts to and from each airport, with fares and the peak hour."""
    return routes.summarize_airport_traffic(trip_metrics(spark, data_dir))


def route_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel time relative to each route's nighttime baseline, per borough and hour."""
    zones = DataFolder(spark, data_dir).zones()
    return routes.measure_congestion(trip_metrics(spark, data_dir), zones)


def top_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones per hour of day and their most common destination."""
    zones = DataFolder(spark, data_dir).zones()
    return demand.rank_zones_by_hour(trip_metrics(spark, data_dir), zones)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, stddev and max pickup count per zone, weekday and hour."""
    return demand.compute_weekly_profile(
        trip_metrics(spark, data_dir), DELIVERED_PERIOD
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net inflow (dropoffs minus pickups) per zone and hour."""
    return demand.compute_net_flow(trip_metrics(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active trip and passenger counts at 15-minute intervals."""
    return demand.count_active_trips(trip_metrics(spark, data_dir), DELIVERED_PERIOD)


def pickup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on the time between consecutive pickups, per zone and hour."""
    return demand.compute_pickup_gaps(trip_metrics(spark, data_dir))


def fares_and_tips_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit fares and tip metrics per payment type and distance band."""
    return revenue.compare_fares_and_tips(trip_metrics(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month, pickup borough and payment type, with all subtotals."""
    return revenue.build_revenue_cube(
        trip_metrics(spark, data_dir), DataFolder(spark, data_dir).zones()
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue with 7-day, week-over-week and month-to-date metrics."""
    return revenue.compute_daily_trends(trip_metrics(spark, data_dir))
