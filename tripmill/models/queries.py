"""Named queries that fit models to the main trip dataset in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.dates import DateRange
from tripmill.models.anomalies import find_anomalies
from tripmill.models.duration import predict_later_durations
from tripmill.models.fare import predict_later_fares
from tripmill.models.forecast import forecast_demand
from tripmill.models.tips import predict_later_tips
from tripmill.models.zone_profiles import cluster_zones
from tripmill.operators.queries import trip_metrics
from tripmill.sources.tables import DataFolder

# Trip-level models train on trips before the cutoff and score the rest as a holdout set.
TRAINING_CUTOFF = date(2024, 3, 1)
FORECAST_HISTORY = DateRange(date(2024, 1, 1), date(2024, 3, 24))
FORECAST_HORIZON = DateRange(date(2024, 3, 25), date(2024, 3, 31))


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fare of each metered holdout trip using the fitted tariff."""
    return predict_later_fares(trip_metrics(spark, data_dir), TRAINING_CUTOFF)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each holdout trip from features known at pickup."""
    zones = DataFolder(spark, data_dir).zones()
    return predict_later_durations(
        trip_metrics(spark, data_dir), zones, TRAINING_CUTOFF
    )


def generous_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a tip of at least 20% for each card-paid holdout trip."""
    zones = DataFolder(spark, data_dir).zones()
    return predict_later_tips(trip_metrics(spark, data_dir), zones, TRAINING_CUTOFF)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups per zone one week ahead, alongside the actual counts."""
    zones = DataFolder(spark, data_dir).zones()
    return forecast_demand(
        trip_metrics(spark, data_dir), zones, FORECAST_HISTORY, FORECAST_HORIZON
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup profiles."""
    return cluster_zones(trip_metrics(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for anomalies in fare, distance, duration, tip and total."""
    return find_anomalies(trip_metrics(spark, data_dir))
