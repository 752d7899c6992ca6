"""Named queries on a data folder, covering the stages from raw records to rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import triage
from tripmill.operators.cleaning import clean
from tripmill.operators.metrics import to_trips
from tripmill.operators.normalize import normalize
from tripmill.operators.rollups import roll_up_days, roll_up_zone_hours
from tripmill.sources.tables import FIRST_RUN_DATE, DataFolder


def normalize_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records with standard column names and integer codes."""
    return normalize(DataFolder(spark, data_dir).raw())


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated records that pass all cleaning rules."""
    return clean(normalize_raw_trips(spark, data_dir))


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add duration, speed, fare ratios and calendar fields to clean trips at plausible speeds."""
    return to_trips(DataFolder(spark, data_dir).raw())


def zone_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, fares, tips, speed and destinations by pickup date, zone and hour."""
    return roll_up_zone_hours(trip_metrics(spark, data_dir), FIRST_RUN_DATE)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rollup with an approximate count of active pickup zones."""
    return roll_up_days(trip_metrics(spark, data_dir), FIRST_RUN_DATE)


def daily_metrics_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rollup with an exact count of active pickup zones."""
    return roll_up_days(trip_metrics(spark, data_dir), FIRST_RUN_DATE, exact_zones=True)


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that fail each cleaning rule, and those that fail only that rule."""
    return triage.count_rule_failures(DataFolder(spark, data_dir).raw())


def retention_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage, per source file."""
    return triage.file_retention(DataFolder(spark, data_dir).raw())


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate and store-and-forward records per meter vendor and week."""
    return triage.score_vendors(DataFolder(spark, data_dir).raw())
