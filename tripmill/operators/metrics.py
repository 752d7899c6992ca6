"""Derive duration, speed, fare ratios and calendar fields, and turn raw records into trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import quoted
from tripmill.functions.wallclock import SECONDS_PER_MINUTE, epoch_seconds
from tripmill.operators.cleaning import (
    DEFAULT_LIMITS,
    CleaningLimits,
    clean,
    filter_valid_records,
)
from tripmill.operators.normalize import normalize
from tripmill.operators.relational import group_records
from tripmill.schema import AIRPORT_ZONES, ROUTE

PLAUSIBLE_DURATION_MINUTES = (1, 180)

# Derived column -> SQL expression over the record and its duration. A ratio is null unless its
# denominator is positive, except that a zero-fare trip has a tip percentage of 0.
_METRICS = {
    "speed_mph": (
        "if(trip_duration_minutes > 0, trip_distance / (trip_duration_minutes / 60), NULL)"
    ),
    "fare_per_mile": "if(trip_distance > 0, fare_amount / trip_distance, NULL)",
    "fare_per_minute": "if(trip_duration_minutes > 0, fare_amount / trip_duration_minutes, NULL)",
    "tip_pct": "if(fare_amount > 0, tip_amount / fare_amount * 100, 0)",
    "is_airport_trip": " OR ".join(f"{column} IN {AIRPORT_ZONES}" for column in ROUTE),
    "pickup_hour": "hour(pickup_datetime)",
    "pickup_date": "date(pickup_datetime)",
    "pickup_year": "year(pickup_datetime)",
    "pickup_month": "month(pickup_datetime)",
    "pickup_day": "day(pickup_datetime)",
}

DERIVED_COLUMNS = ("trip_duration_minutes", *_METRICS)


def duration_seconds() -> Column:
    """Return the seconds from pickup to dropoff, truncating both timestamps to whole seconds."""
    return epoch_seconds("dropoff_datetime") - epoch_seconds("pickup_datetime")


def add_metrics(records: DataFrame) -> DataFrame:
    """Append the eleven derived columns to normalized records without dropping any rows."""
    with_duration = records.withColumn(
        "trip_duration_minutes", duration_seconds() / SECONDS_PER_MINUTE
    )
    return with_duration.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _METRICS.items())
    )


def has_plausible_speed(limits: CleaningLimits = DEFAULT_LIMITS) -> Column:
    """Return whether speed is within the limit or undefined (zero-second trips). Never null."""
    return F.expr(f"coalesce(speed_mph <= {limits.max_speed_mph}, true)")


def has_plausible_duration() -> Column:
    """Return whether a trip's duration is a plausible travel time rather than a meter error."""
    return F.col("trip_duration_minutes").between(*PLAUSIBLE_DURATION_MINUTES)


def to_trips(raw: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS) -> DataFrame:
    """Convert raw records to valid, deduplicated trips with metrics and a plausible speed."""
    return add_metrics(clean(normalize(raw), limits)).filter(
        has_plausible_speed(limits)
    )


def to_trips_with_duplicates(
    raw: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Like `to_trips` without the shuffle, for jobs that filter rows before `deduplicate_trips`."""
    return add_metrics(filter_valid_records(normalize(raw), limits)).filter(
        has_plausible_speed(limits)
    )


def recorded_columns(trips: DataFrame) -> list[str]:
    """Return the non-derived columns. Trips that match on these match on every column."""
    return [name for name in trips.columns if name not in DERIVED_COLUMNS]


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Remove duplicate trips. Derived columns are recomputed afterwards instead of being shuffled.

    As in `clean`, the shuffle uses more partitions if the session setting is too low for the input.
    """
    records = trips.select(*map(quoted, recorded_columns(trips)))
    return add_metrics(group_records(records, records.columns))
