"""Validate normalized records and remove exact duplicates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.relational import group_records


@dataclass(frozen=True)
class CleaningLimits:
    """Validation thresholds for trips. All bounds are inclusive."""

    min_passengers: int = 1
    max_passengers: int = 6
    max_distance_miles: float = 500
    max_fare: float = 1000
    max_speed_mph: float = 200


DEFAULT_LIMITS = CleaningLimits()


def cleaning_rules(limits: CleaningLimits = DEFAULT_LIMITS) -> dict[str, str]:
    """Return the cleaning rules as SQL predicates by name. A null result counts as a failure.

    NaN sorts above every number, so it passes lower bounds and fails upper ones. The total has
    no upper bound, and its rule checks for NaN explicitly because Parquet statistics exclude
    NaN: predicate pushdown of a plain comparison could skip those rows.
    """
    return {
        "pickup_present": "pickup_datetime IS NOT NULL",
        "dropoff_present": "dropoff_datetime IS NOT NULL",
        "pu_present": "pu_location_id IS NOT NULL",
        "do_present": "do_location_id IS NOT NULL",
        "time_order": "dropoff_datetime > pickup_datetime",
        "distance_min": "trip_distance >= 0",
        "distance_max": f"trip_distance <= {limits.max_distance_miles}",
        "fare_min": "fare_amount >= 0",
        "fare_max": f"fare_amount <= {limits.max_fare}",
        "total_min": "total_amount >= 0 OR isnan(total_amount)",
        "passengers": (
            f"passenger_count >= {limits.min_passengers}"
            f" AND passenger_count <= {limits.max_passengers}"
        ),
    }


def rule_failures(limits: CleaningLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return a boolean failure flag for each rule. The flags are never null."""
    return {
        name: F.expr(f"({rule}) IS NOT TRUE")
        for name, rule in cleaning_rules(limits).items()
    }


def _all_rules_predicate(limits: CleaningLimits) -> str:
    return " AND ".join(f"({rule})" for rule in cleaning_rules(limits).values())


def is_valid(limits: CleaningLimits = DEFAULT_LIMITS) -> Column:
    """Return whether a record passes every rule. Never null."""
    return F.expr(f"({_all_rules_predicate(limits)}) IS TRUE")


def filter_valid_records(
    records: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the records that pass every rule, including duplicates."""
    return records.filter(_all_rules_predicate(limits))


def clean(records: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS) -> DataFrame:
    """Filter out invalid records and deduplicate the rest.

    Duplicates are compared on all columns. The shuffle hashes whole records, which avoids skew by
    zone, day or file, and uses more partitions if the session setting is too low for the input.
    """
    return group_records(filter_valid_records(records, limits), records.columns)
