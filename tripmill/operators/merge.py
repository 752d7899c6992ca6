"""Merge updates with existing rows. The sinks are responsible for writing the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.metrics import add_metrics, recorded_columns
from tripmill.operators.relational import group_records, union_all


def repeated_keys(
    updates: DataFrame, key_columns: Sequence[str], group_column: str
) -> DataFrame:
    """Count the duplicate keys in `updates` per `group_column`, which must be a key column."""
    key_counts = updates.groupBy(*key_columns).agg(F.count("*").alias("key_rows"))
    return key_counts.groupBy(group_column).agg(
        F.expr("count_if(key_rows > 1) AS repeated_keys")
    )


def upsert(
    existing: DataFrame, updates: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return all rows of `updates` plus the existing rows with no matching key in `updates`.

    As in SQL MERGE, a key containing a null never matches.
    """
    return union_all([existing.join(updates, list(key_columns), "left_anti"), updates])


def compare_trips(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Return the distinct trips of both inputs with `in_old` and `in_new` flags.

    Derived columns are dropped and trips are compared on all others; missing columns are null.
    Both inputs may contain duplicates: a single shuffle compares and deduplicates them.
    """
    combined = union_all([old_trips, new_trips.withColumn("is_new", F.lit(True))])
    key_columns = [name for name in recorded_columns(combined) if name != "is_new"]
    flags = F.expr("bool_or(is_new IS NULL) AS in_old"), F.expr(
        "bool_or(is_new IS TRUE) AS in_new"
    )
    return group_records(combined, key_columns, *flags)


def find_new_trips(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct incoming trips that are not already in `existing`."""
    new_trips = compare_trips(existing, incoming).filter("NOT in_old")
    return add_metrics(new_trips.drop("in_old", "in_new"))
