"""Upsert corrected and late-arriving trips, and preview what a delivery would change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.dates import distinct_dates, is_in_dates
from tripmill.functions.numbers import sum_skipping_nan
from tripmill.functions.wallclock import date_of
from tripmill.operators.merge import compare_trips
from tripmill.operators.relational import broadcast_if_small, null_safe_join, union_all
from tripmill.schema import TRIP_IDENTITY
from tripmill.scratch import Scratch, materialize
from tripmill.sinks.trips_table import IncomingTrips
from tripmill.sinks.warehouse import Warehouse

_DATED_IDENTITY = (*TRIP_IDENTITY, "pickup_date")


def merge_corrections(
    warehouse: Warehouse, updates: DataFrame, run_date: date
) -> DataFrame:
    """Upsert `updates` into the trips table, then recompute the affected rollups.

    The merge key is a trip's vendor, timestamps and zones. Unmatched stored trips are preserved,
    so a few late-arriving rows cannot overwrite a whole partition. Returns each key in `updates`
    with its `pickup_date` and its `merge_action`, 'replaced' or 'inserted'.
    """
    table = warehouse.trips
    table.create(updates.schema)
    with Scratch(warehouse.spark, "corrections") as scratch:
        incoming = IncomingTrips.of(scratch.keep(updates))
        actions = materialize(
            _merge_actions(table.candidates(incoming), incoming.trips), "actions"
        )
        replaced_keys = broadcast_if_small(actions).filter("merge_action = 'replaced'")
        unchanged = null_safe_join(
            table.read(incoming.dates), replaced_keys, _DATED_IDENTITY, "left_anti"
        )
        table.rewrite(union_all([unchanged, incoming.trips]))
    warehouse.rebuild_rollups(incoming.dates, run_date)
    return actions


def _merge_actions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Determine each key's merge action, grouping instead of joining for map-side aggregation."""
    combined = union_all(
        df.selectExpr(*_DATED_IDENTITY, f"{is_stored} AS is_stored")
        for df, is_stored in ((stored, True), (updates, False))
    )
    action_expr = "if(bool_or(is_stored), 'replaced', 'inserted') AS merge_action"
    return (
        combined.groupBy(*_DATED_IDENTITY)
        .agg(F.expr(action_expr), F.expr("bool_and(is_stored) AS untouched"))
        .filter("NOT untouched")
        .drop("untouched")
    )


def with_merge_actions(trips: DataFrame, actions: DataFrame) -> DataFrame:
    """Add each trip's `merge_action` from `merge_corrections`, defaulting to 'kept'.

    Only trips on dates affected by the merge are joined.
    """
    is_affected = is_in_dates(distinct_dates(actions))
    actions = broadcast_if_small(actions)
    labelled = null_safe_join(
        trips.filter(is_affected), actions, _DATED_IDENTITY, "left"
    )
    return union_all([labelled, trips.filter(~is_affected)]).fillna(
        {"merge_action": "kept"}
    )


def diff_deliveries(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Count the trips unchanged, removed and added if each date in `new_trips` is overwritten.

    `shrinks` flags dates whose trip count would drop by more than half. Both inputs may contain
    duplicates, which are counted once.
    """
    comparison = compare_trips(
        old_trips.filter(is_in_dates(distinct_dates(new_trips))), new_trips
    )
    in_old = F.col("in_old")
    in_new = F.col("in_new")
    total_amount = F.col("total_amount")
    per_date = comparison.groupBy(date_of("pickup_datetime").alias("pickup_date")).agg(
        F.count_if(in_old).alias("old_trips"),
        F.count_if(in_new).alias("new_trips"),
        F.count_if(in_old & in_new).alias("unchanged"),
        F.count_if(~in_new).alias("removed"),
        F.count_if(~in_old).alias("added"),
        sum_skipping_nan(F.when(in_old, total_amount)).alias("old_revenue"),
        sum_skipping_nan(F.when(in_new, total_amount)).alias("new_revenue"),
    )
    return per_date.withColumn("shrinks", F.col("new_trips") * 2 < F.col("old_trips"))
