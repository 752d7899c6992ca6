"""Materialized views maintained by the streaming ingest.

Instead of adding each batch to running totals, each view recomputes the affected hours or dates
from the trips table and preserves the rest. Late-arriving rows and replays therefore need no
special handling.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.dates import EpochHours
from tripmill.functions.wallclock import date_of
from tripmill.operators.rollups import daily_rows, roll_up_zone_hours
from tripmill.operators.time_windows import (
    hourly_pickup_runs,
    merge_adjacent_runs,
    sliding_demand,
)
from tripmill.schema import DUPLICATE_KEY, ZONE_HOUR_KEY
from tripmill.sinks.date_table import DatePartitionedTable, one_file_per_date
from tripmill.sinks.hour_totals import HourTotals
from tripmill.streaming.ingest import TripBatch

logger = logging.getLogger(__name__)

# Returns the run date for a batch. Required by views that write to a batch load's tables.
RunDate = Callable[[], date]


def _overwrite_hours(
    table: DatePartitionedTable,
    updates_df: DataFrame,
    time_column: str,
    hours: EpochHours,
) -> None:
    """Replace rows whose `time_column` falls in `hours` with the `updates_df` rows for those hours."""
    table.create(updates_df.schema)
    in_hours = hours.contains(table.date_column, f"hour({time_column})")
    table.rewrite(
        table.read(hours.dates)
        .filter(~in_hours)
        .unionByName(updates_df.filter(in_hours))
    )


class ZoneHourView:
    """Zone-hour rollup of all ingested trips, tagged with `run_date` (if given) as in a batch load."""

    def __init__(
        self, spark: SparkSession, path: str, run_date: RunDate | None = None
    ) -> None:
        self.table = DatePartitionedTable(spark, path, one_file_per_date)
        self._run_date = run_date

    def refresh(self, batch: TripBatch) -> None:
        """Upsert the zone-hour aggregates for the dates and hours present in the batch."""
        trips_df = batch.arrival.in_hours(batch.stored())
        run_date = self._run_date and self._run_date()
        self.table.upsert(roll_up_zone_hours(trips_df, run_date), ZONE_HOUR_KEY)

    def read(self) -> DataFrame:
        """Return one row per pickup date, zone and hour."""
        return self.table.read()


class DailyView:
    """Daily metrics for all ingested trips, tagged with `run_date` (if given) as in a batch load."""

    def __init__(
        self, spark: SparkSession, path: str, run_date: RunDate | None = None
    ) -> None:
        self.table = DatePartitionedTable(spark, path, one_file_per_date)
        self._run_date = run_date

    def refresh(self, batch: TripBatch) -> None:
        """Recompute totals for the batch's hours, then upsert each affected date from all its hours."""
        hourly_totals = HourTotals(self.table).refresh(batch.table, batch.arrival.hours)
        self.table.replace_dates(
            daily_rows(hourly_totals, self._run_date and self._run_date())
        )

    def read(self) -> DataFrame:
        """Return one row per pickup date."""
        return self.table.read()


class DuplicateAlerts:
    """Alerts for trips received again with conflicting values, which would fail the duplicate check.

    `log` is append-only. A row tagged with the `batch_id` is appended whenever a batch increases
    a trip's version count to two or more.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = DatePartitionedTable(spark, path)

    def refresh(self, batch: TripBatch) -> None:
        """Append alerts for the batch's conflicting trips, skipping alerts already logged."""
        conflicts_df = (
            batch.table.candidates(batch.arrival)
            .groupBy("pickup_date", *DUPLICATE_KEY)
            .agg(
                F.count("*").alias("versions"),
                F.min("total_amount").alias("min_total"),
                F.max("total_amount").alias("max_total"),
                F.lit(batch.batch_id).cast("bigint").alias("batch_id"),
            )
            .filter(F.col("versions") > 1)
            .join(batch.arrival.trips, ["pickup_date", *DUPLICATE_KEY], "left_semi")
        )
        self.log.create(conflicts_df.schema)
        existing_df = self.log.read(batch.dates)
        append_result = self.log.append(
            conflicts_df.join(existing_df, [*DUPLICATE_KEY, "versions"], "left_anti")
        )
        if append_result.rows:
            logger.warning(
                "batch %d: %d trips have a new version",
                batch.batch_id,
                append_result.rows,
            )

    def read(self) -> DataFrame:
        """Return one row per trip with multiple versions, as of the latest batch."""
        return (
            self.log.read()
            .groupBy(*DUPLICATE_KEY)
            .agg(
                F.max("versions").alias("versions"),
                F.min("min_total").alias("min_total"),
                F.max("max_total").alias("max_total"),
            )
        )


class SlidingDemandView:
    """Pickup counts per borough in one-hour windows that slide every 15 minutes."""

    def __init__(self, spark: SparkSession, path: str, zones: DataFrame) -> None:
        self.table = DatePartitionedTable(spark, path, one_file_per_date, "window_date")
        self._zones = zones

    def refresh(self, batch: TripBatch) -> None:
        """Recompute the windows that overlap the batch's hours."""
        window_start_hours = batch.arrival.hours.with_adjacent(-1)
        input_hours = window_start_hours.with_adjacent(1)
        trips_df = batch.table.read(input_hours.dates).filter(input_hours.contains())
        demand_df = sliding_demand(trips_df, self._zones)
        updates_df = demand_df.withColumn("window_date", date_of("window_start"))
        _overwrite_hours(self.table, updates_df, "window_start", window_start_hours)

    def read(self) -> DataFrame:
        """Return one row per window and borough with pickups."""
        return self.table.read().drop("window_date")


class BusyPeriodsView:
    """Pickup sessions (continuous runs of pickups) per zone.

    All sessions are retained across batches, including those below `min_trips`, because a
    late-arriving trip can extend a session or merge two. Stored sessions are split at hour
    boundaries so that a batch recomputes only its own hours; they are merged on read.
    """

    def __init__(self, spark: SparkSession, path: str, min_trips: int = 3) -> None:
        self.table = DatePartitionedTable(spark, path, one_file_per_date)
        self._min_trips = min_trips

    def refresh(self, batch: TripBatch) -> None:
        """Recompute the sessions for the batch's hours."""
        sessions_df = hourly_pickup_runs(batch.arrival.in_hours(batch.stored()))
        _overwrite_hours(self.table, sessions_df, "first_pickup", batch.arrival.hours)

    def read(self) -> DataFrame:
        """Return one row per session with at least `min_trips` trips, including each zone's latest."""
        sessions_df = merge_adjacent_runs(self.table.read(), ["pu_location_id"])
        return sessions_df.filter(F.col("trip_count") >= self._min_trips)
