"""Named queries that replay a data folder's deliveries through a streaming job.

Rows arrive in three batches, and the job restarts from its checkpoint between batches.
Tables are written to a new directory under `spark.checkpoint.dir`, which is retained for the
lifetime of the application.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.relational import union_all
from tripmill.scratch import Scratch
from tripmill.sinks.trips_table import TripsTable
from tripmill.sources.tables import DataFolder
from tripmill.streaming.ingest import TripView, start_ingest
from tripmill.streaming.rejects import RejectMonitor
from tripmill.streaming.replay import replay
from tripmill.streaming.views import (
    BusyPeriodsView,
    DailyView,
    DuplicateAlerts,
    SlidingDemandView,
    ZoneHourView,
)


def _run_ingest(raw_df: DataFrame, views: Sequence[TripView] = ()) -> TripsTable:
    scratch = Scratch(raw_df.sparkSession, "stream")
    table = TripsTable(raw_df.sparkSession, scratch.path("trips"))
    replay(
        raw_df,
        lambda stream: [start_ingest(stream, table, scratch.path("checkpoint"), views)],
    )
    return table


def _ingest_and_read_view(
    raw_df: DataFrame, view_factory: Callable[[SparkSession, str], TripView]
) -> DataFrame:
    view = view_factory(
        raw_df.sparkSession, Scratch(raw_df.sparkSession, "view").path("view")
    )
    _run_ingest(raw_df, [view])
    return view.read()


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the main delivery and return the resulting trips table."""
    return _run_ingest(DataFolder(spark, data_dir).raw()).read()


def stream_zone_hour_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the main delivery and return the incrementally updated zone-hour rollup."""
    return _ingest_and_read_view(DataFolder(spark, data_dir).raw(), ZoneHourView)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics updated incrementally from one stream of two overlapping deliveries."""
    data_folder = DataFolder(spark, data_dir)
    return _ingest_and_read_view(
        union_all([data_folder.raw(), data_folder.resent()]), DailyView
    )


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that were received more than once with conflicting values."""
    return _ingest_and_read_view(DataFolder(spark, data_dir).raw(), DuplicateAlerts)


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed pickups per borough in one-hour windows that slide every 15 minutes."""
    data_folder = DataFolder(spark, data_dir)
    return _ingest_and_read_view(
        data_folder.raw(), partial(SlidingDemandView, zones=data_folder.zones())
    )


def stream_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed pickups by zone and return sessions with at least three pickups."""
    return _ingest_and_read_view(DataFolder(spark, data_dir).raw(), BusyPeriodsView)


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return total and invalid counts per file and pickup date."""
    monitor = RejectMonitor(spark, Scratch(spark, "rejects").path("monitor"))
    replay(DataFolder(spark, data_dir).raw(), monitor.start)
    return monitor.counts()
