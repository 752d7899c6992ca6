"""Named queries on a data folder: each runs a batch job and returns its output.

The jobs write to a new directory under `spark.checkpoint.dir`, which exists for the lifetime of
the application. Jobs that need an SQL store create new tables in the configured store, falling
back to an embedded database.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.dates import DateRange
from tripmill.errors import LoadInterrupted
from tripmill.frames import create_empty_df
from tripmill.operators.metrics import to_trips, to_trips_with_duplicates
from tripmill.operators.relational import union_all
from tripmill.operators.rollups import roll_up_days, roll_up_zone_hours
from tripmill.plans.backfill import get_backfilled_dates, run_backfill
from tripmill.plans.compaction import compact, files_per_date
from tripmill.plans.corrections import (
    diff_deliveries,
    merge_corrections,
    with_merge_actions,
)
from tripmill.plans.ingest import ingest_layouts, load_with_quarantine, quarantine_table
from tripmill.plans.repair import repair_tables, repair_trips
from tripmill.plans.rollback import roll_back_file
from tripmill.schema import DAILY_KEY, TRIPS_TABLE, ZONE_HOUR_KEY, ZONE_HOUR_TABLE
from tripmill.scratch import Scratch, materialize
from tripmill.sinks.date_table import DatePartitionedTable
from tripmill.sinks.sql_store import SqlStore, replace_non_finite_with_null
from tripmill.sinks.trips_table import IncomingTrips
from tripmill.sources.tables import (
    DELIVERED_PERIOD,
    FIRST_RUN_DATE,
    SECOND_RUN_DATE,
    STORED_PERIOD,
    DataFolder,
)

logger = logging.getLogger(__name__)

_FEBRUARY_FILE = "cab_tripdata_2024-02.parquet"
_MARCH_FILE = "cab_tripdata_2024-03.parquet"
_ADDITIONS_SCHEMA = (
    "source_file string, pickup_date date, delivered_trips bigint, added_trips bigint,"
    " trip_rows bigint, sql_trip_rows bigint, sql_zone_hour_rows bigint,"
    " sql_zone_hour_trips bigint, sql_daily_trips bigint, sql_revenue double, passed boolean"
)


def _new_scratch_path(spark: SparkSession, name: str) -> str:
    return Scratch(spark, name).path(name)


def _new_store(spark: SparkSession) -> SqlStore:
    store = SqlStore.from_settings(spark)
    if store is None:
        return SqlStore.embedded(spark, _new_scratch_path(spark, "sql"))
    return replace(
        store, table_prefix=f"{store.table_prefix}run_{uuid.uuid4().hex[:8]}_"
    )


def _both_deliveries(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, date]]:
    data = DataFolder(spark, data_dir)
    return [(data.raw(), FIRST_RUN_DATE), (data.resent(), SECOND_RUN_DATE)]


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main delivery and return the quarantined rows with their rejection reasons."""
    input_path = DataFolder(spark, data_dir).path("raw_trips")
    quarantine_path = _new_scratch_path(spark, "quarantine")
    load_with_quarantine(
        spark,
        input_path,
        _new_scratch_path(spark, "trips"),
        quarantine_path,
        FIRST_RUN_DATE,
    )
    return quarantine_table(spark, quarantine_path).read().drop("delivery", "run_date")


def mixed_layout_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest current- and legacy-schema files into one table and return the cleaned records."""
    data = DataFolder(spark, data_dir)
    table_path = _new_scratch_path(spark, "records")
    ingest_layouts(
        spark, [data.path("raw_trips"), data.path("raw_trips_legacy")], table_path
    )
    return DatePartitionedTable(spark, table_path).read().drop("pickup_date")


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two deliveries by date, flagging dates whose trip count would drop by over half."""
    data = DataFolder(spark, data_dir)
    return diff_deliveries(
        to_trips_with_duplicates(data.raw()), to_trips_with_duplicates(data.resent())
    )


def stored_trips_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored trips into a new table and return its rows."""
    table_path = _new_scratch_path(spark, "trips")
    repair_trips(DataFolder(spark, data_dir).table("stored_trips"), table_path)
    return DatePartitionedTable(spark, table_path).read()


def sql_overwrite_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL zone-hour table after the second delivery's rollup overwrites the first's."""
    store = _new_store(spark)
    first_rollup, second_rollup = (
        roll_up_zone_hours(to_trips(raw), run_date)
        for raw, run_date in _both_deliveries(spark, data_dir)
    )
    store.append(first_rollup, ZONE_HOUR_TABLE)
    store.overwrite(second_rollup, ZONE_HOUR_TABLE)
    return store.read(ZONE_HOUR_TABLE)
