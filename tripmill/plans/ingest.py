"""Additional ingest jobs: loading with a quarantine table, and loading mixed file schemas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripmill.dates import distinct_dates, parse_run_date
from tripmill.filesystem import FileSystemPath
from tripmill.functions.wallclock import date_of
from tripmill.operators.cleaning import DEFAULT_LIMITS, CleaningLimits, clean
from tripmill.operators.normalize import normalize_and_union
from tripmill.operators.triage import accepted_trips, rejected_rows, triage
from tripmill.scratch import Scratch
from tripmill.session import run_concurrently
from tripmill.sinks.date_table import DatePartitionedTable, WriteResult, as_computed
from tripmill.sinks.trips_table import IncomingTrips, TripsTable
from tripmill.sources.raw import read_raw, read_with_file_names


def quarantine_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the rejected-rows table, partitioned by run date since event times are unreliable."""
    return DatePartitionedTable(spark, path, as_computed, "run_date")


def load_with_quarantine(
    spark: SparkSession,
    input_path: str,
    trips_path: str,
    quarantine_path: str,
    run_date: str | date | None = None,
    limits: CleaningLimits = DEFAULT_LIMITS,
) -> list[WriteResult]:
    """Load a delivery's valid trips and quarantine all other rows with their rejection reasons.

    Rejected rows are tagged with `delivery`, the input's path and version. Rerunning a delivery,
    on any date, replaces only its own rejected rows. Trips are inserted only if not already
    stored, so a later delivery never removes existing trips either.
    """
    delivery_id = f"{input_path} {FileSystemPath(spark, input_path).version()}"
    audit_cols = {
        "delivery": F.lit(delivery_id),
        "run_date": F.lit(parse_run_date(run_date)),
    }
    quarantine = quarantine_table(spark, quarantine_path)
    with Scratch(spark, "triage") as scratch:
        triaged = scratch.keep(triage(read_with_file_names(spark, input_path), limits))
        rejected = rejected_rows(triaged, limits).withColumns(audit_cols)
        return run_concurrently(
            spark,
            [
                lambda: _add_trips(
                    TripsTable(spark, trips_path), accepted_trips(triaged)
                ),
                lambda: _replace_rejects(quarantine, rejected, delivery_id),
            ],
        )


def _add_trips(table: TripsTable, trips: DataFrame) -> WriteResult:
    return (
        table.add_unseen(IncomingTrips.of(trips))
        if table.exists()
        else table.append(trips)
    )


def _replace_rejects(
    table: DatePartitionedTable, rejected: DataFrame, delivery_id: str
) -> WriteResult:
    table.create(rejected.schema)
    is_same_delivery = F.col("delivery").eqNullSafe(delivery_id)
    previous_run_dates = distinct_dates(
        table.read().filter(is_same_delivery), table.date_column
    )
    if previous_run_dates:
        table.rewrite(
            table.read(previous_run_dates).filter(~is_same_delivery), previous_run_dates
        )
    return table.append(rejected)


def ingest_layouts(
    spark: SparkSession,
    input_paths: Sequence[str],
    table_path: str,
    limits: CleaningLimits = DEFAULT_LIMITS,
) -> WriteResult:
    """Clean deliveries with different schemas and write them to one table with a merged schema.

    Each path is read with its own schema. The table is partitioned by pickup date and holds
    cleaned records; no metrics are added and the speed rule is not applied.
    """
    records = clean(
        normalize_and_union(read_raw(spark, path) for path in input_paths), limits
    )
    with_pickup_date = records.withColumn("pickup_date", date_of("pickup_datetime"))
    return DatePartitionedTable(spark, table_path).replace_dates(with_pickup_date)
