"""Backfill historical data file by file, inserting only trips that are not already stored.

Unlike a regular load, a backfill never overwrites a date partition: late-arriving rows are
appended to their partition, and records are deduplicated across files.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.dates import EpochHours, parse_run_date
from tripmill.operators.cleaning import DEFAULT_LIMITS, CleaningLimits
from tripmill.operators.metrics import to_trips_with_duplicates
from tripmill.scratch import Scratch
from tripmill.sinks.journal import Journal, StepHook
from tripmill.sinks.trips_table import IncomingTrips
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.files import DeliveredFiles, name_digest
from tripmill.sources.raw import read_raw

logger = logging.getLogger(__name__)

_JOURNALS = "_backfill"
_JOURNAL_SCHEMA = "run_key string, finished boolean, results struct<trips: struct<dates: array<date>>>"


def run_backfill(
    spark: SparkSession,
    source: str,
    output_folder: str,
    run_date: str | date | None = None,
    before_step: StepHook | None = None,
    limits: CleaningLimits = DEFAULT_LIMITS,
) -> list[str]:
    """Load the files in `source` in name order and return the names loaded by this call.

    Completed files are recorded in the output folder and skipped, so an interrupted run resumes
    from the first incomplete file. Files modified since they were loaded are reloaded. Each
    file has the steps `trips:<name>` and `rollups:<name>`.
    """
    parsed_run_date = parse_run_date(run_date)
    files = DeliveredFiles(spark, source)
    warehouse = Warehouse(spark, output_folder)
    warehouse.create()
    (warehouse.root / _JOURNALS).make_folder()
    journals = {
        name: _open_journal(warehouse, name, version, before_step)
        for name, version in files.versions().items()
    }
    pending = [name for name, journal in journals.items() if not journal.was_finished]
    logger.info("%d of %d files are still to be loaded", len(pending), len(journals))
    with Scratch(spark, "backfill") as scratch:
        for name, file in files.locate(pending, scratch).items():
            trips = to_trips_with_duplicates(read_raw(spark, file.literal), limits)
            _load_file(trips, warehouse, parsed_run_date, journals[name])
    return pending


def get_backfilled_dates(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return one row per completed `source_file` and `pickup_date` its latest load appended to."""
    journal_dir = Warehouse(spark, output_folder).root / _JOURNALS
    finished = (
        spark.read.schema(_JOURNAL_SCHEMA).json(journal_dir.literal).filter("finished")
    )
    pickup_date = F.explode("results.trips.dates").alias("pickup_date")
    return finished.select(
        F.split("run_key", " ", 2)[1].alias("source_file"), pickup_date
    )


def _open_journal(
    warehouse: Warehouse, file_name: str, version: str, before_step: StepHook | None
) -> Journal:
    hook = (lambda step: before_step(f"{step}:{file_name}")) if before_step else None
    run_key = f"{version} {file_name}"
    return Journal(
        warehouse.root / _JOURNALS / f"{name_digest(file_name)}.json", run_key, hook
    )


def _load_file(
    trips: DataFrame, warehouse: Warehouse, run_date: date, journal: Journal
) -> None:
    def insert_new_trips() -> dict[str, list]:
        incoming = IncomingTrips.of(trips)
        affected_dates = warehouse.trips.add_unseen(incoming).dates
        hours = incoming.hours.numbers & EpochHours.of_dates(affected_dates).numbers
        if journal.was_interrupted:
            # The previous attempt may have written trips but failed before recording their dates.
            affected_dates = warehouse.outdated_dates(incoming.dates)
            hours = EpochHours.of_dates(affected_dates).numbers
        return {
            "dates": [day.isoformat() for day in affected_dates],
            "hours": sorted(hours),
        }

    hours = EpochHours(frozenset(journal.step("trips", insert_new_trips)["hours"]))
    journal.step(
        "rollups",
        lambda: [result.rows for result in warehouse.refresh_rollups(hours, run_date)],
    )
    journal.finish()
