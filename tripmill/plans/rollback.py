"""Roll back a faulty file from the file tables, preserving trips that other files also contain."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.dates import distinct_dates, is_in_dates, parse_run_date
from tripmill.frames import create_empty_df, create_literal_df
from tripmill.functions.columns import quoted
from tripmill.functions.wallclock import date_of
from tripmill.operators.cleaning import DEFAULT_LIMITS, CleaningLimits
from tripmill.operators.metrics import (
    add_metrics,
    recorded_columns,
    to_trips_with_duplicates,
)
from tripmill.operators.relational import union_all
from tripmill.schema import RAW_SCHEMA
from tripmill.scratch import Scratch
from tripmill.sinks.journal import Journal, StepHook
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.files import DeliveredFiles, name_digest

_JOURNALS = "_withdrawn"
_COUNTS_SCHEMA = "pickup_date date, removed_trips bigint, shared_trips bigint"

# Bit flags for the sources that contain a trip.
_IN_TABLE, _IN_FILE, _IN_OTHERS = 1, 2, 4


def roll_back_file(
    spark: SparkSession,
    source: str,
    output_dir: str,
    file_name: str,
    run_date: str | date | None = None,
    *,
    limits: CleaningLimits = DEFAULT_LIMITS,
    before_step: StepHook | None = None,
) -> DataFrame:
    """Delete stored trips that come from `file_name` and from no other raw file in `source`.

    Both rollups are rebuilt for dates with deleted trips; other dates are untouched. Previously
    rolled-back files do not count as sources. Rolling back the same file again, or an unknown
    file, is a no-op. Returns `removed_trips` and the retained `shared_trips` for each pickup
    date in the file.

    The steps are `count`, `trips` and `rollups`. If interrupted, repeat the call to resume.
    """
    parsed_run_date = parse_run_date(run_date)
    files = DeliveredFiles(spark, source)
    if file_name not in files.names:
        return create_empty_df(spark, _COUNTS_SCHEMA)
    warehouse = Warehouse(spark, output_dir)
    warehouse.trips.recover()
    journal_dir = warehouse.root / _JOURNALS
    rolled_back_digests = {name_digest(file_name), *journal_dir.children()}
    other_trips = _read_file_trips(
        files,
        [n for n in files.names if name_digest(n) not in rolled_back_digests],
        limits,
    )
    file_trips = _read_file_trips(files, [file_name], limits)
    journal = Journal(journal_dir / name_digest(file_name), file_name, before_step)
    source_mask = F.col("found_in")
    should_remove = source_mask == _IN_TABLE + _IN_FILE

    with Scratch(spark, "withdrawal") as scratch:
        get_record_sources = cache(
            lambda: scratch.keep(
                _trace_record_sources(warehouse, file_trips, other_trips)
            )
        )

        def count_trips_by_date() -> list[dict]:
            pickup_date = date_of("pickup_datetime").cast("string").alias("pickup_date")
            counts = (
                get_record_sources()
                .groupBy(pickup_date)
                .agg(
                    F.count_if(should_remove).alias("removed_trips"),
                    F.count_if(source_mask == _IN_TABLE + _IN_FILE + _IN_OTHERS).alias(
                        "shared_trips"
                    ),
                )
            )
            return [row.asDict() for row in counts.collect()]

        def remove_trips() -> int:
            retained_trips = get_record_sources().filter(
                (source_mask.bitwiseAND(_IN_TABLE) > 0) & ~should_remove
            )
            retained_trips = add_metrics(retained_trips.drop("found_in")).filter(
                is_in_dates(affected_dates)
            )
            return warehouse.trips.rewrite(
                retained_trips.to(warehouse.trips.read([]).schema), affected_dates
            ).rows

        daily_counts = journal.step("count", count_trips_by_date)
        affected_dates = [
            date.fromisoformat(row["pickup_date"])
            for row in daily_counts
            if row["removed_trips"]
        ]
        if affected_dates:
            journal.step("trips", remove_trips)
            rebuild_rollups = partial(
                warehouse.rebuild_rollups,
                affected_dates,
                parsed_run_date,
                may_empty=True,
            )
            journal.step("rollups", lambda: len(rebuild_rollups()))
    journal.finish()
    return create_literal_df(spark, daily_counts, _COUNTS_SCHEMA)


def _read_file_trips(
    files: DeliveredFiles, file_names: Collection[str], limits: CleaningLimits
) -> DataFrame:
    raw_dfs = files.read(file_names) or [create_empty_df(files.spark, RAW_SCHEMA)]
    return union_all(to_trips_with_duplicates(raw_df, limits) for raw_df in raw_dfs)


def _trace_record_sources(
    warehouse: Warehouse, file_trips: DataFrame, other_trips: DataFrame
) -> DataFrame:
    """Return the distinct records for the file's dates, with a `found_in` bitmask of their sources."""
    dates = distinct_dates(file_trips)
    trips_by_source = {
        _IN_TABLE: warehouse.trips.read(dates),
        _IN_FILE: file_trips,
        _IN_OTHERS: other_trips.filter(is_in_dates(dates)),
    }
    tagged_trips = union_all(
        df.withColumn("found_in", F.lit(flag)) for flag, df in trips_by_source.items()
    )
    record_columns = [
        quoted(name) for name in recorded_columns(tagged_trips) if name != "found_in"
    ]
    return tagged_trips.groupBy(*record_columns).agg(
        F.bit_or("found_in").alias("found_in")
    )
