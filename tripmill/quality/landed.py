"""Check an object store listing for landed files and dates that still need to be loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.frames import create_literal_df
from tripmill.functions.numbers import sum_or_zero
from tripmill.functions.paths import (
    DATED_PATH_SEGMENTS,
    LANDING_PREFIX,
    path_segments,
    path_run_date,
)
from tripmill.operators.relational import align_totals_by_key, union_all
from tripmill.sources.tables import LoadedTables

RAW_CONTAINER = "raw"
PROCESSED_CONTAINER = "processed"

# Run date used when an object's path has too few segments to contain a date.
FALLBACK_RUN_DATE = date(2024, 1, 15)


def derive_run_dates(
    listing: DataFrame, fallback: date = FALLBACK_RUN_DATE
) -> DataFrame:
    """Derive the run date of each raw object from its path.

    `status` is 'path' if the date was parsed from the path, 'fallback' if the path has too few
    segments, and 'invalid' (with a null date) if the segments do not form a valid date.
    """
    segments = path_segments("object_name")
    parsed_date = path_run_date("object_name")
    is_too_short = F.size(segments) < DATED_PATH_SEGMENTS
    status = (
        F.when(is_too_short, "fallback")
        .when(parsed_date.isNull(), "invalid")
        .otherwise("path")
    )
    return listing.filter(F.col("container_name") == RAW_CONTAINER).select(
        "object_name",
        F.try_element_at(segments, F.lit(-1)).alias("file_name"),
        F.when(is_too_short, F.lit(fallback)).otherwise(parsed_date).alias("run_date"),
        status.alias("status"),
    )


def check_inputs(listing: DataFrame) -> DataFrame:
    """Check before a run that the raw container has trip files and the processed one is non-empty."""
    containers = (RAW_CONTAINER, PROCESSED_CONTAINER)
    placeholders = create_literal_df(
        listing.sparkSession,
        [{"container_name": name} for name in containers],
        "container_name string",
    )
    objects = union_all(
        [listing.filter(F.col("container_name").isin(*containers)), placeholders]
    )
    is_trip_file = F.col("object_name").startswith(LANDING_PREFIX)
    size = F.col("size_bytes")
    counts = objects.groupBy("container_name").agg(
        F.count("object_name").alias("object_count"),
        F.count_if(is_trip_file).alias("trip_objects"),
        sum_or_zero(F.when(is_trip_file, size)).alias("trip_bytes"),
        F.count_if(is_trip_file & (size == 0)).alias("empty_objects"),
        F.max(F.when(is_trip_file, F.col("modified_at"))).alias("last_modified"),
    )
    raw_file_count = F.when(
        F.col("container_name") == RAW_CONTAINER, F.col("trip_objects")
    )
    return counts.withColumn(
        "passed", raw_file_count.otherwise(F.col("object_count")) > 0
    )


def compare_landed_with_loaded(listing: DataFrame, tables: LoadedTables) -> DataFrame:
    """Reconcile landed files with loaded row counts and report the load status of each date.

    `status` is 'loaded', 'partial' or 'not_loaded' when all, some or none of the three tables
    have rows, or 'no_source' for loaded rows without a landed file.
    """
    object_name = F.col("object_name")
    files = listing.filter(
        (F.col("container_name") == RAW_CONTAINER)
        & object_name.startswith(LANDING_PREFIX)
        & object_name.endswith(".parquet")
        & (F.col("size_bytes") > 0)
    )
    landed_counts = files.groupBy(path_run_date(object_name).alias("run_date")).agg(
        F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )
    count_columns = ("trip_rows", "zone_hour_rows", "daily_rows")
    loaded_counts = [
        df.groupBy(F.col("pickup_date").alias("run_date")).agg(
            F.count("*").alias(column)
        )
        for df, column in zip(tables, count_columns)
    ]
    status = (
        F.when(F.col("file_count") == 0, "no_source")
        .when(F.least(*count_columns) > 0, "loaded")
        .when(F.greatest(*count_columns) == 0, "not_loaded")
        .otherwise("partial")
    )
    daily_counts = align_totals_by_key(
        ["run_date"], [landed_counts, *loaded_counts]
    ).filter(F.isnotnull("run_date"))
    return daily_counts.withColumn("status", status)
