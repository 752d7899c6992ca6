"""Repair tables that contain duplicates from repeated appends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import quoted
from tripmill.schema import DUPLICATE_KEY, PUBLISHED_TRIP_COLUMNS
from tripmill.sinks.date_table import DatePartitionedTable, WriteResult
from tripmill.sinks.warehouse import Warehouse


def deduplicate_by_highest_total(trips: DataFrame) -> DataFrame:
    """Keep the row with the highest total per duplicate group, with the group size as `copies`.

    Ties are broken by the highest values of the remaining columns, in table order, so the result
    is independent of row order. Unlike a ranking window, `max` supports map-side aggregation.
    The fare is included in the struct because grouping normalizes -0.0 to 0.0.
    """
    extra_cols = trips.drop(*PUBLISHED_TRIP_COLUMNS, "copies").columns
    output_cols = [*PUBLISHED_TRIP_COLUMNS, *map(quoted, extra_cols)]
    tiebreak_cols = [
        name for name in output_cols if name not in ("total_amount", *DUPLICATE_KEY)
    ]
    max_row = F.max(F.struct("total_amount", *tiebreak_cols, "fare_amount")).alias(
        "best"
    )
    grouped = trips.groupBy(*DUPLICATE_KEY).agg(max_row, F.count("*").alias("copies"))
    flattened = grouped.drop("fare_amount").select("*", "best.*")
    return flattened.select(*output_cols, "copies")


def repair_trips(trips: DataFrame, table_path: str) -> WriteResult:
    """Deduplicate previously loaded `trips` and write them to a new table."""
    return DatePartitionedTable(trips.sparkSession, table_path).replace_dates(
        deduplicate_by_highest_total(trips)
    )


def repair_tables(trips: DataFrame, output_folder: str, run_date: date) -> Warehouse:
    """Write the deduplicated trips and rebuild both rollups from them."""
    warehouse = Warehouse(trips.sparkSession, output_folder)
    write_result = repair_trips(trips, warehouse.trips.path)
    warehouse.rebuild_rollups(write_result.dates, run_date)
    return warehouse
