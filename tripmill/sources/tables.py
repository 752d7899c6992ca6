"""The three loaded tables used by the checks, and readers for the tables in a data folder."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripmill.dates import DateRange
from tripmill.errors import MissingInputError
from tripmill.schema import TABLE_NAMES
from tripmill.sinks.sql_store import SqlTable
from tripmill.sources.raw import read_parquet, read_raw

# Run dates and periods used by the named queries. Jobs receive theirs as arguments.
FIRST_RUN_DATE = date(2024, 4, 1)
SECOND_RUN_DATE = date(2024, 4, 8)
DELIVERED_PERIOD = DateRange(date(2024, 1, 1), date(2024, 3, 31))
STORED_PERIOD = DateRange(date(2023, 12, 18), date(2023, 12, 31))

RAW_TABLES = ("raw_trips", "raw_trips_resent", "raw_trips_legacy")
STORED_TABLES = ("stored_trips", "stored_zone_hour", "stored_daily")


class LoadedTables(NamedTuple):
    """Trips and their two rollups, as DataFrames or as SQL tables aggregated in the database."""

    trips: DataFrame | SqlTable
    zone_hour: DataFrame | SqlTable
    daily: DataFrame | SqlTable

    def by_name(self) -> dict[str, DataFrame | SqlTable]:
        """Return the tables keyed by name."""
        return dict(zip(TABLE_NAMES, self))


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each table as `<name>.parquet`, either a file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_parquet(self.spark, self.path(name))

    def find(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it is missing."""
        try:
            return self.table(name)
        except MissingInputError:
            return None

    def raw(self) -> DataFrame:
        """Read the main batch of raw trip records."""
        return read_raw(self.spark, self.path("raw_trips"))

    def resent(self) -> DataFrame:
        """Read the follow-up batch, which restates some dates and adds new ones."""
        return read_raw(self.spark, self.path("raw_trips_resent"))

    def stored(self) -> LoadedTables:
        """Read the export of the SQL tables populated by earlier loads."""
        return LoadedTables(*map(self.table, STORED_TABLES))

    def zones(self) -> DataFrame:
        """Read the zone lookup: one row per zone, with its borough, name and service zone."""
        return self.table("zone_lookup")

    def listing(self) -> DataFrame:
        """Read the object store listing, with one row per object."""
        return self.table("landed_objects")
