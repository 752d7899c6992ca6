"""The trips table, with deduplication of incoming trips against existing ones."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.dates import EpochHours, is_in_dates
from tripmill.operators.merge import find_new_trips
from tripmill.operators.metrics import DERIVED_COLUMNS, add_metrics
from tripmill.schema import ROUTE, TRIP_TIMES
from tripmill.session import read_with_small_splits, with_concurrent_writers
from tripmill.sinks.date_table import (
    DatePartitionedTable,
    WriteLayout,
    WriteResult,
    even_files,
)

# Maximum number of 8-byte keys to broadcast when prefiltering existing trips.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class IncomingTrips:
    """A batch of trips to load, with the dates and hours it covers. May contain duplicates."""

    trips: DataFrame
    per_date: Counter[date]
    hours: EpochHours

    @classmethod
    def of(cls, trips: DataFrame) -> IncomingTrips:
        """Count `trips` by date and hour. They are reread later, so should be cheap to compute."""
        daily_counts, hours = Counter(), []
        for day, hour, count in (
            trips.groupBy("pickup_date", "pickup_hour").count().collect()
        ):
            daily_counts[day] += count
            hours.append((day, hour))
        return cls(trips, daily_counts, EpochHours.of(hours))

    @property
    def dates(self) -> list[date]:
        """The pickup dates in this batch, in ascending order."""
        return sorted(self.per_date)

    def in_hours(self, existing_df: DataFrame) -> DataFrame:
        """Filter existing trips to this batch's hours. For a live feed this skips most of a day."""
        return existing_df.filter(self.hours.contains())


def _derive_after_shuffle(trips: DataFrame, date_column: str) -> DataFrame:
    """Recompute derived columns after the shuffle, as they would add two thirds to its size."""
    base_df = trips.drop(*(name for name in DERIVED_COLUMNS if name != date_column))
    return add_metrics(even_files(base_df, date_column).drop(date_column))


@dataclass(frozen=True)
class TripsTable(DatePartitionedTable):
    """Cleaned trips with all derived columns, partitioned by pickup date."""

    layout: WriteLayout = _derive_after_shuffle

    def add_unseen(self, batch: IncomingTrips) -> WriteResult:
        """Append the incoming trips that are not already in the table. This is idempotent."""
        self.create(batch.trips.schema)
        new_trips = find_new_trips(batch.trips, self.candidates(batch))
        return self.append(with_concurrent_writers(new_trips))

    def candidates(self, batch: IncomingTrips) -> DataFrame:
        """Return a superset of the existing trips that match an incoming trip on times and zones.

        A batch typically has a few dense dates and many sparse ones with late-arriving records.
        Existing trips on sparse dates are filtered during the scan by a broadcast semi join, so
        they are never shuffled. Dates that exceed the broadcast limit skip this key filter.
        """
        overlapping_dates = sorted(
            set(self.dates()) & set(batch.dates), key=batch.per_date.get
        )
        cumulative_counts = accumulate(batch.per_date[day] for day in overlapping_dates)
        num_sparse = sum(count <= MAX_BROADCAST_KEYS for count in cumulative_counts)
        sparse_dates = overlapping_dates[:num_sparse]
        dense_dates = overlapping_dates[num_sparse:]
        existing_df = read_with_small_splits(
            self.spark, lambda spark: replace(self, spark=spark).read(dense_dates)
        )
        if sparse_dates:
            join_key = F.xxhash64(*TRIP_TIMES, *ROUTE)
            keys_df = F.broadcast(
                batch.trips.filter(is_in_dates(sparse_dates)).select(
                    join_key.alias("_key")
                )
            )
            existing_df = existing_df.union(
                self.read(sparse_dates).join(
                    keys_df, join_key == F.col("_key"), "left_semi"
                )
            )
        return batch.in_hours(existing_df)
