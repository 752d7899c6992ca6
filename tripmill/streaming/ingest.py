"""Ingest raw files as they arrive and incrementally refresh the trip views.

Duplicates and new records can arrive months late, so no watermark could safely evict entries
from a state store. The trips table serves as the state instead: each batch is deduplicated against
only the stored trips for its own dates and hours. This also makes batch replays idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmill.operators.cleaning import DEFAULT_LIMITS, CleaningLimits
from tripmill.operators.metrics import to_trips_with_duplicates
from tripmill.session import run_concurrently
from tripmill.sinks.trips_table import IncomingTrips, TripsTable


@dataclass(frozen=True)
class TripBatch:
    """A micro-batch whose trips have been written to the trips table.

    `arrival` covers all trips in the batch, not just the new ones: a replayed batch has no new
    trips, but the views may still need to be refreshed.
    """

    batch_id: int
    arrival: IncomingTrips
    table: TripsTable

    @property
    def dates(self) -> list[date]:
        """The pickup dates present in the batch."""
        return self.arrival.dates

    def stored(self) -> DataFrame:
        """Return all stored trips for the batch's dates."""
        return self.table.read(self.dates)


class TripView(Protocol):
    """A materialized view derived from the trips table."""

    def refresh(self, batch: TripBatch) -> None:
        """Update the view for a batch. Implementations must be idempotent."""

    def read(self) -> DataFrame:
        """Return the view over all trips ingested so far."""


def start_ingest(
    raw_stream: DataFrame,
    table: TripsTable,
    checkpoint_path: str,
    views: Sequence[TripView] = (),
    *,
    interval: str | None = None,
    limits: CleaningLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Start a query that appends new trips to `table` and refreshes `views` after every batch.

    With a trigger `interval` such as '1 minute', the query runs indefinitely. Without one, it
    processes the available data and stops. Both modes resume from `checkpoint_path`.
    """
    process_batch = partial(ingest_batch, table=table, views=views, limits=limits)
    return start_query(
        raw_stream.writeStream.foreachBatch(process_batch), checkpoint_path, interval
    )


def ingest_batch(
    raw: DataFrame,
    batch_id: int,
    table: TripsTable,
    views: Sequence[TripView] = (),
    limits: CleaningLimits = DEFAULT_LIMITS,
) -> None:
    """Append the new trips from one batch of raw records, then refresh the views."""
    incoming_trips = IncomingTrips.of(to_trips_with_duplicates(raw, limits))
    table.add_unseen(incoming_trips)
    batch = TripBatch(batch_id, incoming_trips, table)
    run_concurrently(table.spark, [partial(view.refresh, batch) for view in views])


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every `interval`, or with `availableNow` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
