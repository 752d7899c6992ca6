"""Tests for deduplicating incoming trips against stored trips, with and without broadcast keys."""

import pytest

from tests.builders import (
    NAN,
    RAW_SCHEMA,
    make_df,
    offset_time,
    make_raw_record,
    make_trips_df,
)
from tests.compare import assert_same_rows, collect_sorted_values
from tripmill.operators.metrics import to_trips_with_duplicates
from tripmill.sinks import trips_table
from tripmill.sinks.trips_table import IncomingTrips, TripsTable

STORED = [
    make_raw_record(vendorid=None, tolls_amount=NAN),
    make_raw_record(pu=7),
    make_raw_record(offset_time(hours=3), pu=8),
    make_raw_record(offset_time(days=1)),
    make_raw_record(offset_time(days=1), pu=9),
    make_raw_record(offset_time(days=2), pu=10),
]

# Three rows for the first day, one for the second, none for the third, and one for a new day.
INCOMING = [
    STORED[0],
    make_raw_record(tip_amount=9.0),
    make_raw_record(tip_amount=9.0),
    STORED[3],
]
INCOMING.append(make_raw_record(offset_time(days=3)))


def make_incoming_batch(spark, records, schema=RAW_SCHEMA):
    return IncomingTrips.of(to_trips_with_duplicates(make_df(spark, records, schema)))


@pytest.fixture
def table(spark, tmp_path):
    table = TripsTable(spark, str(tmp_path / "trips"))
    table.append(make_trips_df(spark, STORED))
    return table


@pytest.mark.parametrize(
    ("max_keys", "other_zones"),
    [(4, []), (3, [7]), (0, [7, 9])],
    ids=["all", "some", "none"],
)
def test_only_new_trips_are_inserted(spark, table, monkeypatch, max_keys, other_zones):
    monkeypatch.setattr(trips_table, "MAX_BROADCAST_KEYS", max_keys)
    batch = make_incoming_batch(spark, INCOMING)
    assert collect_sorted_values(table.candidates(batch), "pu_location_id") == [
        *other_zones,
        161,
        161,
    ]
    assert table.add_unseen(batch).rows == 2
    assert table.add_unseen(batch).rows == 0
    assert_same_rows(table.read(), make_trips_df(spark, STORED + INCOMING))


def test_new_column_is_used_in_deduplication(spark, table):
    records = [make_raw_record(pu=7, meter_note=note) for note in (None, "door open")]
    assert (
        table.add_unseen(
            make_incoming_batch(spark, records, {**RAW_SCHEMA, "meter_note": "string"})
        ).rows
        == 1
    )
    assert collect_sorted_values(
        table.read().filter("pu_location_id = 7"), "meter_note"
    ) == [None, "door open"]
