"""Tests for backfills, corrections, quarantine and repairs."""

import pytest

from tests.builders import (
    BASE_DATE,
    NAN,
    RUN_DATE,
    STORED_TRIPS_SCHEMA,
    make_df,
    offset_time,
    make_raw_record,
    make_stored_trip,
    make_trips_df,
    write_table,
)
from tests.compare import assert_same_rows, collect_sorted_values
from tripmill.operators.rollups import roll_up_days, roll_up_zone_hours
from tripmill.plans.ingest import load_with_quarantine, quarantine_table
from tripmill.plans.repair import deduplicate_by_highest_total
from tripmill.sinks.date_table import DatePartitionedTable

NEXT_DAY = offset_time(days=1).date()

# File b has a duplicate from file a, a late-arriving trip and a new date; file c has only a duplicate.
HISTORY = [
    make_raw_record(vendorid=None, tolls_amount=NAN, source_file="a"),
    make_raw_record(vendorid=None, tolls_amount=NAN, source_file="b"),
    make_raw_record(pu=7, source_file="b"),
    make_raw_record(offset_time(days=1), source_file="b"),
    make_raw_record(pu=7, source_file="c"),
]


def assert_tables_match_trips(warehouse, trips_df):
    tables = warehouse.read()
    assert_same_rows(tables.trips, trips_df)
    assert_same_rows(tables.zone_hour, roll_up_zone_hours(trips_df, RUN_DATE))
    assert_same_rows(tables.daily, roll_up_days(trips_df, RUN_DATE))


def test_load_with_quarantine_is_idempotent(spark, tmp_path):
    records = [make_raw_record(), make_raw_record(), make_raw_record(fare_amount=-1.0)]
    source_path = write_table(tmp_path / "delivery.parquet", records)
    trips_path = str(tmp_path / "trips")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        load_with_quarantine(spark, source_path, trips_path, quarantine_path, RUN_DATE)
    assert_same_rows(
        DatePartitionedTable(spark, trips_path).read(), make_trips_df(spark, records)
    )
    reasons = collect_sorted_values(
        quarantine_table(spark, quarantine_path).read(), "reason"
    )
    assert reasons == ["duplicate", "fare_min"]


def test_quarantine_overwrites_by_source_not_run_date(spark, tmp_path):
    trips_path = str(tmp_path / "trips")
    quarantine_path = str(tmp_path / "quarantine")
    first_path, second_path = (
        write_table(
            tmp_path / f"{zone_id}.parquet",
            [make_raw_record(pu=zone_id), make_raw_record(pu=zone_id, minutes=0)],
        )
        for zone_id in (1, 2)
    )
    for source_path, run_date in [
        (first_path, BASE_DATE),
        (second_path, BASE_DATE),
        (first_path, NEXT_DAY),
    ]:
        load_with_quarantine(spark, source_path, trips_path, quarantine_path, run_date)
    rejected_df = quarantine_table(spark, quarantine_path).read()
    assert collect_sorted_values(rejected_df, "pu_location_id", "run_date") == [
        (1, NEXT_DAY),
        (2, BASE_DATE),
    ]
    assert collect_sorted_values(
        DatePartitionedTable(spark, trips_path).read(), "pu_location_id"
    ) == [1, 2]


def test_deduplicate_keeps_highest_total_and_breaks_ties_on_other_columns(spark):
    expected_trip = make_stored_trip(total_amount=NAN, vendor_id=2, passenger_count=1)
    lower_ranked_trips = [
        make_stored_trip(total_amount=NAN, vendor_id=None, passenger_count=6),
        make_stored_trip(total_amount=900.0, vendor_id=6),
        make_stored_trip(total_amount=None, vendor_id=6),
    ]
    deduplicated_df = deduplicate_by_highest_total(
        make_df(
            spark,
            [*lower_ranked_trips, expected_trip, expected_trip],
            STORED_TRIPS_SCHEMA,
        )
    )
    assert_same_rows(deduplicated_df, [{**expected_trip, "copies": 5}])
    assert_same_rows(
        deduplicate_by_highest_total(deduplicated_df), [{**expected_trip, "copies": 1}]
    )


def test_deduplicate_preserves_columns_specific_to_file_tables(spark):
    trips_df = make_trips_df(
        spark, [make_raw_record(tolls_amount=toll) for toll in (1.0, 2.0)]
    )
    assert collect_sorted_values(
        deduplicate_by_highest_total(trips_df), "tolls_amount", "copies"
    ) == [(2.0, 2)]
