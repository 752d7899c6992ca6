"""Tests for distinct zone counts and consistency between combined and standalone rollups."""

from tests.builders import RUN_DATE, STORED_TRIPS_SCHEMA, make_df, make_stored_trip
from tests.compare import assert_same_rows, collect_sorted_values
from tripmill.operators.queries import trip_metrics
from tripmill.operators.rollups import both_rollups, roll_up_days, roll_up_zone_hours


def test_unique_destinations_is_exact_inside_and_outside_bitmap_range(spark):
    zone_ids = [*range(-330, 650), 2**31 - 1, -(2**31), 2**40]
    trips = [
        make_stored_trip(do_location_id=zone_id)
        for zone_id in [*zone_ids, *zone_ids, None]
    ]
    trips.append(make_stored_trip(pu_location_id=7, do_location_id=None))
    rollup_df = roll_up_zone_hours(
        make_df(spark, trips, STORED_TRIPS_SCHEMA).repartition(4)
    )
    actual = collect_sorted_values(
        rollup_df, "pu_location_id", "trip_count", "unique_destinations"
    )
    assert actual == [(7, 1, 0), (161, 2 * len(zone_ids) + 1, len(zone_ids))]


def test_combined_rollups_match_standalone_rollups(spark, awkward_dir):
    trips_df = trip_metrics(spark, awkward_dir)
    with both_rollups(trips_df, RUN_DATE) as rollups:
        assert_same_rows(rollups.zone_hour, roll_up_zone_hours(trips_df, RUN_DATE))
        assert_same_rows(rollups.daily, roll_up_days(trips_df, RUN_DATE))


def test_active_pickup_zones_matches_approx_count_distinct_on_trips(spark, sample_dir):
    trips_df = trip_metrics(spark, sample_dir)
    expected_df = trips_df.groupBy("pickup_date").agg(
        {"pu_location_id": "approx_count_distinct"}
    )
    actual = collect_sorted_values(
        roll_up_days(trips_df), "pickup_date", "active_pickup_zones"
    )
    assert actual == collect_sorted_values(expected_df, *expected_df.columns)
