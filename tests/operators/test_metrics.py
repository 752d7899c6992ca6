"""Tests for derived columns and rollups against hand-calculated values."""

import math
from datetime import date, datetime

import pytest

from tests.builders import (
    BASE_DATE,
    NAN,
    RUN_DATE,
    offset_time,
    make_raw_record,
    make_trips_df,
)
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tripmill.operators.metrics import DERIVED_COLUMNS
from tripmill.operators.rollups import roll_up_days, roll_up_zone_hours


def test_derived_columns_for_typical_trip(spark):
    trips_df = make_trips_df(
        spark, [make_raw_record(datetime(2023, 12, 31, 23, 50), minutes=40)]
    )
    expected = [40.0, 7.5, 4.0, 0.5, 20.0, False, 23, date(2023, 12, 31), 2023, 12, 31]
    assert_same_rows(
        trips_df.select(*DERIVED_COLUMNS), [dict(zip(DERIVED_COLUMNS, expected))]
    )


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ({"trip_distance": 0.0}, {"fare_per_mile": None, "speed_mph": 0.0}),
        ({"fare_amount": 0.0, "tip_amount": None}, {"tip_pct": 0.0}),
        ({"tip_amount": None}, {"tip_pct": None}),
        ({"minutes": 0.01}, {"trip_duration_minutes": 0.0, "speed_mph": None}),
        (
            {"pickup": offset_time(seconds=0.9), "minutes": 119.3 / 60},
            {"trip_duration_minutes": 2.0},
        ),
        (
            {"pickup": datetime(2024, 3, 10, 1, 45), "minutes": 90},
            {"trip_duration_minutes": 90.0},
        ),
        ({"pickup": datetime(2024, 3, 10, 2, 30)}, {"pickup_hour": 2}),
        ({"pu": 132}, {"is_airport_trip": True}),
        ({"do": 1}, {"is_airport_trip": True}),
    ],
)
def test_derived_columns_for_edge_cases(spark, change, expected):
    assert collect_rows(
        make_trips_df(spark, [make_raw_record(**change)]).select(*expected)
    ) == [expected]


def test_speed_limit_is_inclusive(spark):
    trips_df = make_trips_df(
        spark, [make_raw_record(trip_distance=miles) for miles in (100.0, 100.01)]
    )
    assert collect_sorted_values(trips_df, "speed_mph") == [200.0]


def test_zone_hour_rollup_averages_per_trip_ratios_and_ignores_nulls(spark):
    records = [
        make_raw_record(fare_amount=10.0, tip_amount=5.0, passenger_count=2.0),
        make_raw_record(fare_amount=40.0, tip_amount=4.0, do=138),
        make_raw_record(fare_amount=40.0, tip_amount=None, minutes=0.01),
    ]
    expected = {
        "pickup_date": BASE_DATE,
        "pu_location_id": 161,
        "pickup_hour": 10,
        "trip_count": 3,
        "total_passengers": 4,
        "avg_distance_miles": 5.0,
        "avg_duration_minutes": 20.0,
        "avg_fare": 30.0,
        "avg_tip": 4.5,
        "avg_tip_pct": 30.0,
        "total_revenue": 84.0,
        "avg_speed_mph": 10.0,
        "airport_trips": 1,
        "unique_destinations": 2,
        "report_date": "2024-02-01",
    }
    assert_same_rows(
        roll_up_zone_hours(make_trips_df(spark, records * 2), RUN_DATE), [expected]
    )


def test_nan_total_propagates_only_to_revenue_for_same_date(spark):
    trips_df = make_trips_df(
        spark,
        [
            make_raw_record(),
            make_raw_record(total_amount=NAN),
            make_raw_record(offset_time(days=1)),
        ],
    )
    (_, first_day_revenue), (_, second_day_revenue) = collect_sorted_values(
        roll_up_days(trips_df), "pickup_date", "total_revenue"
    )
    assert math.isnan(first_day_revenue)
    assert second_day_revenue == 28.0
