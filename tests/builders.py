"""Builders for small trip tables. All records are synthetic test data."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tripmill.operators.metrics import to_trips
from tripmill.schema import RAW_TYPES

NAN = float("nan")
INF = float("inf")
BASE_TIME = datetime(2024, 1, 15, 10)
BASE_DATE = BASE_TIME.date()
RUN_DATE = date(2024, 2, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _parse_schema(ddl):
    return dict(column.split() for column in ddl.split(","))


RAW_SCHEMA = {**RAW_TYPES, "source_file": "string"}
LEGACY_SCHEMA = {
    **dict(list(RAW_TYPES.items())[:17]),
    **_parse_schema(
        "vendorid double, pulocationid double, dolocationid double, payment_type double,"
        " ratecodeid bigint, meter_note string"
    ),
}
STORED_TRIPS_SCHEMA = _parse_schema(
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, vendor_id bigint,"
    " passenger_count int, trip_distance double, pu_location_id bigint, do_location_id bigint,"
    " payment_type int, fare_amount double, tip_amount double, total_amount double,"
    " trip_duration_minutes double, speed_mph double, fare_per_mile double, tip_pct double,"
    " is_airport_trip boolean, pickup_hour int, pickup_date date"
)
STORED_ZONE_HOUR_SCHEMA = _parse_schema(
    "pickup_date date, pu_location_id bigint, pickup_hour int, trip_count bigint,"
    " total_passengers bigint, avg_distance_miles double, avg_duration_minutes double,"
    " avg_fare double, avg_tip double, avg_tip_pct double, total_revenue double,"
    " avg_speed_mph double, airport_trips bigint, unique_destinations bigint, report_date string"
)
STORED_DAILY_SCHEMA = _parse_schema(
    "pickup_date date, total_trips bigint, total_passengers bigint, avg_distance_miles double,"
    " avg_duration_minutes double, avg_fare double, avg_tip_pct double, total_revenue double,"
    " avg_speed_mph double, airport_trips bigint, active_pickup_zones bigint, metric_date string"
)
LISTING_SCHEMA = _parse_schema(
    "object_name string, container_name string, size_bytes bigint, modified_at timestamp_ntz"
)
ZONES_SCHEMA = _parse_schema(
    "location_id bigint, borough string, zone_name string, service_zone string"
)


def make_raw_record(pickup=BASE_TIME, minutes=30, pu=161, do=4, **overrides):
    """Build a valid raw record; extra keyword arguments override column values."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 5.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": pu,
        "dolocationid": do,
        "payment_type": 1,
        "fare_amount": 20.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 4.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 28.0,
        "congestion_surcharge": 2.0,
        "airport_fee": 0.0,
        "source_file": "cab_tripdata_2024-01.parquet",
        **overrides,
    }


def make_stored_trip(pickup=BASE_TIME, **overrides):
    """Build a valid row for the stored trips table."""
    return {
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=30),
        "vendor_id": 1,
        "passenger_count": 1,
        "trip_distance": 5.0,
        "pu_location_id": 161,
        "do_location_id": 4,
        "payment_type": 1,
        "fare_amount": 20.0,
        "tip_amount": 4.0,
        "total_amount": 28.0,
        "trip_duration_minutes": 30.0,
        "speed_mph": 10.0,
        "fare_per_mile": 4.0,
        "tip_pct": 20.0,
        "is_airport_trip": False,
        "pickup_hour": pickup.hour,
        "pickup_date": pickup.date(),
        **overrides,
    }


def offset_time(**offset):
    """Return `BASE_TIME` plus an offset given as `timedelta` keyword arguments."""
    return BASE_TIME + timedelta(**offset)


def make_arrow_table(rows, column_types=RAW_SCHEMA):
    """Build an Arrow table from rows, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_table(path, rows, column_types=RAW_SCHEMA):
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, column_types), path)
    return str(path)


def make_df(spark, rows, column_types=RAW_SCHEMA):
    """Build a DataFrame from rows."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
    return spark.createDataFrame(make_arrow_table(rows, column_types), schema)


def make_trips_df(spark, records):
    """Build a trips DataFrame from raw records."""
    return to_trips(make_df(spark, records))


def make_zone_rows(boroughs):
    """Build zone lookup rows from a zone-to-borough mapping."""
    return [
        {
            "location_id": zone,
            "borough": name,
            "zone_name": f"Zone {zone}",
            "service_zone": "Outer",
        }
        for zone, name in boroughs.items()
    ]
