"""Column names, types and keys of the trip tables."""

from __future__ import annotations

# Schema of the raw meter records from vendors. Column names are matched case-insensitively.
RAW_TYPES = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}
RAW_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RAW_TYPES.items())

# Charge columns that are missing from older schema versions.
OPTIONAL_RAW_COLUMNS = ("congestion_surcharge", "airport_fee")

# Metadata column holding a row's source file name. It is not part of the record.
SOURCE_FILE = "source_file"

# Raw column name -> standard column name, where the two differ.
STANDARD_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}

# Raw columns that are cast to 32-bit integers.
INTEGER_RAW_COLUMNS = (
    "vendorid",
    "passenger_count",
    "pulocationid",
    "dolocationid",
    "payment_type",
)

# The charges that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Trip columns published to the SQL store, in table order.
PUBLISHED_TRIP_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "vendor_id",
    "passenger_count",
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_duration_minutes",
    "speed_mph",
    "fare_per_mile",
    "tip_pct",
    "is_airport_trip",
    "pickup_hour",
    "pickup_date",
)

# Zone ids of the city's airports, and the range of all zone ids.
AIRPORT_ZONES = (1, 132, 138)
ZONE_RANGE = (1, 265)

# The three loaded tables; files and the SQL store use the same names.
TRIPS_TABLE = "trips"
ZONE_HOUR_TABLE = "agg_zone_hour"
DAILY_TABLE = "metrics_daily"
TABLE_NAMES = (TRIPS_TABLE, ZONE_HOUR_TABLE, DAILY_TABLE)

ROUTE = ("pu_location_id", "do_location_id")
TRIP_TIMES = ("pickup_datetime", "dropoff_datetime")
ZONE_HOUR_KEY = ("pickup_date", "pu_location_id", "pickup_hour")
DAILY_KEY = ("pickup_date",)

# Trips have no id. Corrections are matched to trips on the natural key TRIP_IDENTITY; the
# quality checks use DUPLICATE_KEY to detect duplicates.
TRIP_IDENTITY = (*TRIP_TIMES, *ROUTE, "vendor_id")
DUPLICATE_KEY = (*TRIP_TIMES, *ROUTE, "fare_amount")
