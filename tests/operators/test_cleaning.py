"""Tests for normalization, cleaning and rejected-row tracking."""

from tests.builders import (
    INF,
    LEGACY_SCHEMA,
    BASE_TIME,
    NAN,
    RAW_SCHEMA,
    make_df,
    make_raw_record,
)
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tripmill.operators.cleaning import CleaningLimits, clean
from tripmill.operators.metrics import to_trips
from tripmill.operators.normalize import normalize, normalize_and_union
from tripmill.operators.triage import (
    accepted_trips,
    failed_rule_names,
    rejected_rows,
    triage,
)
from tripmill.sources.tables import DataFolder

# Each case is (field overrides for a valid record, expected failed rules).
VALIDATION_CASES = [
    ({}, ""),
    ({"tpep_pickup_datetime": None}, "pickup_present,time_order"),
    ({"tpep_dropoff_datetime": None}, "dropoff_present,time_order"),
    ({"tpep_dropoff_datetime": BASE_TIME}, "time_order"),
    ({"minutes": -10}, "time_order"),
    ({"pulocationid": None}, "pu_present"),
    ({"pulocationid": 2**32 + 132}, "pu_present"),
    ({"dolocationid": None}, "do_present"),
    ({"dolocationid": 999}, ""),
    ({"trip_distance": -1.0}, "distance_min"),
    ({"trip_distance": 0.0}, ""),
    ({"trip_distance": 500.0}, ""),
    ({"trip_distance": 500.01}, "distance_max"),
    ({"trip_distance": NAN}, "distance_max"),
    ({"fare_amount": -5.0}, "fare_min"),
    ({"fare_amount": 1000.0}, ""),
    ({"fare_amount": 1000.01}, "fare_max"),
    ({"fare_amount": None}, "fare_max,fare_min"),
    ({"total_amount": -0.01}, "total_min"),
    ({"total_amount": None}, "total_min"),
    ({"total_amount": NAN}, ""),
    ({"passenger_count": 0.9}, "passengers"),
    ({"passenger_count": 6.9}, ""),
    ({"passenger_count": 7.0}, "passengers"),
    ({"passenger_count": NAN}, "passengers"),
    ({"tip_amount": -1.0, "vendorid": None, "payment_type": None}, ""),
]


def test_validation_rules_at_boundary_values(spark):
    raw_df = make_df(
        spark,
        [
            make_raw_record(extra=float(i), **overrides)
            for i, (overrides, _) in enumerate(VALIDATION_CASES)
        ],
    )
    normalized_df = normalize(raw_df)
    results = collect_sorted_values(
        normalized_df.withColumn("failed", failed_rule_names()), "extra", "failed"
    )
    assert [failed_rules for _, failed_rules in results] == [
        failed_rules for _, failed_rules in VALIDATION_CASES
    ]
    assert collect_sorted_values(clean(normalized_df), "extra") == [
        i for i, failed_rules in results if not failed_rules
    ]


def test_normalize_truncates_codes_and_casts_invalid_values_to_null(spark):
    zone_ids = [138.7, -1.9, 2147483647.5, 2147483648.0, NAN, INF, None]
    raw_df = make_df(
        spark,
        [make_raw_record(pu=zone_id, ratecodeid=1) for zone_id in zone_ids],
        LEGACY_SCHEMA,
    )
    actual = [row["pu_location_id"] for row in collect_rows(normalize(raw_df))]
    assert actual == [138, -1, 2147483647, None, None, None, None]


def test_normalize_casts_string_codes_to_integers(spark):
    rows = [make_raw_record(passenger_count=text) for text in ("2", "6.9", "many")]
    raw_df = make_df(spark, rows, {**RAW_SCHEMA, "passenger_count": "string"})
    assert collect_sorted_values(normalize(raw_df), "passenger_count") == [None, 2, 6]


def test_clean_deduplicates_on_all_columns_except_source_file(spark):
    record = make_raw_record(total_amount=NAN, tip_amount=None)
    rows = [
        record,
        record,
        {**record, "source_file": "other"},
        {**record, "store_and_fwd_flag": "n"},
    ]
    assert collect_sorted_values(
        clean(normalize(make_df(spark, rows))), "store_and_fwd_flag"
    ) == ["N", "n"]


def test_extra_columns_are_preserved_and_used_in_deduplication(spark):
    legacy_df = make_df(
        spark,
        [make_raw_record(ratecodeid=1, meter_note=note) for note in ("a", None)],
        LEGACY_SCHEMA,
    )
    cleaned_df = clean(
        normalize_and_union([make_df(spark, [make_raw_record()]), legacy_df])
    )
    assert collect_sorted_values(cleaned_df, "meter_note", "airport_fee") == [
        (None, None),
        (None, 0),
        ("a", None),
    ]


def test_nan_total_is_kept_when_other_totals_in_file_are_negative(spark, make_data_dir):
    data_dir = make_data_dir(
        [make_raw_record(total_amount=-1.0), make_raw_record(total_amount=NAN)]
    )
    assert to_trips(DataFolder(spark, data_dir).raw()).count() == 1


def test_cleaning_limits_are_configurable(spark):
    raw_df = make_df(
        spark,
        [make_raw_record(passenger_count=8.0), make_raw_record(trip_distance=40.0)],
    )
    trips_df = to_trips(raw_df, CleaningLimits(max_passengers=8, max_speed_mph=60))
    assert collect_sorted_values(trips_df, "passenger_count") == [8]


def test_clean_is_idempotent(spark, awkward_dir):
    cleaned_df = clean(normalize(DataFolder(spark, awkward_dir).raw()))
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_accepted_and_rejected_rows_account_for_every_raw_row(spark, awkward_dir):
    raw_df = DataFolder(spark, awkward_dir).raw()
    triaged_df = triage(raw_df)
    assert_same_rows(accepted_trips(triaged_df), to_trips(raw_df))
    assert (
        rejected_rows(triaged_df).count() + to_trips(raw_df).count() == raw_df.count()
    )


def test_triage_keeps_duplicate_from_first_file_before_applying_speed_rule(spark):
    rows = [
        make_raw_record(minutes=1, source_file=name) for name in ("b", "B", "B", "a")
    ]
    assert collect_sorted_values(
        rejected_rows(triage(make_df(spark, rows))), "source_file", "reason"
    ) == [
        ("B", "duplicate"),
        ("B", "speed"),
        ("a", "duplicate"),
        ("b", "duplicate"),
    ]
