"""Tests for date, wall-clock arithmetic, currency and landing path helpers."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN, make_df
from tests.compare import collect_rows
from tripmill.dates import DateRange, parse_run_date
from tripmill.errors import InvalidDateError
from tripmill.functions import paths, wallclock
from tripmill.functions.numbers import cents, floor_div


def evaluate(spark, expression, values, data_type):
    df = make_df(spark, [{"x": value} for value in values], {"x": data_type})
    return [row["y"] for row in collect_rows(df.select(expression.alias("y")))]


@pytest.mark.parametrize("empty", ["", None])
def test_empty_run_date_defaults_to_today_in_utc(empty):
    before = datetime.now(timezone.utc).date()
    assert before <= parse_run_date(empty) <= datetime.now(timezone.utc).date()


@pytest.mark.parametrize(
    "text", ["2024-02-30", "20240101", "2024-1-1", "01-01-a.parquet", " "]
)
def test_parse_run_date_rejects_invalid_dates(text):
    with pytest.raises(InvalidDateError):
        parse_run_date(text)


def test_date_range_rejects_end_before_start():
    with pytest.raises(InvalidDateError):
        DateRange.of("2024-01-02", "2024-01-01")


def test_date_range_counts_each_weekday(spark):
    wednesday_to_next_friday = DateRange.of("2024-01-03", "2024-01-12")
    counts = evaluate(
        spark, wednesday_to_next_friday.weekday_count(F.col("x")), range(1, 8), "int"
    )
    assert counts == [1, 1, 2, 2, 2, 1, 1]


def test_epoch_seconds_floors_in_dst_gap_and_before_1970(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 58, 700_000),
        datetime(1969, 12, 31, 23, 59, 58),
        datetime(9999, 12, 31, 23, 59, 59, 1),
    ]
    floored = wallclock.from_epoch_seconds(wallclock.epoch_seconds("x"))
    assert evaluate(spark, floored, timestamps, "timestamp_ntz") == [
        t.replace(microsecond=0) for t in timestamps
    ]


def test_cents_rounds_half_away_from_zero(spark):
    amounts = [0.125, -0.125, 0.285, 19.99, 0.004999999999999999, NAN, INF, None]
    assert (
        evaluate(spark, cents("x"), amounts, "double")
        == [13, -13, 28, 1999, 0] + [None] * 3
    )


def test_floor_div_is_exact_beyond_double_precision(spark):
    numbers = [-61, -60, -1, 0, 59, 2**62 + 57]
    assert evaluate(spark, floor_div("x", 60), numbers, "bigint") == [
        n // 60 for n in numbers
    ]


def test_derives_landing_path_and_run_date_from_file_name(spark):
    expected = {
        "cab_tripdata_2023-11.parquet": ("2023/11", date(2023, 11, 1)),
        "cab_tripdata_2023-11_late.parquet": ("2023/11", date(2023, 11, 1)),
        "a_b_2023-11": ("2023/11", date(2023, 11, 1)),
        "leftovers.parquet": ("2024/01", date(2024, 1, 1)),
        "a_b_2023-11-05.parquet": ("2024/01", date(2024, 1, 1)),
        "a_b_2023-11.snappy.parquet": ("2023/11.snappy", None),
        "a_b_final-v2.parquet": ("final/v2", None),
        "a_b_2023-13.parquet": ("2023/13", None),
        "a_b_0000-01.parquet": ("0000/01", None),
        "a_b_2023-1.parquet": ("2023/1", None),
        "a_b_-.parquet": ("/", None),
    }
    assert evaluate(spark, paths.landing_path("x"), expected, "string") == [
        f"trips/{month}/01/{name}" for name, (month, _) in expected.items()
    ]
    assert evaluate(spark, paths.file_run_date("x"), expected, "string") == [
        run_date for _, run_date in expected.values()
    ]
