"""Tests for the data quality gate, which runs all check suites with counts pushed down to the SQL store."""

from datetime import date, datetime

import pytest

from tests.builders import make_raw_record, write_table
from tripmill.cli import main

VALID_DAY_RECORDS = [make_raw_record(datetime(2024, 1, 1, hour)) for hour in range(12)]


@pytest.mark.parametrize(
    ("records", "failed"),
    [
        (VALID_DAY_RECORDS, set()),
        (
            [
                *VALID_DAY_RECORDS[1:],
                {**VALID_DAY_RECORDS[1], "tip_amount": 9.0},
                make_raw_record(datetime(2003, 1, 1)),
            ],
            {"duplicate_groups", "hour_coverage", "row_count", "date_range"},
        ),
    ],
    ids=["sound", "one fault per suite"],
)
def test_exit_code_reflects_all_check_suites(
    spark, tmp_path, store, caplog, records, failed
):
    session = spark.newSession()
    session.conf.set("spark.tripmill.sql.url", store.url)
    source_path = write_table(tmp_path / "cab_tripdata_2024-01.parquet", records)
    output_dirs = [str(tmp_path / "landing"), str(tmp_path / "tables")]
    gate_args = ["2024-01-01", "2024-01-31", "--min-trips", "12"]
    assert main(
        ["run", source_path, *output_dirs, "--add", "--gate", *gate_args], session
    ) == bool(failed)
    assert {
        entry.args[1] for entry in caplog.records if "failed with" in entry.msg
    } == failed
    assert main(["gate", *gate_args, "--run-date", "2024-01-01"], session) == bool(
        failed
    )
    assert main(["date-range", *gate_args[:2]], session) == bool(failed)
