"""End-to-end tests for CLI commands and their exit codes."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import BASE_DATE, make_raw_record, make_trips_df, write_table
from tests.compare import collect_sorted_values
from tripmill.catalog import get_named_queries
from tripmill.cli import main
from tripmill.sinks.date_table import DatePartitionedTable

DATE = ["--run-date", "2024-01-01"]


@pytest.fixture
def paths(tmp_path):
    records = [make_raw_record(datetime(2024, 1, 1, hour)) for hour in range(12)]
    source = write_table(tmp_path / "cab_tripdata_2024-01.parquet", records)
    return source, str(tmp_path / "landing"), str(tmp_path / "tables")


def test_run_lands_loads_and_validates_file(spark, paths):
    source, landing_dir, tables_dir = paths
    assert main(["check-inputs", landing_dir, tables_dir], spark) == 1
    assert main(["overview", "--tables", tables_dir], spark) == 1
    assert (
        main(["run", source, landing_dir, tables_dir, "--min-trips", "12"], spark) == 0
    )
    assert main(["check-inputs", landing_dir, tables_dir], spark) == 0
    assert main(["overview", "--tables", tables_dir], spark) == 0
    assert main(["quality", "--tables", tables_dir, *DATE], spark) == 0
    assert main(["validate", "--tables", tables_dir, *DATE], spark) == 1


def test_checks_read_configured_sql_store(spark, paths, store):
    source, _, tables_dir = paths
    session = spark.newSession()
    assert main(["validate", *DATE], session) == 2
    session.conf.set("spark.tripmill.sql.url", store.url)
    assert main(["load", source, tables_dir, *DATE], session) == 0
    assert main(["publish", source, "--sql-mode", "replace-dates"], session) == 0
    assert main(["validate", *DATE, "--min-trips", "12"], session) == 0
    assert main(["quality", *DATE], session) == 0
    assert main(["overview"], session) == 0
    assert main(["publish", source, "--run-date", "2024-01-02"], session) == 0
    assert main(["quality", *DATE], session) == 1


def test_quarantine_unite_and_compact(spark, paths, tmp_path):
    source, _, table_dir = paths
    invalid_source = write_table(
        tmp_path / "invalid.parquet", [make_raw_record(fare_amount=-1.0)]
    )
    rejects_dir = str(tmp_path / "rejects")
    union_dir = str(tmp_path / "united")
    assert (
        main(["quarantine", invalid_source, table_dir, rejects_dir, *DATE], spark) == 0
    )
    assert collect_sorted_values(spark.read.parquet(rejects_dir), "reason") == [
        "fare_min"
    ]
    assert main(["unite", source, invalid_source, union_dir], spark) == 0
    assert main(["compact", union_dir], spark) == 0
    assert spark.read.parquet(union_dir).count() == 12


def test_repaired_tables_pass_duplicate_check(spark, paths, tmp_path):
    source, _, tables_dir = paths
    versions = [
        make_raw_record(datetime(2024, 1, 1), tip_amount=tip) for tip in (1.0, 2.0)
    ]
    repaired_dir = str(tmp_path / "repaired")
    assert main(["load", source, tables_dir, *DATE], spark) == 0
    assert (
        main(
            ["correct", write_table(tmp_path / "v.parquet", versions), tables_dir],
            spark,
        )
        == 0
    )
    assert main(["quality", "--tables", tables_dir, *DATE], spark) == 1
    assert main(["repair", repaired_dir, "--tables", tables_dir], spark) == 0
    assert main(["quality", "--tables", repaired_dir, *DATE], spark) == 0


def test_quality_detects_invalid_trip_in_wrong_date_partition(spark, paths):
    source, _, tables_dir = paths
    assert main(["load", source, tables_dir, *DATE], spark) == 0
    invalid_values = {"fare_amount": F.lit(-1.0), "pickup_date": F.lit(BASE_DATE)}
    mispartitioned = make_trips_df(
        spark, [make_raw_record(datetime(2024, 1, 1, 20))]
    ).withColumns(invalid_values)
    DatePartitionedTable(spark, f"{tables_dir}/trips").append(mispartitioned)
    assert main(["quality", "--tables", tables_dir, *DATE], spark) == 1


def test_invalid_arguments_exit_with_code_2(spark, paths):
    source, _, tables_dir = paths
    assert main(["load", source, tables_dir, "--run-date", "soon"], spark) == 2
    assert main(["query", "no_such_query", tables_dir], spark) == 2


def test_named_queries_are_listed_and_saved(spark, make_data_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
    output_dir = str(tmp_path / "saved")
    assert (
        main(
            [
                "query",
                "route_matrix",
                make_data_dir([make_raw_record()]),
                "--save",
                output_dir,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_values(spark.read.parquet(output_dir), "median_minutes") == [
        30.0
    ]
