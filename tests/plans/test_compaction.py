"""Tests that compaction merges small files without changing the data."""

import pytest

from tests.builders import (
    BASE_DATE,
    STORED_TRIPS_SCHEMA,
    make_df,
    offset_time,
    make_stored_trip,
)
from tests.compare import assert_same_rows, get_parquet_mtimes, collect_sorted_values
from tripmill.plans.compaction import compact, files_per_date
from tripmill.sinks.date_table import DatePartitionedTable

NEXT_DAY = offset_time(days=1).date()


def test_compact_rewrites_only_partitions_with_multiple_small_files(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "trips"))
    multi_file_rows = [make_stored_trip(), make_stored_trip(pickup_date=None)]
    single_file_rows = [make_stored_trip(offset_time(days=1))]
    for batch in (multi_file_rows + single_file_rows, multi_file_rows, multi_file_rows):
        table.append(make_df(spark, batch, STORED_TRIPS_SCHEMA))
    single_file_mtimes = get_parquet_mtimes(f"{table.path}/pickup_date={NEXT_DAY}")

    assert compact(table, small_bytes=1).dates == []
    assert compact(table).dates == [BASE_DATE, None]

    assert_same_rows(table.read(), multi_file_rows * 3 + single_file_rows)
    assert collect_sorted_values(files_per_date(table), "row_count", "file_count") == [
        (1, 1),
        (3, 1),
        (3, 1),
    ]
    assert single_file_mtimes.items() <= get_parquet_mtimes(table.path).items()
