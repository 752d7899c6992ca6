"""Tests that writes to date-partitioned tables modify only the affected partitions."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import get_parquet_mtimes, collect_sorted_values
from tripmill.errors import MissingInputError, DuplicateKeyError, SchemaError
from tripmill.sinks.date_table import (
    TABLE_FORMAT_CONF_KEY,
    DatePartitionedTable,
    one_file_per_date,
)

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
TYPES = {"pickup_date": "date", "zone": "int", "note": "string"}
KEY = ("pickup_date", "zone")
STORED = [(FIRST, 1, "old"), (FIRST, 2, "old"), (SECOND, 1, "old")]


def rows(spark, *values):
    return make_df(spark, [dict(zip(TYPES, row)) for row in values], TYPES)


@pytest.fixture
def table(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "table [1]"))
    table.append(rows(spark, *STORED))
    return table


def test_read_raises_for_missing_table(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "absent"))
    assert not table.exists()
    with pytest.raises(MissingInputError):
        table.read()


def test_empty_table_preserves_schema(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "empty"))
    table.upsert(rows(spark), KEY)
    assert table.exists()
    assert table.read().dtypes == table.read([FIRST]).dtypes == list(TYPES.items())


def test_read_by_date_prunes_partitions(table):
    pruned_df = table.read([SECOND, date(2030, 1, 1)])
    assert collect_sorted_values(pruned_df, *TYPES) == [(SECOND, 1, "old")]
    assert all("2024-01-02" in path for path in pruned_df.inputFiles())


def test_replace_dates_leaves_other_partitions_untouched(spark, table):
    mtimes_before = get_parquet_mtimes(f"{table.path}/pickup_date={SECOND}")
    result = table.replace_dates(rows(spark, (FIRST, 9, "new")))
    assert (result.rows, result.dates) == (1, [FIRST])
    assert collect_sorted_values(table.read(), *TYPES) == [
        (FIRST, 9, "new"),
        (SECOND, 1, "old"),
    ]
    assert mtimes_before
    assert get_parquet_mtimes(f"{table.path}/pickup_date={SECOND}") == mtimes_before


def test_extreme_dates_round_trip(spark, table):
    days = [date.min, date(1582, 10, 10), date.max]
    assert table.append(rows(spark, *((day, 1, "new") for day in days))).dates == days
    assert collect_sorted_values(table.read(days), "pickup_date") == days


def test_replace_dates_skips_partition_when_all_rows_are_filtered_out(spark, table):
    result = table.replace_dates(rows(spark, (FIRST, 9, "new")), keep=F.col("zone") < 9)
    assert (result.offered_rows, result.rows, result.dates) == (1, 0, [])
    assert collect_sorted_values(table.read(), *TYPES) == STORED


def test_upsert_updates_and_inserts_without_deleting(spark, table):
    for _ in range(2):
        table.upsert(rows(spark, (FIRST, 2, None), (FIRST, 3, "new")), KEY)
        assert collect_sorted_values(table.read(), *TYPES) == [
            (FIRST, 1, "old"),
            (FIRST, 2, None),
            (FIRST, 3, "new"),
            (SECOND, 1, "old"),
        ]


def test_upsert_does_not_match_null_keys(spark, table):
    for note in ("a", "b"):
        table.upsert(rows(spark, (None, 1, note)), KEY)
    assert collect_sorted_values(table.read([None]), "note") == ["a", "b"]


def test_upsert_rejects_duplicate_keys_without_writing(spark, table):
    mtimes_before = get_parquet_mtimes(table.path)
    with pytest.raises(DuplicateKeyError):
        table.upsert(
            rows(spark, (SECOND, 1, "a"), (FIRST, 5, "b"), (FIRST, 5, "b")), KEY
        )
    assert get_parquet_mtimes(table.path) == mtimes_before


def test_upsert_requires_partition_column_in_key(spark, table):
    with pytest.raises(SchemaError):
        table.upsert(rows(spark, (FIRST, 1, "a")), ["zone"])


def test_failed_write_leaves_table_unchanged(spark, table):
    updates_df = rows(spark, (FIRST, 1, "new"), (SECOND, 0, "new"))
    with pytest.raises(PySparkException):
        table.replace_dates(updates_df, keep=F.assert_true(F.col("zone") > 0).isNull())
    assert collect_sorted_values(table.read(), *TYPES) == STORED


def test_retried_tasks_write_and_count_rows_exactly_once(spark, table):
    @F.udf("boolean")
    def fail_on_first_attempt(zone):
        if zone == 2999 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return True

    def apply_flaky_layout(df, date_column):
        partitioned_df = one_file_per_date(df, date_column)
        return partitioned_df.filter(fail_on_first_attempt.asNondeterministic()("zone"))

    updates_df = rows(spark, *((FIRST, zone, "new") for zone in range(3000)))
    result = DatePartitionedTable(spark, table.path, apply_flaky_layout).replace_dates(
        updates_df
    )
    assert result.offered_rows == result.rows == table.read([FIRST]).count() == 3000


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    pickup_date = F.when(F.col("id") < 10, SECOND).otherwise(FIRST)
    table = DatePartitionedTable(session, str(tmp_path / "busy"))
    table.append(
        session.range(0, 1_000_000, 1, 8).withColumn("pickup_date", pickup_date)
    )
    assert table.dates() == [FIRST, SECOND]
    assert len(table.read([FIRST]).inputFiles()) >= 4
    assert len(table.read([SECOND]).inputFiles()) == 1


def test_new_column_is_null_in_existing_rows_and_preserved_by_upserts(spark, table):
    table.upsert(rows(spark, (FIRST, 1, "new")).withColumn("extra", F.lit(7)), KEY)
    table.upsert(rows(spark, (FIRST, 2, "new")), KEY)
    assert collect_sorted_values(table.read(), "extra") == [None, None, 7]


def test_append_rejects_column_type_change(spark, table):
    with pytest.raises(SchemaError, match="zone"):
        table.append(rows(spark, (FIRST, 1, "new")).withColumn("zone", F.lit("one")))


def test_upsert_into_table_written_by_plain_spark(spark, tmp_path):
    rows(spark, *STORED).write.partitionBy("pickup_date").parquet(
        str(tmp_path / "plain")
    )
    table = DatePartitionedTable(spark, str(tmp_path / "plain"))
    table.upsert(rows(spark, (FIRST, 1, "new")), KEY)
    assert collect_sorted_values(table.read(), "note") == ["new", "old", "old"]


def test_table_format_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TABLE_FORMAT_CONF_KEY, "orc")
    table = DatePartitionedTable(session, str(tmp_path / "table"))
    table.upsert(rows(session), KEY)
    assert table.dates() == []
    table.append(rows(session, *STORED, (None, 1, "old")))
    table.upsert(rows(session, (FIRST, 1, "new")).withColumn("extra", F.lit(7)), KEY)
    assert table.dates() == [FIRST, SECOND, None]
    actual = collect_sorted_values(table.read([FIRST, None]), "note", "extra")
    assert actual == [("new", 7), ("old", None), ("old", None)]
    assert all(path.endswith(".orc") for path in table.read().inputFiles())
