"""Tests that chunks are written to the SQL store atomically and without duplicates."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import INF, NAN, make_df
from tests.compare import collect_sorted_values
from tripmill.dates import DateRange
from tripmill.errors import MissingInputError, PublishError
from tripmill.sinks import sql_store
from tripmill.sinks.jdbc import Connection
from tripmill.sinks.sql_store import SqlStore

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
TYPES = {"pickup_date": "date", "amount": "double"}


def rows(spark, *values):
    return make_df(spark, [dict(zip(TYPES, row)) for row in values], TYPES)


def table_ids(store):
    query = "SELECT tablename, tableid FROM sys.systables WHERE tabletype = 'T'"
    return dict(
        store.spark.read.load(format="jdbc", url=store.url, query=query).collect()
    )


def test_from_settings_reads_url_and_credentials_from_spark_conf(spark):
    session = spark.newSession()
    assert SqlStore.from_settings(session) is None
    # The URL and password are dummy test values.
    session.conf.set("spark.tripmill.sql.url", "jdbc:example://host.invalid")
    session.conf.set("spark.tripmill.sql.password", "made-up")
    store = SqlStore.from_settings(session)
    assert (store.password, store.max_connections, store.batch_rows) == (
        "made-up",
        20,
        1000,
    )
    assert "made-up" not in repr(store)


def test_credentials_driver_class_and_table_prefix_are_applied(spark, store):
    # Dummy credentials; the embedded database accepts any login.
    credentials = {"user": "loader", "password": "made-up"}
    jdbc_class = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    custom_store = replace(
        store, jdbc_class=jdbc_class, table_prefix="loader.cab_", **credentials
    )
    custom_store.append(rows(spark, (FIRST, 1.0)), "trips", "first")
    assert custom_store.read("trips").count() == 1
    assert sorted(table_ids(store)) == ["CAB_LOAD_LEDGER", "CAB_TRIPS"]


def test_missing_table_and_connection_failure_raise_different_errors(
    spark, store, tmp_path
):
    with pytest.raises(MissingInputError):
        store.read("trips")
    with pytest.raises(Py4JJavaError):
        SqlStore(spark, f"jdbc:derby:{tmp_path}/absent").exists("trips")


def test_values_round_trip_except_nan_and_infinity(spark, store):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    amounts_df = rows(
        spark, *((FIRST, amount) for amount in (0.1, NAN, INF, -INF, None))
    )
    store.append(
        amounts_df.withColumn("at", F.lit(str(timestamp)).cast("timestamp_ntz")),
        "trips",
    )
    assert collect_sorted_values(store.read("trips"), "amount", "at") == [
        (None, timestamp)
    ] * 4 + [(0.1, timestamp)]


def test_append_is_idempotent_per_table_and_load_id(spark, store):
    for table, load_id in [
        ("a", "it's 1"),
        ("a", "it's 1"),
        ("a", "2"),
        ("b", "2"),
        ("a", None),
    ]:
        store.append(rows(spark, (FIRST, 1.0)), table, load_id)
    assert (store.read("a").count(), store.read("b").count()) == (3, 1)


def test_load_id_can_be_reused_after_table_is_dropped(spark, store):
    store.append(rows(spark, (FIRST, 1.0)), "trips", "first")
    store._commit("DROP TABLE trips")
    store.append(rows(spark, (FIRST, 1.0)), "trips", "first")
    assert store.read("trips").count() == 1


def test_writes_respect_connection_limit(spark, store):
    tracker = spark.sparkContext.statusTracker()
    store.append(
        spark.range(0, 500, 1, 50).withColumn("pickup_date", F.lit(FIRST)), "trips"
    )
    [write_stage_id] = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert tracker.getStageInfo(write_stage_id).numTasks == 20
    assert store.read("trips").count() == 500


def test_overwrite_clears_load_history_without_recreating_table(spark, store):
    store.append(rows(spark, (FIRST, 1.0)), "trips", "first")
    table_ids_before = table_ids(store)
    store.overwrite(rows(spark, (SECOND, 2.0)), "trips")
    assert collect_sorted_values(store.read("trips"), "amount") == [2.0]
    assert table_ids(store) == table_ids_before
    store.append(rows(spark, (FIRST, 1.0)), "trips", "first")
    assert collect_sorted_values(store.read("trips"), "amount") == [1.0, 2.0]


def test_replace_dates_preserves_other_dates(spark, store):
    store.append(rows(spark, (FIRST, 1.0), (SECOND, 1.0), (None, 1.0)), "trips")
    store.replace_dates(rows(spark, (SECOND, 2.0)), "trips", [SECOND, None])
    assert collect_sorted_values(store.read("trips"), *TYPES) == [
        (FIRST, 1.0),
        (SECOND, 2.0),
    ]


def test_replace_dates_handles_multi_year_range(spark, store):
    days = DateRange(date(2015, 1, 1), FIRST).dates()
    for amount in (1.0, 2.0):
        store.replace_dates(
            rows(spark, *((day, amount) for day in days)), "trips", days
        )
    assert collect_sorted_values(store.read("trips"), "amount") == [2.0] * len(days)


def test_failed_job_preserves_data_and_drops_staging_table(spark, store):
    store.append(rows(spark, (FIRST, 1.0)), "trips")
    failing_df = rows(spark, (FIRST, 2.0), (FIRST, 0.0)).withColumn(
        "amount", 1 / F.col("amount")
    )
    with pytest.raises(PySparkException):
        store.overwrite(failing_df, "trips")
    assert collect_sorted_values(store.read("trips"), "amount") == [1.0]
    assert list(table_ids(store)) == ["TRIPS"]


def inject_duplicate_staging_writes(monkeypatch, attempts):
    """Simulate a task that commits, loses its executor and is retried, staging a duplicate row."""
    original_stage, calls = SqlStore._stage, []

    def stage_with_retried_task(self, df, staging_table):
        calls.append(staging_table)
        if len(calls) <= attempts:
            original_stage(self, df.limit(1), staging_table)
        return original_stage(self, df, staging_table)

    monkeypatch.setattr(SqlStore, "_stage", stage_with_retried_task)


def test_task_retry_does_not_publish_duplicate_rows(spark, store, monkeypatch):
    inject_duplicate_staging_writes(monkeypatch, attempts=1)
    store.append(rows(spark, (FIRST, 1.0), (FIRST, 2.0)), "trips", "load")
    assert collect_sorted_values(store.read("trips"), "amount") == [1.0, 2.0]


def test_persistent_row_count_mismatch_raises_and_leaves_table_unchanged(
    spark, store, monkeypatch
):
    store.append(rows(spark, (FIRST, 1.0)), "trips")
    inject_duplicate_staging_writes(monkeypatch, attempts=99)
    with pytest.raises(PublishError):
        store.overwrite(rows(spark, (FIRST, 2.0)), "trips")
    assert collect_sorted_values(store.read("trips"), "amount") == [1.0]


def test_read_partitions_are_balanced_despite_outlier_dates(spark, store, monkeypatch):
    monkeypatch.setattr(sql_store, "_MIN_ROWS_PER_READER", 1)
    days = [None, date(2001, 1, 1), date(2037, 1, 1)] + [
        date(2024, 1, n) for n in range(1, 31)
    ] * 4
    store.append(rows(spark, *((day, 1.0) for day in days)), "trips")
    partition_sizes = collect_sorted_values(
        store.read("trips").groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == len(days)
    assert 10 <= len(partition_sizes) <= 20
    assert max(partition_sizes) <= 12
    assert store.read("trips", DateRange(FIRST, SECOND)).count() == 8


def make_single_day_df(spark, num_rows):
    df = spark.range(num_rows).selectExpr(
        "id", "nullif(int(id % 25), 24) AS pickup_hour"
    )
    return df.withColumn("pickup_date", F.lit(FIRST))


def test_high_volume_date_is_read_by_multiple_tasks(spark, store, monkeypatch):
    monkeypatch.setattr(sql_store, "_MIN_ROWS_PER_READER", 1)
    store.append(make_single_day_df(spark, 500), "trips")
    result_df = store.read("trips", DateRange.of(FIRST))
    assert collect_sorted_values(result_df, "id") == list(range(500))
    assert (
        10 <= len(set(collect_sorted_values(result_df, F.spark_partition_id()))) <= 20
    )


def test_interrupted_load_resumes_with_remaining_chunks(spark, store, monkeypatch):
    store = replace(store, chunk_rows=100, max_connections=2)
    original_stage, chunk_sizes = SqlStore._stage, []

    def stage_until_third_chunk(self, df, staging_table):
        if should_fail and len(chunk_sizes) >= 2:
            raise ConnectionError
        staged_count = original_stage(self, df, staging_table)
        chunk_sizes.append(staged_count)
        return staged_count

    monkeypatch.setattr(SqlStore, "_stage", stage_until_third_chunk)
    should_fail = True
    with pytest.raises(ConnectionError):
        store.append(make_single_day_df(spark, 500), "trips", "load")
    assert 0 < store.read("trips").count() < 500
    should_fail = False
    replace(store, chunk_rows=30).append(
        make_single_day_df(spark, 500).repartition(3), "trips", "load"
    )
    assert collect_sorted_values(store.read("trips"), "id") == list(range(500))
    assert (len(chunk_sizes), sum(chunk_sizes)) == (5, 500)
    assert max(chunk_sizes) < 150


def test_high_volume_date_is_replaced_in_small_transactions(spark, store, monkeypatch):
    store = replace(store, chunk_rows=100)
    store.append(make_single_day_df(spark, 500), "trips")
    original_execute = Connection.execute
    affected_row_counts = []

    def execute_and_record_count(connection, statement):
        affected_row_counts.append(count := original_execute(connection, statement))
        return count

    monkeypatch.setattr(Connection, "execute", execute_and_record_count)
    store.replace_dates(make_single_day_df(spark, 300), "trips", [FIRST])
    assert collect_sorted_values(store.read("trips"), "id") == list(range(300))
    assert max(affected_row_counts) < 150
