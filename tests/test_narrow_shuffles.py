"""Tests that grouping parallelism scales with input size despite a low shuffle partition count."""

import pytest

from tests.builders import NAN, offset_time, make_raw_record
from tests.compare import assert_same_rows, collect_rows
from tripmill.catalog import get_named_queries
from tripmill.operators import relational
from tripmill.operators.metrics import (
    deduplicate_trips,
    to_trips,
    to_trips_with_duplicates,
)
from tripmill.sources.tables import DataFolder

QUERIES = [
    "stream_daily_metrics",
    "borough_flows",
    "clean_trips",
    "daily_trend",
    "trip_metrics",
    "trips_in_progress",
    "stream_busy_periods",
]

# Exceeds both the session's core count and the number of files read by any step.
MANY_TASKS = 12


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return a session with one shuffle partition and a size limit that a few KB will exceed."""
    monkeypatch.setattr(relational, "MAX_GROUPED_BYTES", 1500)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture
def data_dir(make_data_dir):
    """Write trips with null and NaN values, duplicated in a later file with -0.0 instead of 0.0."""
    records = [
        make_raw_record(
            offset_time(minutes=minute),
            tolls_amount=zero,
            source_file=file_name,
            **overrides
        )
        for zero, file_name in [
            (0.0, "a_b_2024-01.parquet"),
            (-0.0, "a_b_2024-02.parquet"),
        ]
        for minute in range(3)
        for overrides in ({}, {"total_amount": NAN}, {"store_and_fwd_flag": None})
    ]
    return make_data_dir(records, {161: "North", 4: "South"}, resent=records[:2])


def run_and_get_max_stage_tasks(spark, action):
    """Run `action` and return its result and the maximum task count across its stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    result = action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stages = [
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    ]
    return result, max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize("name", QUERIES)
def test_large_input_increases_parallelism_without_changing_results(
    spark, data_dir, request, name
):
    query = get_named_queries()[name]
    expected = collect_rows(query(spark, data_dir))
    session = request.getfixturevalue("narrow")
    actual, max_tasks = run_and_get_max_stage_tasks(
        spark, lambda: collect_rows(query(session, data_dir))
    )
    assert expected
    assert_same_rows(actual, expected)
    assert max_tasks >= MANY_TASKS


def test_increased_parallelism_adds_no_extra_shuffle(narrow, data_dir, capsys):
    raw = DataFolder(narrow, data_dir).raw().drop("source_file")
    distinct = relational.group_records(raw, raw.columns)
    distinct.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert (distinct.columns, distinct.count()) == (raw.columns, 9)
    assert distinct.rdd.getNumPartitions() >= MANY_TASKS


def test_deferred_deduplication_increases_parallelism(narrow, data_dir):
    raw = DataFolder(narrow, data_dir).raw()
    trips = deduplicate_trips(to_trips_with_duplicates(raw))
    assert_same_rows(collect_rows(trips), collect_rows(to_trips(raw)))
    assert trips.count() == 9
    assert trips.rdd.getNumPartitions() >= MANY_TASKS


def test_unknown_input_size_uses_session_shuffle_partitions(narrow):
    df = narrow.createDataFrame(
        narrow.sparkContext.parallelize([(1,), (1,), (2,)], 1), "n int"
    )
    distinct = relational.group_records(df, ["n"])
    assert (distinct.count(), distinct.rdd.getNumPartitions()) == (2, 1)
