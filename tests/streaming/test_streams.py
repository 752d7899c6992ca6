"""Tests for streaming jobs: late data, cross-batch duplicates, failures and restarts."""

import random
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    BASE_DATE,
    NAN,
    ZONES_SCHEMA,
    make_df,
    offset_time,
    make_raw_record,
    make_trips_df,
    write_table,
    make_zone_rows,
)
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tripmill.operators.rollups import roll_up_days, roll_up_zone_hours
from tripmill.operators.time_windows import sliding_demand
from tripmill.schema import RAW_TYPES
from tripmill.sinks import trips_table
from tripmill.sinks.trips_table import TripsTable
from tripmill.sources.raw import stream_raw
from tripmill.streaming.ingest import await_all, ingest_batch, start_ingest
from tripmill.streaming.rejects import RejectMonitor
from tripmill.streaming.views import (
    BusyPeriodsView,
    DailyView,
    DuplicateAlerts,
    SlidingDemandView,
    ZoneHourView,
)

MIDNIGHT = datetime(2024, 1, 16)


@pytest.fixture
def table(spark, tmp_path):
    return TripsTable(spark, str(tmp_path / "trips"))


@pytest.fixture
def arrive(spark, tmp_path, table):
    """Return a function that lands a file and runs ingestion from its checkpoint to completion."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def land_and_ingest(records, *views):
        if records:
            write_table(
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet", records
            )
        stream = stream_raw(spark, str(landing_dir))
        await_all([start_ingest(stream, table, str(tmp_path / "checkpoint"), views)])

    return land_and_ingest


def test_tables_are_up_to_date_after_each_batch(spark, tmp_path, table, arrive):
    null_nan_record = make_raw_record(vendorid=None, tolls_amount=NAN)
    batches = [
        [
            null_nan_record,
            make_raw_record(offset_time(days=1)),
            make_raw_record(datetime(2037, 6, 5)),
        ],
        [null_nan_record, make_raw_record(do=7), make_raw_record(datetime(2001, 1, 1))],
        [make_raw_record(fare_amount=-1.0)],
    ]
    hourly_view = ZoneHourView(spark, str(tmp_path / "h"))
    daily_view = DailyView(spark, str(tmp_path / "d"))
    ingested = []
    for batch in batches:
        arrive(batch, hourly_view, daily_view)
        ingested += batch
        assert_same_rows(table.read(), make_trips_df(spark, ingested))
        assert_same_rows(
            hourly_view.read(), roll_up_zone_hours(make_trips_df(spark, ingested))
        )
        assert_same_rows(
            daily_view.read(), roll_up_days(make_trips_df(spark, ingested))
        )


def test_restart_completes_batch_that_failed_after_writing_trips(
    spark, tmp_path, table, arrive, monkeypatch
):
    daily_view = DailyView(spark, str(tmp_path / "days"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(daily_view, "refresh", lambda batch: 1 / 0)
        arrive([make_raw_record(), make_raw_record(pu=7)], daily_view)
    assert table.read().count() == 2
    arrive([], daily_view)
    assert table.read().count() == 2
    assert collect_sorted_values(daily_view.read(), "total_trips") == [2]


def test_batch_replay_is_idempotent(spark, tmp_path, table):
    view_classes = (ZoneHourView, DailyView, DuplicateAlerts, BusyPeriodsView)
    views = [
        view_cls(spark, str(tmp_path / view_cls.__name__)) for view_cls in view_classes
    ]
    views.append(
        SlidingDemandView(
            spark, str(tmp_path / "sliding"), make_df(spark, [], ZONES_SCHEMA)
        )
    )
    raw = make_df(spark, [make_raw_record(tip_amount=tip) for tip in (1.0, 2.0, 3.0)])
    ingest_batch(raw, 0, table, views)
    snapshots = [collect_rows(view.read()) for view in (table, *views)]
    ingest_batch(raw, 0, table, views)
    for view, rows in zip((table, *views), snapshots):
        assert rows
        assert_same_rows(view.read(), rows)


def test_duplicate_alert_is_raised_by_batch_with_new_version(spark, tmp_path, arrive):
    alerts = DuplicateAlerts(spark, str(tmp_path / "alerts"))
    for total in (28.0, 28.0, 30.0, 30.0, 25.0):
        arrive([make_raw_record(total_amount=total)], alerts)
    assert collect_sorted_values(alerts.log.read(), "batch_id", "versions") == [
        (2, 2),
        (4, 3),
    ]
    assert collect_sorted_values(
        alerts.read(), "versions", "min_total", "max_total"
    ) == [(3, 25.0, 30.0)]


@pytest.mark.parametrize("max_keys", [0, 100])
def test_batch_does_not_alert_on_unrelated_stored_trips(
    spark, tmp_path, table, monkeypatch, max_keys
):
    monkeypatch.setattr(trips_table, "MAX_BROADCAST_KEYS", max_keys)
    stored = [
        make_raw_record(pu=zone, tip_amount=tip)
        for zone in (7, 161)
        for tip in (1.0, 2.0)
    ]
    table.append(make_trips_df(spark, [*stored, make_raw_record(pu=8)]))
    alerts = DuplicateAlerts(spark, str(tmp_path / "alerts"))
    batch = [make_raw_record(fare_amount=21.0), make_raw_record(pu=8, tip_amount=9.0)]
    ingest_batch(make_df(spark, batch), 0, table, [alerts])
    assert collect_sorted_values(alerts.read(), "pu_location_id") == [8]


def test_late_trip_merges_busy_periods_across_midnight(spark, tmp_path, arrive):
    periods_view = BusyPeriodsView(spark, str(tmp_path / "periods"))
    gap = timedelta(minutes=10)
    just_past_gap = MIDNIGHT + 2 * gap + timedelta(microseconds=1)
    arrive(
        [
            make_raw_record(MIDNIGHT - gap),
            make_raw_record(MIDNIGHT + gap),
            make_raw_record(just_past_gap),
        ],
        periods_view,
    )
    assert periods_view.read().isEmpty()
    arrive([make_raw_record(MIDNIGHT)], periods_view)
    actual = collect_sorted_values(
        periods_view.read(), "first_pickup", "last_pickup", "trip_count"
    )
    assert actual == [(MIDNIGHT - gap, MIDNIGHT + gap, 3)]


@pytest.mark.parametrize("minutes", [(-1, 0), (0, -1)])
def test_windows_across_midnight_count_both_days(spark, tmp_path, arrive, minutes):
    zones = make_df(spark, make_zone_rows({161: "Centre"}), ZONES_SCHEMA)
    demand_view = SlidingDemandView(spark, str(tmp_path / "demand"), zones)
    for minute in minutes:
        arrive([make_raw_record(MIDNIGHT + timedelta(minutes=minute))], demand_view)
    assert collect_sorted_values(
        demand_view.read(), "window_start", "borough", "trip_count"
    ) == [
        (MIDNIGHT + timedelta(minutes=start), "Centre", trip_count)
        for start, trip_count in [(-60, 1), (-45, 2), (-30, 2), (-15, 2), (0, 1)]
    ]


def test_refresh_preserves_hours_unaffected_by_batch(spark, tmp_path, table):
    zones = make_df(spark, [], ZONES_SCHEMA)
    demand_view = SlidingDemandView(spark, str(tmp_path / "demand"), zones)
    periods_view = BusyPeriodsView(spark, str(tmp_path / "periods"))
    records = [
        make_raw_record(offset_time(minutes=minute)) for minute in range(0, 360, 10)
    ]
    late_records = records[15:16]
    for batch_id, batch in enumerate([records[:15] + records[16:], late_records]):
        ingest_batch(
            make_df(spark, batch), batch_id, table, [demand_view, periods_view]
        )
    assert_same_rows(
        demand_view.read(), sliding_demand(make_trips_df(spark, records), zones)
    )
    assert collect_sorted_values(periods_view.read(), "first_pickup", "trip_count") == [
        (offset_time(), len(records))
    ]


def test_sliding_windows_handle_pickup_on_max_date(spark, tmp_path, table):
    demand_view = SlidingDemandView(
        spark, str(tmp_path / "demand"), make_df(spark, [], ZONES_SCHEMA)
    )
    ingest_batch(
        make_df(spark, [make_raw_record(datetime(9999, 12, 31, 12))]),
        0,
        table,
        [demand_view],
    )
    assert collect_sorted_values(demand_view.read(), "trip_count") == [1] * 4


def test_reject_monitor_counts_and_quarantines_across_restarts(spark, tmp_path):
    undated = make_raw_record(tpep_pickup_datetime=None)
    batches = [
        [make_raw_record()] * 9 + [make_raw_record(fare_amount=None), undated],
        [make_raw_record(minutes=0), undated],
    ]
    expected = [
        [("a.parquet", None, 1, 1, True), ("a.parquet", BASE_DATE, 10, 1, False)],
        [("a.parquet", None, 2, 2, True), ("a.parquet", BASE_DATE, 11, 2, True)],
    ]
    columns = ("source_file", "pickup_date", "raw_rows", "invalid_rows", "alert")
    for batch_id, batch in enumerate(batches):
        write_table(
            tmp_path / "landing" / str(batch_id) / "a.parquet", batch, RAW_TYPES
        )
        monitor = RejectMonitor(spark, str(tmp_path / "monitor"))
        await_all(monitor.start(stream_raw(spark, str(tmp_path / "landing"))))
        assert collect_sorted_values(monitor.counts(), *columns) == expected[batch_id]
    assert collect_sorted_values(monitor.quarantined(), "reason") == [
        "fare_max,fare_min",
        "pickup_present,time_order",
        "pickup_present,time_order",
        "time_order",
    ]


def test_reject_monitor_caps_state_store_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    write_table(tmp_path / "landing" / "a.parquet", [make_raw_record()])
    monitor = RejectMonitor(session, str(tmp_path / "monitor"))
    queries = monitor.start(stream_raw(session, str(tmp_path / "landing")))
    await_all(queries)
    states = [state for query in queries for state in query.lastProgress.stateOperators]
    assert [(state.numShufflePartitions, state.numRowsTotal) for state in states] == [
        (8, 1)
    ]
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"


def test_results_are_independent_of_batch_boundaries(spark, tmp_path):
    rng = random.Random(5)
    pickups = sorted(
        MIDNIGHT + timedelta(minutes=rng.randrange(-300, 300)) for _ in range(200)
    )
    records = [
        make_raw_record(pickup, pu=rng.choice([7, 161]), tip_amount=rng.random())
        for pickup in pickups
    ]
    overlapping_batches = [
        records[start : start + 45] for start in (120, 0, 160, 80, 40)
    ]

    def ingest_and_collect(name, batches):
        table = TripsTable(spark, str(tmp_path / name / "trips"))
        make_demand_view = partial(
            SlidingDemandView, zones=make_df(spark, [], ZONES_SCHEMA)
        )
        view_factories = (
            ZoneHourView,
            DailyView,
            DuplicateAlerts,
            BusyPeriodsView,
            make_demand_view,
        )
        views = [
            factory(spark, str(tmp_path / name / str(i)))
            for i, factory in enumerate(view_factories)
        ]
        for batch_id, batch in enumerate(batches):
            ingest_batch(make_df(spark, batch), batch_id, table, views)
        return [collect_rows(view.read()) for view in (table, *views)]

    for actual, expected in zip(
        ingest_and_collect("pieces", overlapping_batches),
        ingest_and_collect("whole", [records]),
    ):
        assert expected
        assert_same_rows(actual, expected)
