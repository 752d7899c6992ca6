"""Tests that input splits stay bounded regardless of the session's configured split size."""

import pytest

from tests.builders import offset_time, make_raw_record, write_table
from tripmill.operators.metrics import to_trips_with_duplicates
from tripmill.sinks import trips_table
from tripmill.sinks.trips_table import IncomingTrips, TripsTable
from tripmill.sources.raw import read_raw, read_with_file_names, stream_raw

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
NUM_FILES = 3


@pytest.fixture
def wide(spark):
    """Return a session that packs all input files into one partition by default.

    The file open cost is high enough that each file fills a whole bounded split.
    """
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_CONF, "1g")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.openCostInBytes", "32m")
    return session


@pytest.fixture
def delivery(tmp_path):
    """Return a directory of single-record Parquet files, each for a different date."""
    for day in range(NUM_FILES):
        write_table(
            tmp_path / "delivery" / f"{day}.parquet",
            [make_raw_record(offset_time(days=day))],
        )
    return str(tmp_path / "delivery")


def count_nonempty_partitions(df):
    return len(set(df.selectExpr("spark_partition_id()").collect()))


def test_read_raw_uses_bounded_splits_without_affecting_other_reads(wide, delivery):
    raw_df = read_raw(wide, delivery)
    assert (count_nonempty_partitions(raw_df), raw_df.count()) == (NUM_FILES, NUM_FILES)
    assert raw_df.sparkSession is wide
    assert wide.conf.get(MAX_PARTITION_BYTES_CONF) == "1g"
    assert count_nonempty_partitions(wide.read.parquet(delivery)) == 1


def test_read_with_file_names_uses_bounded_splits(wide, delivery):
    assert count_nonempty_partitions(read_with_file_names(wide, delivery)) == NUM_FILES


def test_streaming_micro_batches_use_bounded_splits(wide, delivery, tmp_path):
    partition_counts = []
    writer = stream_raw(wide, delivery).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: partition_counts.append(count_nonempty_partitions(batch_df))
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert partition_counts == [NUM_FILES]


def test_deduplication_against_full_partitions_uses_bounded_splits(
    wide, delivery, tmp_path, monkeypatch
):
    monkeypatch.setattr(trips_table, "MAX_BROADCAST_KEYS", 0)
    table = TripsTable(wide, str(tmp_path / "trips"))
    batch = IncomingTrips.of(to_trips_with_duplicates(read_raw(wide, delivery)))
    assert [table.add_unseen(batch).rows for _ in range(2)] == [NUM_FILES, 0]
    assert count_nonempty_partitions(table.candidates(batch)) == NUM_FILES
