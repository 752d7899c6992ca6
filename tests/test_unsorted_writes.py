"""Tests that writes to a few partitions use concurrent file writers to avoid a per-task sort."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import offset_time, make_raw_record, write_table
from tripmill.operators.metrics import to_trips_with_duplicates
from tripmill.sinks.trips_table import IncomingTrips, TripsTable
from tripmill.sources.raw import read_raw
from tripmill.streaming.replay import replay

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
NUM_MONTHS = 3


@pytest.fixture
def delivery(tmp_path):
    """Write two records from each of three monthly source files, with the months interleaved."""
    records = [
        make_raw_record(
            offset_time(days=31 * month, hours=hour),
            source_file=f"a_b_2024-0{month + 1}.parquet",
        )
        for hour in range(2)
        for month in range(NUM_MONTHS)
    ]
    return write_table(tmp_path / "delivery.parquet", records)


@pytest.fixture
def open_files(monkeypatch):
    """Record each partitioned write's concurrent file writer limit, above which tasks must sort."""
    writer_limits = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        writer_limits.append(int(writer._spark.conf.get(MAX_FILE_WRITERS_CONF)))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return writer_limits


def test_new_trips_are_written_to_date_partitions_without_sorting(
    spark, delivery, open_files, tmp_path
):
    table = TripsTable(spark, str(tmp_path / "trips"))
    write_result = table.add_unseen(
        IncomingTrips.of(to_trips_with_duplicates(read_raw(spark, delivery)))
    )
    assert (write_result.rows, len(table.read().inputFiles())) == (
        2 * NUM_MONTHS,
        NUM_MONTHS,
    )
    assert min(open_files) > NUM_MONTHS
    assert spark.conf.get(MAX_FILE_WRITERS_CONF) == "0"


def test_replay_writes_batches_without_sorting(spark, delivery, open_files, tmp_path):
    batch_sizes = []

    def start_queries(stream):
        writer = stream.writeStream.foreachBatch(
            lambda df, _: batch_sizes.append(df.count())
        )
        return [
            writer.trigger(availableNow=True).start(
                checkpointLocation=str(tmp_path / "seen")
            )
        ]

    replay(read_raw(spark, delivery), start_queries)
    assert batch_sizes == [2] * NUM_MONTHS
    assert min(open_files) > NUM_MONTHS
