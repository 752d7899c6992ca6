"""Replay archived deliveries through a streaming job to backfill or rebuild its tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.paths import file_run_date
from tripmill.schema import SOURCE_FILE
from tripmill.scratch import Scratch
from tripmill.session import with_concurrent_writers
from tripmill.sources.raw import (
    RAW_WRITE_OPTIONS,
    has_source_file,
    stream_raw,
    cast_to_declared_types,
)
from tripmill.streaming.ingest import await_all

StreamingJob = Callable[[DataFrame], Sequence[StreamingQuery]]


def replay(raw_df: DataFrame, start_job: StreamingJob, num_batches: int = 3) -> None:
    """Replay `raw_df` in `num_batches` batches, running the job to completion for each.

    Rows are assigned to batches round-robin by delivery month.

    `start_job` takes the raw stream and returns the started queries. It is called once per batch,
    so the job restarts from its checkpoint between batches. The landing directory exists only for
    the duration of this call, so use a new checkpoint for each replay.
    """
    spark = raw_df.sparkSession
    raw_df = cast_to_declared_types(raw_df)
    with Scratch(spark, "replay") as scratch:
        staging_dir = scratch.location("waiting")
        landing_dir = scratch.location("landing")
        landing_dir.make_folder()
        batch_index_col = F.pmod(_get_delivery_month(raw_df) - 1, num_batches)
        batched_df = with_concurrent_writers(raw_df.withColumn("part", batch_index_col))
        batched_df.write.options(**RAW_WRITE_OPTIONS).partitionBy("part").parquet(
            staging_dir.uri
        )
        for batch_index in range(num_batches):
            source_dir, target_dir = (
                staging_dir / f"part={batch_index}",
                landing_dir / str(batch_index),
            )
            if source_dir.exists():
                source_dir.move_to(target_dir)
            else:
                raw_df.limit(0).write.parquet(target_dir.uri)
            await_all(start_job(stream_raw(spark, landing_dir.literal)))


def _get_delivery_month(raw_df: DataFrame) -> Column:
    """Return the month in the source file name, or the pickup month if that column is absent."""
    date_col = (
        file_run_date(SOURCE_FILE)
        if has_source_file(raw_df)
        else "tpep_pickup_datetime"
    )
    return F.coalesce(F.month(date_col), F.lit(1))
