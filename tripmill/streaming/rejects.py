"""Monitor a stream's reject rate and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.dates import distinct_dates
from tripmill.filesystem import FileSystemPath
from tripmill.functions.columns import any_of
from tripmill.functions.wallclock import date_of
from tripmill.operators.cleaning import (
    DEFAULT_LIMITS,
    CleaningLimits,
    is_valid,
    rule_failures,
)
from tripmill.operators.normalize import normalize
from tripmill.operators.relational import null_safe_join, union_all
from tripmill.operators.triage import failed_rule_names
from tripmill.schema import SOURCE_FILE
from tripmill.scratch import Scratch
from tripmill.session import with_max_shuffle_partitions
from tripmill.sinks.date_table import DatePartitionedTable, one_file_per_date
from tripmill.streaming.ingest import start_query

# Alert when the percentage of invalid rows for a file and pickup date exceeds this threshold.
ALERT_PERCENT = 10

# Count column name -> the cleaning rules it covers.
_RULE_GROUPS = {
    "bad_time_rows": ("time_order",),
    "bad_amount_rows": ("fare_min", "fare_max", "total_min"),
    "bad_passenger_rows": ("passengers",),
}
_KEY_COLUMNS = (SOURCE_FILE, "pickup_date")


def count_rejects(
    normalized_df: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count invalid records by rule group per file and pickup date, for batch or streaming input."""
    failure_conditions = rule_failures(limits)
    counts_df = normalized_df.groupBy(
        SOURCE_FILE, date_of("pickup_datetime").alias("pickup_date")
    ).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~is_valid(limits)).alias("invalid_rows"),
        *(
            F.count_if(any_of(failure_conditions[rule] for rule in rules)).alias(name)
            for name, rules in _RULE_GROUPS.items()
        ),
    )
    return counts_df.withColumn(
        "alert", F.expr(f"invalid_rows * 100 > raw_rows * {ALERT_PERCENT}")
    )


class RejectMonitor:
    """Runs two queries on one stream, storing their tables and checkpoints under `base_dir`.

    One appends invalid rows to the quarantine through Spark's exactly-once file sink. The other
    is a streaming aggregation with one state row per file and date. Keep `state_partitions` low:
    the state is small, and each partition writes a checkpoint file per batch. The aggregation runs
    in a separate Spark session to apply that setting, so await the queries returned by `start`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        limits: CleaningLimits = DEFAULT_LIMITS,
        state_partitions: int = 8,
    ) -> None:
        self._spark = spark
        self._state_partitions = state_partitions
        self._root = FileSystemPath(spark, base_dir)
        self._limits = limits
        self._counts = DatePartitionedTable(
            spark, (self._root / "reject_counts").uri, one_file_per_date
        )
        self._quarantine = self._root / "quarantine"

    def start(
        self, raw_stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume both queries. See `start_ingest` for `interval`."""
        normalized_df = normalize(raw_stream, keep_source_file=True)
        invalid_df = normalized_df.filter(~is_valid(self._limits))
        rejected_df = invalid_df.withColumn("reason", failed_rule_names(self._limits))
        counts_df = count_rejects(
            with_max_shuffle_partitions(normalized_df, self._state_partitions),
            self._limits,
        )
        writers = {
            "quarantine": rejected_df.writeStream.format("parquet").options(
                path=self._quarantine.uri
            ),
            "reject_counts": counts_df.writeStream.outputMode("update").foreachBatch(
                self._store
            ),
        }
        return [
            start_query(writer, (self._root / "_checkpoints" / name).uri, interval)
            for name, writer in writers.items()
        ]

    def counts(self) -> DataFrame:
        """Return the current reject counts, one row per file and pickup date."""
        return self._counts.read()

    def quarantined(self) -> DataFrame:
        """Return all quarantined rows with their source file and failed rules."""
        return self._spark.read.parquet(self._quarantine.literal)

    def _store(self, updates_df: DataFrame, _batch_id: int) -> None:
        """Upsert the counts updated by a batch, treating a null date as a distinct key value."""
        self._counts.create(updates_df.schema)
        # Materialize the batch first; otherwise each action would update the state store again.
        with Scratch(self._spark, "reject-counts") as scratch:
            updates_df = scratch.keep(updates_df)
            existing_df = self._counts.read(distinct_dates(updates_df))
            unchanged_df = null_safe_join(
                existing_df, updates_df, _KEY_COLUMNS, "left_anti"
            )
            self._counts.rewrite(union_all([unchanged_df, updates_df]))
