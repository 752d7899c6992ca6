"""Compact the small files that streams and backfills create in a date-partitioned table.

Every batch adds a file to each partition it writes to, even for a single late-arriving trip,
which adds file-open overhead to every subsequent read of that partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.dates import distinct_dates
from tripmill.sinks.date_table import DatePartitionedTable, WriteResult

SMALL_FILE_BYTES = 8 * 2**20


def files_per_date(
    table: DatePartitionedTable, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Count rows, files and small files per date partition. Reads only file footers."""
    metadata_cols = [
        F.col(f"_metadata.{name}").alias(name) for name in ("file_name", "file_size")
    ]
    return (
        table.read()
        .groupBy(table.date_column, *metadata_cols)
        .count()
        .groupBy(table.date_column)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.count_if(F.col("file_size") < small_bytes).alias("small_files"),
        )
    )


def compact(
    table: DatePartitionedTable, small_bytes: int = SMALL_FILE_BYTES
) -> WriteResult:
    """Rewrite each partition that has multiple files, most of them small. Rows are unchanged.

    Concurrent writers are not supported, so run this between loads or with the stream stopped.
    """
    table.recover()
    file_stats = files_per_date(table, small_bytes)
    fragmented = file_stats.filter("file_count > 1 AND small_files * 2 > file_count")
    return table.rewrite(table.read(distinct_dates(fragmented, table.date_column)))
