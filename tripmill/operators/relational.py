"""Joins, unions and row counts for tables with nulls, duplicates and no primary key."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmill.frames import estimated_bytes, source_bytes
from tripmill.functions.columns import ColumnOrName, quoted
from tripmill.functions.numbers import sum_or_zero
from tripmill.session import shuffle_partitions

MAX_BROADCAST_BYTES = 8 * 2**20

# Maximum on-disk input size per aggregation task. Records are ten times as large in memory.
MAX_GROUPED_BYTES = 32 * 2**20

_COPIES_PER_CHUNK = 10_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files are small enough.

    Broadcasting avoids shuffling the other side of the join, so key skew there is harmless.
    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return (
        F.broadcast(table) if estimated_bytes(table) <= MAX_BROADCAST_BYTES else table
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from the left side."""
    right_aliases = {name: f"_right_{index}" for index, name in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def align_totals_by_key(key: Sequence[str], totals: Iterable[DataFrame]) -> DataFrame:
    """Combine counts and sums from several tables by key, filling missing values with 0.

    Replaces a chain of null-safe full outer joins with a single shuffle.
    """
    combined = union_all(totals)
    sums = [
        sum_or_zero(name).alias(name) for name in combined.columns if name not in key
    ]
    return combined.groupBy(*key).agg(*sums)


def window_partitioned_by(*columns: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by `columns`, optimized for wide keys.

    Spark sorts by a prefix of the first key and compares whole rows only on a tie, so leading
    with a hash of all columns makes the sort cheap without changing the groups.
    """
    return Window.partitionBy(F.xxhash64(*columns), *columns)


def group_records(
    df: DataFrame, group_cols: Sequence[str], *measures: Column
) -> DataFrame:
    """Deduplicate on `group_cols`, aggregating any `measures` over each group of duplicates.

    Most records are unique, so a task holds nearly all of its input in memory. If the session has
    too few shuffle partitions for that, the partition count is derived from the input size instead.
    Duplicates are then aggregated only after the shuffle, which costs time but no extra memory.
    """

    def aggregate(df: DataFrame, key: Sequence[str]) -> DataFrame:
        return (
            df.groupBy(*key).agg(*measures) if measures else df.select(*key).distinct()
        )

    key = list(map(quoted, group_cols))
    input_bytes = source_bytes(df)
    if input_bytes <= shuffle_partitions(df.sparkSession) * MAX_GROUPED_BYTES:
        return aggregate(df, key)
    # Each task holds both partial and final aggregation state, so stay well under half the limit.
    num_partitions = math.ceil(4 * input_bytes / MAX_GROUPED_BYTES)
    partitioned = df.withColumn(
        "_record_task", F.pmod(F.xxhash64(*key), num_partitions).cast("int")
    )
    partitioned = partitioned.repartitionById(num_partitions, "_record_task")
    return aggregate(partitioned, [*key, "_record_task"]).drop("_record_task")


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with their occurrence counts in `copies`."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("copies"))


def expand_copies(df: DataFrame) -> DataFrame:
    """Undo `count_copies`: repeat each row `copies` times.

    Counts are split into chunks and repartitioned first, so a row with billions of copies is
    expanded in parallel across all tasks and the per-chunk arrays stay bounded in size.
    """
    copies = F.col("copies")
    chunk_offsets = F.sequence(
        F.lit(0).cast("bigint"), copies - 1, F.lit(_COPIES_PER_CHUNK)
    )
    chunks = df.filter(copies > 0).withColumn("_start", F.explode(chunk_offsets))
    chunk_size = F.least(copies - F.col("_start"), F.lit(_COPIES_PER_CHUNK))
    return (
        chunks.repartition(shuffle_partitions(df.sparkSession))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop("copies", "_start", "_copy")
    )
