"""Run NumPy and Arrow code inside Spark tasks, on blocks of bounded size."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.frames import estimated_bytes
from tripmill.llm.arrays import run_offsets
from tripmill.operators.relational import broadcast_if_small
from tripmill.scratch import Scratch
from tripmill.session import shuffle_partitions

Columns = Sequence[Any]

BLOCK_BYTES = 2**19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22
_ROW_OVERHEAD_BYTES = 64
_FILE_BYTES_PER_TASK = 32 * 2**20
_MAX_TASKS_PER_SHUFFLE_PARTITION = 16
_SHUFFLE_PARTITIONS_PER_NARROW_FILE = 16

_supplied_contexts = weakref.WeakSet()
_supplying = threading.Lock()


def prepare_tasks(spark: SparkSession) -> None:
    """Ready a session for this package's Python tasks.

    Spark's default lets a batch of texts grow to 64 MB, of which the JVM and each worker hold
    several copies outside the heap. A session that has no bound of its own gets a lower one.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    with _supplying:
        if spark.sparkContext not in _supplied_contexts:
            _ship_library(spark)
            _supplied_contexts.add(spark.sparkContext)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it came in an archive already."""
    package = Path(__file__).parents[1]
    content = io.BytesIO()
    if not package.is_dir():
        return
    with zipfile.ZipFile(content, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    target = Scratch(spark, "library").location(f"{package.name}-tasks.zip")
    target.write_bytes(content.getvalue())
    spark.sparkContext.addPyFile(target.qualified)


def valid_text(name: str = "text") -> Column:
    """A column as text, with broken UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def id_and_text(documents: DataFrame, *more: Column | str) -> DataFrame:
    """Only the columns that an operator reads, in the types that it expects."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return documents.select(doc_id, valid_text().alias("text"), *more)


def task_count(rows: DataFrame) -> int:
    """How many tasks should share work that is in proportion to the size of `rows`.

    The session's shuffle width is raised for large inputs, but only so far: the planner's
    estimate is far too large after a join.
    """
    width = shuffle_partitions(rows.sparkSession)
    by_size = estimated_bytes(rows) // _FILE_BYTES_PER_TASK
    return min(max(width, by_size), width * _MAX_TASKS_PER_SHUFFLE_PARTITION)


def repartition_for_write(rows: DataFrame) -> DataFrame:
    """Deal narrow rows evenly to fewer writers than a shuffle that is sized for whole texts has."""
    spark = rows.sparkSession
    files = shuffle_partitions(spark) // _SHUFFLE_PARTITIONS_PER_NARROW_FILE
    return rows.repartition(max(files, spark.sparkContext.defaultParallelism))


def materialize_and_count(scratch: Scratch, rows: DataFrame) -> tuple[DataFrame, int]:
    """Write narrow `rows` to the shared folder; return them and their number."""
    kept, measured = scratch.keep_measured(
        repartition_for_write(rows), rows_written=F.count("*")
    )
    return kept, measured["rows_written"]


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Join rows with an aggregate of their groups, without gathering a hot group in one task.

    Spark cannot split a skewed join that reuses an aggregate's shuffle, so the aggregate is
    written first. It is then broadcast if it is small, and else joined in a shuffle of its own.
    """
    return rows.join(
        broadcast_if_small(scratch.keep(repartition_for_write(summary))), key
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about `block_bytes` of `text`. No text is cut."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        offsets = run_offsets(np.cumsum(sizes, dtype=np.int64) // block_bytes).tolist()
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    name: str | None = None,
) -> DataFrame:
    """`mapInArrow` for a function that yields lists of columns. Plans show it as `name`."""
    prepare_tasks(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            arrays = [
                _as_arrow(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    run.__name__ = name or work.__name__
    return rows.mapInArrow(run, struct)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `work` to each block of rows that have a `text`, without a shuffle."""
    return map_batches(
        rows,
        lambda batches: map(work, text_blocks(batches, block_bytes)),
        schema,
        work.__name__,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply `work` to many whole groups at a time, whose sizes the caller has bounded.

    It gets rows in the order of the integer column `key`, and the offsets of the groups.
    """

    def apply(batch: pa.RecordBatch) -> Columns:
        return work(batch, run_offsets(batch[key].to_numpy()))

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        unfinished = []
        for batch in batches:
            last_start = run_offsets(batch[key].to_numpy())[-2]
            if last_start:
                yield apply(
                    pa.concat_batches([*unfinished, batch.slice(0, last_start)])
                )
                unfinished = []
            unfinished.append(batch.slice(last_start))
        if unfinished:
            yield apply(pa.concat_batches(unfinished))

    dealt = rows.repartition(
        shuffle_partitions(rows.sparkSession), key
    ).sortWithinPartitions(key)
    return map_batches(dealt, whole_groups, schema, work.__name__)


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as a binary column that holds the raw bytes of each slice."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _as_arrow(column: Any, kind: pa.DataType) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
