"""A date-partitioned table with partition-level updates.

Every change is a single Spark write that reads and rewrites only the affected partitions. Old
files stay in place until that write commits, so lost executors and failed jobs leave the table
unchanged. With plain Parquet the commit replaces partitions one by one and is not atomic, so
rows that have no other copy are staged first; see `DatePartitionedTable.rewrite`.
`TABLE_FORMAT_CONF_KEY` can select a transactional format. In either case, a table supports only
one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.dates import EPOCH, distinct_dates, is_in_dates
from tripmill.errors import (
    ConfigurationError,
    MissingInputError,
    DuplicateKeyError,
    SchemaError,
)
from tripmill.filesystem import FileSystemPath
from tripmill.frames import cached, create_empty_df, estimated_bytes
from tripmill.operators import merge
from tripmill.scratch import Scratch

logger = logging.getLogger(__name__)

# Selects the Spark data source for the tables. It must support dynamic partition overwrite.
TABLE_FORMAT_CONF_KEY = "spark.tripmill.tableFormat"

_PARQUET = "parquet"
_FILE_FORMATS = (_PARQUET, "orc")
_SCHEMA_FILE = "_schema.json"
_REWRITE_FILE = "_open_rewrite.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_WRITE_BYTES = 2 * 2**20
_MAX_SMALL_WRITERS = 366

WriteLayout = Callable[[DataFrame, str], DataFrame]


def even_files(rows: DataFrame, date_column: str) -> DataFrame:
    """Rebalance trips so that large dates are split across tasks and small dates are coalesced.

    Rebalancing considers only byte size, so a small write is repartitioned by date instead to
    avoid writing all of its files in a single task.
    """
    if estimated_bytes(rows) <= _SMALL_WRITE_BYTES:
        return one_file_per_date(rows, date_column)
    return rows.hint("rebalance", date_column)


def one_file_per_date(rows: DataFrame, date_column: str) -> DataFrame:
    """Repartition by date. Suits aggregates, whose size per date does not grow with trip count."""
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, _MAX_SMALL_WRITERS
    )
    return rows.repartitionById(num_partitions, F.expr(f"unix_date({date_column})"))


def as_computed(rows: DataFrame, _date_column: str) -> DataFrame:
    """Skip the shuffle for rows that share a single date and are already well distributed."""
    return rows


@dataclass(frozen=True)
class WriteResult:
    """Write metrics: the input row count, the written row count and the dates written."""

    offered_rows: int
    rows: int
    dates: list[date | None]


@dataclass(frozen=True)
class DatePartitionedTable:
    """The table at `path`, with one partition per value of `date_column`."""

    spark: SparkSession
    path: str
    layout: WriteLayout = even_files
    date_column: str = "pickup_date"

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return (self._root / _SCHEMA_FILE).exists() or self._has_data()

    def dates(self) -> list[date | None]:
        """Return the partition dates in ascending order, with null last."""
        if self._format != _PARQUET:
            return sorted(
                distinct_dates(self.read(), self.date_column), key=self._folder_name
            )
        values = sorted(name.partition("=")[2] for name in self._folder_names())
        return [
            None if text == _NULL_PARTITION else date.fromisoformat(text)
            for text in values
        ]

    def create(self, schema: StructType) -> None:
        """Create an empty table or add new columns to its schema; type changes are rejected.

        The schema is stored next to the data, so readers need not open every file to infer it.
        Every write calls this first, so it also recovers an interrupted rewrite.
        """
        self.recover()
        existing = self._schema() or StructType()
        types = {field.name: field.dataType for field in existing}
        incoming = schema.toNullable()
        mismatched = [
            f.name for f in incoming if types.get(f.name, f.dataType) != f.dataType
        ]
        if mismatched:
            raise SchemaError(
                f"{self.path} has other types for: {', '.join(mismatched)}"
            )
        new_fields = [field for field in incoming if field.name not in types]
        if new_fields:
            (self._root / _SCHEMA_FILE).write_text(
                StructType([*existing, *new_fields]).json()
            )

    def read(self, dates: Collection[date | None] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `dates`."""
        schema = self._schema()
        if schema is None:
            raise MissingInputError(f"no table at {self.path}")
        if self._format == _PARQUET:
            return self._read_folders(schema, dates).to(schema)
        rows = (
            self._load().to(schema)
            if self._has_data()
            else create_empty_df(self.spark, schema)
        )
        return (
            rows if dates is None else rows.filter(is_in_dates(dates, self.date_column))
        )

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows to their date partitions, creating the table if it is missing."""
        return self._write(rows, "append")

    def replace_dates(self, rows: DataFrame, keep: Column | None = None) -> WriteResult:
        """Overwrite the date partitions present in `rows`, creating the table if it is missing.

        Rows that fail the `keep` predicate count towards `offered_rows` but are not written.
        """
        return self._write(rows, "overwrite", keep)

    def rewrite(
        self, rows: DataFrame, dates: Collection[date | None] = ()
    ) -> WriteResult:
        """Overwrite partitions with rows derived from them; truncate `dates` that get no rows.

        The rows are staged in a hidden directory and the plan is saved before any existing file
        is deleted. If the application fails during the swap, the next write completes it.
        """
        self.create(rows.schema)
        staging = Scratch(self.spark, "rewrite", inside=self._root)
        staging_table = DatePartitionedTable(
            self.spark, staging.path("rows"), self.layout, self.date_column
        )
        result = staging_table.append(rows)
        emptied = [self._folder_name(day) for day in set(dates) - set(result.dates)]
        if emptied and self._format not in _FILE_FORMATS:
            raise ConfigurationError(
                f"dates cannot be emptied in the format {self._format}"
            )
        staging.outlive_application()
        plan = {"staging": staging.name, "emptied": emptied}
        (self._root / _REWRITE_FILE).write_text(json.dumps(plan))
        self._swap_in(**plan)
        staging.remove()
        return result

    def recover(self) -> None:
        """Complete any rewrite that an earlier application left unfinished."""
        plan_file = self._root / _REWRITE_FILE
        if plan_file.exists() and (text := plan_file.read_text()).endswith("}"):
            plan = json.loads(text)
            self._swap_in(**plan)
            logger.warning(
                "finished a rewrite; %s/%s may be deleted", self.path, plan["staging"]
            )

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> WriteResult:
        """Replace existing rows that match on `key` and insert the unmatched input rows.

        Input with duplicate keys is rejected before anything is written. The result counts
        all rows in the affected partitions after the upsert.
        """
        if self.date_column not in key:
            raise SchemaError(
                f"a merge key must include the date column {self.date_column}"
            )
        with cached(rows) as updates:
            duplicates_by_date = dict(
                merge.repeated_keys(updates, key, self.date_column).collect()
            )
            if duplicate_count := sum(duplicates_by_date.values()):
                raise DuplicateKeyError(
                    f"{duplicate_count} keys ({', '.join(key)}) repeat in the update"
                )
            self.create(updates.schema)
            if duplicates_by_date.keys().isdisjoint(self.dates()):
                return self.replace_dates(updates)
            return self.rewrite(
                merge.upsert(self.read(duplicates_by_date.keys()), updates, key)
            )

    @property
    def _root(self) -> FileSystemPath:
        return FileSystemPath(self.spark, self.path)

    @property
    def _format(self) -> str:
        return self.spark.conf.get(TABLE_FORMAT_CONF_KEY, _PARQUET)

    def _swap_in(self, staging: str, emptied: Sequence[str]) -> None:
        """Overwrite partitions with the staged data, which already has the write layout applied."""
        staging_dir = self._root / staging / "rows"
        rows = DatePartitionedTable(
            self.spark, staging_dir.uri, date_column=self.date_column
        ).read()
        self._save(rows, "overwrite")
        for name in emptied:
            empty_writer = rows.limit(0).write.option(
                "partitionOverwriteMode", "static"
            )
            empty_writer.save(
                (self._root / name).uri, self._format, "overwrite", self.date_column
            )
        (self._root / _REWRITE_FILE).write_text("")

    def _save(self, rows: DataFrame, mode: str) -> None:
        options = {"partitionOverwriteMode": "dynamic", "mergeSchema": True}
        rows.write.save(self.path, self._format, mode, self.date_column, **options)

    def _write(
        self, rows: DataFrame, mode: str, keep: Column | None = None
    ) -> WriteResult:
        self.create(rows.schema)
        keep = F.lit(True) if keep is None else keep
        date_col = F.col(self.date_column)
        # Observe in the write stage, where each task reports metrics once even if it is retried.
        # Collect dates as epoch days, since an observation would shift some very old dates.
        observation = Observation()
        observed = self.layout(rows, self.date_column).observe(
            observation,
            F.count("*").alias("offered"),
            F.count_if(keep).alias("kept"),
            F.count_if(keep & date_col.isNull()).alias("undated"),
            F.collect_set(F.when(keep, F.unix_date(date_col))).alias("days"),
        )
        self._save(observed.filter(keep), mode)
        metrics = observation.get
        dates = [
            EPOCH + timedelta(days=epoch_day) for epoch_day in sorted(metrics["days"])
        ]
        return WriteResult(
            metrics["offered"],
            metrics["kept"],
            dates + ([None] if metrics["undated"] else []),
        )

    def _read_folders(
        self, schema: StructType, dates: Collection[date | None] | None
    ) -> DataFrame:
        """Read partitions by path, since a filter would list every partition before pruning."""
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        if dates is None:
            return reader.parquet(self._root.literal)
        names = (
            sorted(set(map(self._folder_name, dates)) & self._folder_names())
            if dates
            else []
        )
        paths = [(self._root / name).literal for name in names]
        return reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)

    def _load(self) -> DataFrame:
        return self.spark.read.load(self._root.literal, self._format, mergeSchema=True)

    def _folder_name(self, day: date | None) -> str:
        return f"{self.date_column}={day or _NULL_PARTITION}"

    def _folder_names(self) -> set[str]:
        return {
            name
            for name in self._root.children()
            if name.startswith(f"{self.date_column}=")
        }

    def _has_data(self) -> bool:
        return any(not name.startswith(("_", ".")) for name in self._root.children())

    def _schema(self) -> StructType | None:
        """Return the saved schema, or infer it from the data if another tool wrote the table."""
        schema_file = self._root / _SCHEMA_FILE
        if schema_file.exists() and (text := schema_file.read_text()):
            return StructType.fromJson(json.loads(text))
        return self._load().schema if self._has_data() else None
