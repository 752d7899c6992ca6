"""Read and write SQL database tables over JDBC.

Spark's JDBC writer commits per task, so a failed job leaves a partial write and a retried task
can write duplicates. Rows are therefore split into chunks of bounded size, and each is written to
a staging table first. A database transaction then inserts the chunk into the target table and
commits only if the row count matches what Spark sent; otherwise only that chunk is retried.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmill.dates import DateRange
from tripmill.errors import ConfigurationError, MissingInputError, PublishError
from tripmill.filesystem import FileSystemPath
from tripmill.frames import create_empty_df
from tripmill.functions.numbers import finite_or_null
from tripmill.scratch import Scratch
from tripmill.session import (
    MAX_CONCURRENT_ACTIONS,
    run_concurrently,
    runs_in_one_process,
)
from tripmill.sinks.jdbc import (
    Connection,
    connect,
    date_literal,
    quote_column,
    text_literal,
)

logger = logging.getLogger(__name__)

SQL_CONF_PREFIX = "spark.tripmill.sql."
MAX_CONNECTIONS = 20
BATCH_ROWS = 1000
CHUNK_ROWS = 50_000

_DATE_COLUMN = "pickup_date"
_HOUR_COLUMN = "pickup_hour"
_RUN_DATE_COLUMNS = ("report_date", "metric_date")
_LEDGER_TABLE = "load_ledger"
_MAX_STAGING_ATTEMPTS = 3
_MIN_ROWS_PER_READER = 100_000
_MAX_LIST_LENGTH = 1000

# Use larger pages and log buffers than Derby's defaults for bulk loads.
_DERBY_SETTINGS = {
    "derby.storage.pageSize": "32768",
    "derby.storage.logBufferSize": "1048576",
}


class _Chunk(NamedTuple):
    """Rows and accompanying SQL statements that are committed in one transaction."""

    rows: DataFrame
    statements: Sequence[str]


@dataclass(frozen=True)
class SqlStore:
    """An SQL database whose tables have a `pickup_date` column."""

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    table_prefix: str = ""
    max_connections: int = MAX_CONNECTIONS
    batch_rows: int = BATCH_ROWS
    chunk_rows: int = CHUNK_ROWS

    @classmethod
    def from_settings(cls, spark: SparkSession) -> SqlStore | None:
        """Build a store from the `spark.tripmill.sql.*` config, or return None if no URL is set."""

        def get_conf(name: str) -> str | None:
            return spark.conf.get(SQL_CONF_PREFIX + name, None) or None

        if not get_conf("url"):
            return None
        return cls(
            spark,
            url=get_conf("url"),
            user=get_conf("user"),
            password=get_conf("password"),
            jdbc_class=get_conf("jdbcClass"),
            table_prefix=get_conf("tablePrefix") or "",
            max_connections=int(get_conf("maxConnections") or MAX_CONNECTIONS),
            batch_rows=int(get_conf("batchRows") or BATCH_ROWS),
            chunk_rows=int(get_conf("chunkRows") or CHUNK_ROWS),
        )

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> SqlStore:
        """Build a store backed by a Derby database in a local `folder`, run in the driver JVM.

        It needs no server, which suits experiments and tests, but no other process can access it.
        """
        location = FileSystemPath(spark, folder)
        if not runs_in_one_process(spark) or location.file_system.getScheme() != "file":
            raise ConfigurationError(
                f"an embedded SQL store needs a local session and folder; set {SQL_CONF_PREFIX}url"
            )
        path = location.hadoop_path.toUri().getPath()
        properties = spark._jvm.java.lang.System.getProperties()
        for name, value in {
            **_DERBY_SETTINGS,
            "derby.stream.error.file": f"{path}.log",
        }.items():
            properties.putIfAbsent(name, value)
        return cls(spark, f"jdbc:derby:{path};create=true")

    def exists(self, table: str) -> bool:
        """Return whether the table can be queried. Raise if the database is unreachable."""
        with self._connect() as connection:
            return connection.has_table(self._name(table))

    def table(self, table: str) -> SqlTable:
        """Return a table reference for pushing aggregations down to the database."""
        if not self.exists(table):
            raise MissingInputError(f"the SQL store has no table {self._name(table)}")
        with self._connect() as connection:
            names = connection.columns(self._name(table))
        return SqlTable(
            self, self._name(table), {name: self._quote(name) for name in names}
        )

    def read(self, table: str, period: DateRange | None = None) -> DataFrame:
        """Read a table, or its rows in `period`, partitioned into similarly sized time ranges."""
        sql_table = self.table(table)
        scope = (
            sql_table.quote(_build_period_predicate(_DATE_COLUMN, period))
            if period
            else "1 = 1"
        )
        predicates = self._time_ranges(
            sql_table, scope, _MIN_ROWS_PER_READER, self.max_connections
        )
        return self.fetch(sql_table.source, predicates)

    def fetch(self, source: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a table or aliased subquery, with one partition per predicate."""
        options = {
            **self._login(),
            "preferTimestampNTZ": "true",
            "fetchsize": str(self.batch_rows),
        }
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=options
        )

    def append(
        self,
        df: DataFrame,
        table: str,
        load_id: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        """Append rows to a table, creating it if missing.

        With a `load_id`, each chunk is recorded in the load ledger in the same transaction as its
        rows, and recorded chunks are skipped, making retries idempotent. Rows are assigned to
        chunks by a hash of `key` (all columns by default), which must not change between attempts.
        """
        if load_id is not None:
            self._create_ledger()
            if not self.exists(table):
                self._commit(self._forget_loads(table))
        self._publish(df, table, load_id=load_id, key=key)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Truncate a table and load `df`, preserving the table definition, indexes and grants."""
        statements = [f"TRUNCATE TABLE {self._name(table)}"]
        if self.exists(_LEDGER_TABLE):
            statements.append(self._forget_loads(table))
        self._publish(df, table, [statements])

    def replace_dates(
        self, df: DataFrame, table: str, dates: Collection[date | None]
    ) -> None:
        """Replace the rows for the given pickup `dates` with `df`, leaving other dates unchanged.

        Existing rows are deleted in transactions of about one chunk, or one hour of data if larger.
        """
        self._create(df, table)
        target = self.table(table)
        column = self._quote(_DATE_COLUMN)
        scopes = [f"{column} IS NULL"] if None in dates else []
        literals = [date_literal(day) for day in sorted(filter(None, dates))]
        for start in range(0, len(literals), _MAX_LIST_LENGTH):
            scopes.append(
                f"{column} IN ({', '.join(literals[start : start + _MAX_LIST_LENGTH])})"
            )
        delete_transactions = [
            [f"DELETE FROM {target.source} WHERE {predicate}"]
            for scope in scopes
            for predicate in self._time_ranges(target, scope, self.chunk_rows)
        ]
        self._publish(df, table, delete_transactions)

    def _publish(
        self,
        df: DataFrame,
        table: str,
        delete_transactions: Sequence[Sequence[str]] = (),
        load_id: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        """Run `delete_transactions` and insert `df`; the last one commits with the first chunk."""
        df = replace_non_finite_with_null(df)
        self._create(df, table)
        with Scratch(self.spark, "chunks") as scratch:
            chunks = self._open_chunks(df, table, load_id, key, scratch)
            if delete_transactions:
                for statements in delete_transactions[:-1]:
                    self._commit(*statements)
                self._send([_Chunk(chunks.pop(0).rows, delete_transactions[-1])], table)
            concurrency = min(self.max_connections, MAX_CONCURRENT_ACTIONS)
            for start in range(0, len(chunks), concurrency):
                self._send(chunks[start : start + concurrency], table)

    def _open_chunks(
        self,
        df: DataFrame,
        table: str,
        load_id: str | None,
        key: Sequence[str],
        scratch: Scratch,
    ) -> list[_Chunk]:
        """Return the chunks not yet in the ledger. A resumed load keeps its chunk count."""
        committed = self._entered_chunks(table, load_id) if load_id is not None else {}
        count = (
            max(committed.values(), default=0)
            or math.ceil(df.count() / self.chunk_rows)
            or 1
        )
        if len(committed) == count:
            logger.info(
                "load %s is already in %s; not appending it again", load_id, table
            )
            return []
        chunk_dfs = (
            _split_by_hash(df, count, key or df.columns, scratch)
            if count > 1
            else {0: df}
        )

        def build_ledger_sql(chunk_id: int) -> list[str]:
            values = ", ".join(
                map(text_literal, (f"{load_id} {chunk_id}/{count}", table))
            )
            return (
                [f"INSERT INTO {self._name(_LEDGER_TABLE)} VALUES ({values})"]
                if load_id
                else []
            )

        return [
            _Chunk(chunk_df, build_ledger_sql(i))
            for i, chunk_df in sorted(chunk_dfs.items())
            if i not in committed
        ]

    def _entered_chunks(self, table: str, load_id: str) -> dict[int, int]:
        """Map each committed chunk ID of a load to that load's total chunk count."""
        with self._connect() as connection:
            entries = connection.query(
                f"SELECT load_id FROM {self._name(_LEDGER_TABLE)} WHERE table_name ="
                f" {text_literal(table)} AND load_id LIKE {text_literal(load_id + '%')}"
            )
        pattern = re.compile(rf"{re.escape(load_id)}(?: (\d+)/(\d+))?")
        matches = filter(None, (pattern.fullmatch(entry) for (entry,) in entries))
        return {int(match[1] or 0): int(match[2] or 1) for match in matches}

    def _send(self, chunks: Sequence[_Chunk], table: str) -> None:
        """Write chunks concurrently. Staging tables are created and dropped while no write runs."""
        num_connections = self.max_connections // len(chunks)
        for _ in range(_MAX_STAGING_ATTEMPTS):
            with ExitStack() as stack:
                actions = []
                for chunk in chunks:
                    staging = stack.enter_context(self._staging_table(table))
                    self._create(chunk.rows, staging)
                    actions.append(
                        partial(
                            self._send_chunk, chunk, staging, table, num_connections
                        )
                    )
                results = run_concurrently(self.spark, actions)
            chunks = [
                chunk for chunk, committed in zip(chunks, results) if not committed
            ]
            if not chunks:
                return
        raise PublishError(
            f"{table} did not receive the rows sent in {_MAX_STAGING_ATTEMPTS} attempts"
        )

    def _send_chunk(
        self, chunk: _Chunk, staging: str, table: str, num_connections: int
    ) -> bool:
        """Stage a chunk, insert it into the target table and return whether it was committed."""
        sent_count = self._stage(chunk.rows.coalesce(num_connections), staging)
        columns = ", ".join(map(self._quote, chunk.rows.columns))
        insert_prefix = (
            f"INSERT INTO {self._name(table)} ({columns}) SELECT {columns} FROM "
        )
        with self._connect() as connection:
            for statement in chunk.statements:
                connection.execute(statement)
            inserted_count = connection.execute(insert_prefix + self._name(staging))
            if inserted_count == sent_count:
                connection.commit()
            else:
                logger.warning(
                    "%s: sent %d rows but %d arrived", table, sent_count, inserted_count
                )
        return inserted_count == sent_count

    def _stage(self, df: DataFrame, staging: str) -> int:
        """Write `df` to a staging table, one connection per partition, and return the row count."""
        observation = Observation()
        self._save(df.observe(observation, F.count("*").alias("n")), staging)
        return observation.get["n"]

    def _create(self, df: DataFrame, table: str) -> None:
        if not self.exists(table):
            self._save(create_empty_df(self.spark, df.schema), table)

    def _save(self, df: DataFrame, table: str) -> None:
        options = {**self._login(), "batchsize": str(self.batch_rows)}
        if run_date_columns := [
            name for name in df.columns if name in _RUN_DATE_COLUMNS
        ]:
            options["createTableColumnTypes"] = ", ".join(
                f"{name} VARCHAR(255)" for name in run_date_columns
            )
        df.write.jdbc(self.url, self._name(table), mode="append", properties=options)

    @contextmanager
    def _staging_table(self, table: str) -> Iterator[str]:
        staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
        try:
            yield staging
        finally:
            if self.exists(staging):
                self._commit(f"DROP TABLE {self._name(staging)}")

    def _create_ledger(self) -> None:
        if not self.exists(_LEDGER_TABLE):
            self._commit(
                f"CREATE TABLE {self._name(_LEDGER_TABLE)} (load_id VARCHAR(200) NOT NULL,"
                " table_name VARCHAR(200) NOT NULL, PRIMARY KEY (load_id, table_name))"
            )

    def _forget_loads(self, table: str) -> str:
        """Return the SQL that deletes the ledger entries of a truncated or dropped table."""
        return f"DELETE FROM {self._name(_LEDGER_TABLE)} WHERE table_name = {text_literal(table)}"

    def _time_ranges(
        self, table: SqlTable, scope: str, min_rows: int, max_ranges: float = math.inf
    ) -> list[str]:
        """Build predicates that split the rows matching `scope` into ranges of similar size.

        The database counts rows per date, and per hour for large dates. A fixed stride would
        cause skew: a single outlier date puts all other rows into the same range.
        """

        def count_rows_by(column: str, condition: str) -> list[tuple[str, int]]:
            with self._connect() as connection:
                rows = connection.query(
                    f"SELECT {column}, COUNT(*) FROM {table.source} WHERE {condition}"
                    f" AND {column} IS NOT NULL GROUP BY {column} ORDER BY {column}"
                )
            return [(value, int(count)) for value, count in rows]

        date_col = table.columns[_DATE_COLUMN]
        hour_col = table.columns.get(_HOUR_COLUMN)
        daily_counts = count_rows_by(date_col, scope)
        target_rows = max(
            sum(count for _, count in daily_counts) / max_ranges, min_rows
        )
        buckets = []
        for date_str, count in daily_counts:
            literal = date_literal(date.fromisoformat(date_str[:10]))
            hourly_counts = (
                count_rows_by(hour_col, f"{date_col} = {literal}")
                if hour_col and count > target_rows
                else []
            )
            buckets += [
                (
                    f"{date_col} < {literal} OR {date_col} = {literal} AND COALESCE({hour_col}, {hour}) < {hour}",
                    num_rows,
                )
                for hour, num_rows in hourly_counts
            ] or [(f"{date_col} < {literal}", count)]
        boundaries = _compute_range_boundaries(buckets, target_rows)
        if not boundaries:
            return [scope]
        ranges = [
            f"{boundaries[0]} OR {date_col} IS NULL",
            *(f"NOT ({start}) AND ({end})" for start, end in pairwise(boundaries)),
            f"NOT ({boundaries[-1]})",
        ]
        return [f"{scope} AND ({condition})" for condition in ranges]

    def _connect(self) -> AbstractContextManager[Connection]:
        return connect(self.spark, self.url, self._login())

    def _commit(self, *statements: str) -> None:
        with self._connect() as connection:
            for statement in statements:
                connection.execute(statement)
            connection.commit()

    def _login(self) -> dict[str, str]:
        options = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {name: value for name, value in options.items() if value}

    def _name(self, table: str) -> str:
        return self.table_prefix + table

    def _quote(self, column: str) -> str:
        return quote_column(self.spark, self.url, column)


@dataclass(frozen=True)
class SqlTable:
    """A reference to a database table or aliased subquery, with its quoted column names."""

    store: SqlStore
    source: str
    columns: Mapping[str, str]

    def per_date(
        self,
        measures: Mapping[str, str],
        period: DateRange | None = None,
        by: str = _DATE_COLUMN,
    ) -> DataFrame:
        """Aggregate in the database, grouping on the date of `by`, returned as `pickup_date`."""
        date_expr = by if by == _DATE_COLUMN else f"CAST({by} AS DATE)"
        select_list = ", ".join(
            f"{sql} AS c{i}" for i, sql in enumerate([date_expr, *measures.values()])
        )
        scope = (
            self.quote(_build_period_predicate(date_expr, period))
            if period
            else "1 = 1"
        )
        query = f"SELECT {self.quote(select_list)} FROM {self.source} WHERE {scope}"
        aggregated_df = self.store.fetch(
            f"({query} GROUP BY {self.quote(date_expr)}) per_date"
        )
        return aggregated_df.toDF(_DATE_COLUMN, *measures)

    def repeated(self, key: Sequence[str]) -> SqlTable:
        """Return a subquery that selects the duplicated values of `key`."""
        key_sql = self.quote(", ".join(key))
        query = f"SELECT {key_sql} FROM {self.source} GROUP BY {key_sql} HAVING COUNT(*) > 1"
        return replace(self, source=f"({query}) repeated")

    def quote(self, sql: str) -> str:
        """Quote this table's column names in `sql` for the database's dialect."""
        return re.sub(r"\w+", lambda match: self.columns.get(match[0], match[0]), sql)


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values, which SQL databases reject, with null."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: finite_or_null(name) for name in float_columns})


def _build_period_predicate(date_expr: str, period: DateRange) -> str:
    return f"{date_expr} BETWEEN {date_literal(period.first)} AND {date_literal(period.last)}"


def _split_by_hash(
    df: DataFrame, count: int, key: Sequence[str], scratch: Scratch
) -> dict[int, DataFrame]:
    """Hash-partition `df` on `key` into `count` materialized chunks, omitting empty ones."""
    output_dir = scratch.location("rows")
    reader = df.sparkSession.read.schema(df.schema)
    chunked_df = df.withColumn(
        "_chunk", F.pmod(F.xxhash64(*key), F.lit(count)).cast("int")
    )
    chunked_df.repartitionById(count, "_chunk").write.partitionBy("_chunk").parquet(
        output_dir.uri
    )
    names = (name for name in output_dir.children() if name.startswith("_chunk="))
    return {
        int(name.partition("=")[2]): reader.parquet((output_dir / name).literal)
        for name in names
    }


def _compute_range_boundaries(
    buckets: Sequence[tuple[str, int]], target_rows: float
) -> list[str]:
    """Return the bucket predicates that mark the start of each range after the first."""
    boundaries, rows_in_range = [], 0
    for predicate, count in buckets:
        if rows_in_range >= target_rows:
            boundaries.append(predicate)
            rows_in_range = 0
        rows_in_range += count
    return boundaries
