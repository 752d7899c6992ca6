"""Run JDBC statements that Spark's reader and writer cannot. Not used to transfer trip data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# SQLSTATE classes for a statement that references a missing object.
_MISSING_OBJECT_SQL_STATES = ("42", "S0")


class Connection:
    """A JDBC connection to the database. Changes must be committed explicitly."""

    def __init__(self, connection: JavaObject) -> None:
        self._connection = connection

    def execute(self, statement: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._connection.createStatement().executeLargeUpdate(statement)

    def query(self, statement: str) -> list[list[str]]:
        """Run a query and return its rows as lists of strings. Intended for small result sets."""
        result_set = self._connection.createStatement().executeQuery(statement)
        column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
        rows = []
        while result_set.next():
            rows.append([result_set.getString(index) for index in column_indexes])
        return rows

    def columns(self, table: str) -> list[str]:
        """Return the table's column names."""
        schema_query = f"SELECT * FROM {table} WHERE 1 = 0"
        metadata = (
            self._connection.createStatement().executeQuery(schema_query).getMetaData()
        )
        return [metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())]

    def has_table(self, name: str) -> bool:
        """Return whether the named table can be queried."""
        try:
            self.query(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if (error.java_exception.getSQLState() or "").startswith(
                _MISSING_OBJECT_SQL_STATES
            ):
                return False
            raise
        return True

    def commit(self) -> None:
        """Commit the current transaction."""
        self._connection.commit()


@contextmanager
def connect(
    spark: SparkSession, url: str, login: Mapping[str, str]
) -> Iterator[Connection]:
    """Connect using Spark's JDBC login options. Uncommitted changes are rolled back on exit."""
    jvm = spark._jvm
    if driver_class := login.get("driver"):
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            driver_class
        )
    user = login.get("user")
    password = login.get("password")
    connection = jvm.java.sql.DriverManager.getConnection(url, user, password)
    connection.setAutoCommit(False)
    try:
        yield Connection(connection)
    finally:
        connection.rollback()
        connection.close()


def quote_column(spark: SparkSession, url: str, name: str) -> str:
    """Quote a column name with the JDBC dialect for `url`, as Spark does when creating a table."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(
        name
    )


def text_literal(value: str) -> str:
    """Escape and quote a string as an SQL literal."""
    return "'" + value.replace("'", "''") + "'"


def date_literal(day: date) -> str:
    """Format a date literal in JDBC escape syntax, which is portable across databases."""
    return f"{{d '{day.isoformat()}'}}"
