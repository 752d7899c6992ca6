"""Discover the named queries and the equivalent SQL used to cross-check them.

A named query is a public function `(spark, data_dir) -> DataFrame` in a package's `queries`
module. If it can be expressed in plain SQL, `sql/<name>.sql` next to that module holds the
DuckDB equivalent. The tests compare the two; the library itself never runs that SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "operators",
    "plans",
    "quality",
    "analytics",
    "graph",
    "models",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries keyed by name, in package order."""
    queries = {}
    for package in _PACKAGES:
        module = import_module(f"tripmill.{package}.queries")
        for name, member in vars(module).items():
            is_local_func = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_local_func and not name.startswith("_"):
                queries[name] = member
    return queries


def get_crosscheck_sql(query: Query) -> str | None:
    """Return the DuckDB equivalent of `query`, if any. It expects views named after the tables."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return with_trip_stages(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_trip_stages(statement: str) -> str:
    """Prepend the shared CTEs (`normalized`, `trips`, `zone_hour`, ...) to a DuckDB query."""
    stages_file = resources.files("tripmill.operators") / "sql" / "trip_stages.sql"
    return f"{stages_file.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
