"""Helpers for composing columns and conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a `Column`; return a `Column` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are safe in expressions."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def added(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise, from left to right."""
    return reduce(operator.add, columns)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Generate one output row per mapping. Values can be columns or literals."""
    structs = [
        F.struct(*(F.lit(v).alias(name) for name, v in row.items())) for row in rows
    ]
    return F.inline(F.array(*structs))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their mode, breaking ties by the smallest value."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))
