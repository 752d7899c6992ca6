"""Standardize the column names and types of raw records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from tripmill.functions.columns import quoted
from tripmill.operators.relational import union_all
from tripmill.schema import INTEGER_RAW_COLUMNS, RAW_TYPES, SOURCE_FILE, STANDARD_NAMES
from tripmill.sources.raw import conform_to_schema


def _normalized_column_expr(field: StructField) -> str:
    name = field.name
    if name not in RAW_TYPES:
        return quoted(name)
    if name in INTEGER_RAW_COLUMNS:
        numeric_expr = (
            name
            if isinstance(field.dataType, NumericType)
            else f"try_cast({name} AS double)"
        )
        cast_expr = f"try_cast({numeric_expr} AS int)"
    else:
        cast_expr = f"try_cast({name} AS {RAW_TYPES[name]})"
    return f"{cast_expr} AS {STANDARD_NAMES.get(name, name)}"


def normalize(raw: DataFrame, keep_source_file: bool = False) -> DataFrame:
    """Rename the meter columns and truncate the five code columns to 32-bit integers.

    A code that cannot be cast (NaN, infinite, out of range) becomes null instead of failing
    the job. Columns outside the schema pass through. `source_file` is dropped by default, so
    that a record appearing in two files can still be deduplicated.
    """
    raw = conform_to_schema(raw)
    fields = [
        field for field in raw.schema if keep_source_file or field.name != SOURCE_FILE
    ]
    return raw.selectExpr(*map(_normalized_column_expr, fields))


def normalize_and_union(raw_batches: Iterable[DataFrame]) -> DataFrame:
    """Normalize and union batches with different schemas, filling missing columns with null."""
    return union_all(map(normalize, raw_batches))
