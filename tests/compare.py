"""Collect results from Spark and DuckDB and compare them, ignoring row order."""

import math
from pathlib import Path

import duckdb

from tripmill.catalog import with_trip_stages


def collect_rows(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df, *columns):
    """Collect the given columns as sorted tuples (scalars for a single column), nulls first."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return rows if len(columns) > 1 else [row[0] for row in rows]


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the Parquet tables in `data_dir` and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        relation = connection.sql(statement)
        columns = relation.columns
        return [dict(zip(columns, row)) for row in relation.fetchall()]


def query_trip_stages(data_dir, statement="SELECT * FROM trips"):
    """Run a DuckDB query against the shared trip stages, returning all trips by default."""
    return run_sql(data_dir, with_trip_stages(statement))


def _sort_key(values):
    """Return a sort key that tolerates nulls, NaN and floating-point rounding error."""

    def value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.8g}"))
        return (0, 0) if value is None else (1, value)

    return [value_key(value) for value in values]


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or row lists match in any order, including duplicates."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = expected if isinstance(expected, list) else collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"{list(actual[0])} != {list(expected[0])}"
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=float_columns.__contains__)

    def sort_rows(rows):
        return sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        mismatched_columns = [
            name for name in columns if not _values_equal(left[name], right[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\nfound    {left}\nexpected {right}"


def get_parquet_mtimes(root_dir):
    """Map each Parquet part file under `root_dir` to its mtime, to detect what a job modified."""
    return {
        path: path.stat().st_mtime_ns for path in Path(root_dir).rglob("part-*.parquet")
    }
