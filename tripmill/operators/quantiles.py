"""Exact per-group quantiles computed from a histogram.

The p% quantile is the smallest value with at least p% of the group at or below it, so the 50%
quantile is the lower median.

Rows are pre-aggregated by value, so each group needs one row per distinct value regardless of
its trip count. This suits discrete values, such as cents or whole seconds; for continuous
values use an approximate quantile sketch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import alias_columns


def summarize_histogram(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate a histogram of (`group_cols`, `value_col`, `frequency`) to one row per group.

    The result has `value_count`, a column for each entry of `percentiles`, and any additional
    aggregates in `measures`.
    """
    columns = {**_quantile_aggregates(value_col, percentiles), **(measures or {})}
    return (
        _with_cumulative_frequency(histogram, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(*alias_columns(columns))
    )


def with_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Like `summarize_histogram`, but add the columns to every row of each group."""
    window = Window.partitionBy(*group_cols)
    columns = {
        name: column.over(window)
        for name, column in _quantile_aggregates(value_col, percentiles).items()
    }
    return _with_cumulative_frequency(histogram, group_cols, value_col).select(
        *histogram.columns, *alias_columns(columns)
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the non-null `value_count` and the quantiles named in `percentiles` per group."""
    histogram = df.groupBy(*group_cols, value_col).agg(
        F.count(value_col).alias("frequency")
    )
    return summarize_histogram(histogram, group_cols, value_col, percentiles)


def _with_cumulative_frequency(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_at_or_below": F.sum("frequency").over(cumulative_window),
            "_size": F.sum("frequency").over(full_window),
        }
    )


def _quantile_aggregates(
    value_col: str, percentiles: Mapping[str, int]
) -> dict[str, Column]:
    """Build the count and quantile aggregate expressions for a cumulative histogram."""
    quantiles = {
        name: F.expr(f"min(if(_at_or_below * 100 >= _size * {pct}, {value_col}, NULL))")
        for name, pct in percentiles.items()
    }
    return {"value_count": F.sum("frequency"), **quantiles}
