"""Numeric expressions with well-defined handling of nulls, NaN and infinities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.columns import ColumnOrName, as_column


def is_finite(col: ColumnOrName) -> Column:
    """Check whether a value is neither NaN nor infinite; null for null input."""
    return F.abs(col) < float("inf")


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(col), as_column(col))


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(col), as_column(col))


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))


def sum_skipping_nan(col: ColumnOrName) -> Column:
    """Sum a column, ignoring nulls and NaN and returning 0 if no values remain."""
    return sum_or_zero(nan_to_null(col))


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half away from zero; null on NaN or overflow.

    trunc(2x) - trunc(x) is exact in binary and avoids a decimal conversion per value.
    """
    scaled = as_column(amount) * 100
    return (scaled * 2).try_cast("bigint") - scaled.try_cast("bigint")


def floor_div(col: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = as_column(col)
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator * 100`, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator) * 100, F.lit(0.0))
