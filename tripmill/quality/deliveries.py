"""Pre-load checks on raw deliveries: schema conformance, column profiles and late-arriving rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripmill.functions.columns import explode_rows, alias_columns, quoted
from tripmill.functions.numbers import nan_to_null, sum_or_zero
from tripmill.functions.paths import file_run_date
from tripmill.functions.wallclock import month_start
from tripmill.operators.relational import count_copies, window_partitioned_by, union_all
from tripmill.schema import (
    INTEGER_RAW_COLUMNS,
    OPTIONAL_RAW_COLUMNS,
    RAW_TYPES,
    SOURCE_FILE,
)
from tripmill.sources.raw import lower_case_columns


def check_schemas(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each delivery, read with its own schema, against the declared schema.

    For columns that are cast to integers, `truncated_values` counts the values that would lose
    their fractional part and `lost_values` counts those that would become null.
    """
    return union_all(_check_schema(name, df) for name, df in deliveries.items())


def _check_schema(table_name: str, df: DataFrame) -> DataFrame:
    df = lower_case_columns(df).drop(SOURCE_FILE)
    actual_types = dict(df.dtypes)
    count_exprs = {}
    for name in actual_types.keys() & INTEGER_RAW_COLUMNS:
        double_value = F.col(name).try_cast("double")
        int_value = double_value.try_cast("int")
        count_exprs[f"truncated_{name}"] = F.count_if(int_value != double_value)
        count_exprs[f"lost_{name}"] = F.count(name) - F.count(int_value)

    def get_count_or_null(name: str) -> Column:
        return F.col(name) if name in count_exprs else F.lit(None).cast("bigint")

    report = explode_rows(
        {
            "table_name": table_name,
            "column_name": name,
            "status": _column_status(name, actual_types.get(name)),
            "truncated_values": get_count_or_null(f"truncated_{name}"),
            "lost_values": get_count_or_null(f"lost_{name}"),
        }
        for name in {**RAW_TYPES, **actual_types}
    )
    return df.agg(F.count("*"), *alias_columns(count_exprs)).select(report)


def _column_status(name: str, actual_type: str | None) -> str:
    if name not in RAW_TYPES:
        return "unknown"
    if actual_type is None:
        return (
            "missing_optional" if name in OPTIONAL_RAW_COLUMNS else "missing_required"
        )
    return "ok" if actual_type == RAW_TYPES[name] else "type_differs"


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null counts and exact distinct counts per file and column.

    Numeric columns also get NaN and negative counts, min and max. Columns of the same type are
    unpivoted together and all statistics derive from their value counts, so each is read once.
    """
    columns_by_type = defaultdict(list)
    for field in raw_df.drop(SOURCE_FILE).schema:
        columns_by_type[field.dataType].append(quoted(field.name))
    return union_all(
        _profile(raw_df, columns, isinstance(dtype, NumericType))
        for dtype, columns in columns_by_type.items()
    )


def _profile(raw_df: DataFrame, columns: list[str], is_numeric: bool) -> DataFrame:
    value, frequency = F.col("value"), F.col("copies")
    agg_exprs = {
        "row_count": F.sum(frequency),
        "null_count": sum_or_zero(F.when(value.isNull(), frequency)),
        "distinct_count": F.count(value),
    }
    if is_numeric:
        double_value = value.cast("double")
        agg_exprs |= {
            "nan_count": sum_or_zero(F.when(F.isnan(double_value), frequency)),
            "negative_count": sum_or_zero(F.when(double_value < 0, frequency)),
            "min_value": F.min(nan_to_null(double_value)),
            "max_value": F.max(nan_to_null(double_value)),
        }
    unpivoted_df = raw_df.unpivot(SOURCE_FILE, columns, "column_name", "value")
    return (
        count_copies(unpivoted_df)
        .groupBy(SOURCE_FILE, "column_name")
        .agg(*alias_columns(agg_exprs))
    )


def count_late_rows(raw_df: DataFrame) -> DataFrame:
    """Count rows per file and `months_late`, and how many of them also appear in another file.

    A negative `months_late` means rows dated after the file's month. Duplicates are aggregated
    per file first, so each window partition in the cross-file check holds one row per file.
    """
    record_columns = [quoted(name) for name in raw_df.columns if name != SOURCE_FILE]
    is_in_multiple_files = F.count("*").over(window_partitioned_by(*record_columns)) > 1
    monthly_counts = (
        count_copies(raw_df)
        .withColumn("shared_copies", F.when(is_in_multiple_files, F.col("copies")))
        .groupBy(SOURCE_FILE, month_start("tpep_pickup_datetime").alias("pickup_month"))
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("shared_copies").alias("shared_copies"),
        )
    )
    months_late = _month_number(file_run_date(SOURCE_FILE)) - _month_number(
        F.col("pickup_month")
    )
    return monthly_counts.groupBy(SOURCE_FILE, months_late.alias("months_late")).agg(
        F.sum("copies").alias("row_count"),
        sum_or_zero("shared_copies").alias("also_elsewhere"),
    )


def _month_number(date_column: Column) -> Column:
    return F.year(date_column) * 12 + F.month(date_column)
