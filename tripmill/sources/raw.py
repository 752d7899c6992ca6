"""Read raw trip records using the declared schema, in batch or as a stream."""

from __future__ import annotations

from collections import Counter

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.errors import MissingInputError, SchemaError
from tripmill.functions.columns import quoted
from tripmill.functions.paths import source_name_from_uri
from tripmill.schema import OPTIONAL_RAW_COLUMNS, RAW_SCHEMA, RAW_TYPES, SOURCE_FILE
from tripmill.session import read_with_small_splits

# Spark's hidden metadata column containing the URI of each row's source file.
FILE_URI = "_metadata.file_path"

# Write options for raw records. A row group is the smallest unit a task can read, and one of the
# default size holds more records than a task can deduplicate in memory.
RAW_WRITE_OPTIONS = {"parquet.block.size": str(32 * 2**20)}

_NO_DATA_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_parquet(
    spark: SparkSession, path: str, merge_schemas: bool = False, recursive: bool = False
) -> DataFrame:
    """Read a Parquet file, folder or glob; raise `MissingInputError` if no data is found.

    The schema is inferred from one file, or merged across all files if `merge_schemas` is set.
    """
    try:
        return spark.read.parquet(
            path, mergeSchema=merge_schemas, recursiveFileLookup=recursive
        )
    except AnalysisException as error:
        if error.getCondition() in _NO_DATA_ERROR_CLASSES:
            raise MissingInputError(f"no Parquet data at {path}") from error
        raise
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            raise SchemaError(
                f"the files at {path} differ in their column types"
            ) from error
        raise


def read_records(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    """Like `read_parquet`, with input splits small enough for a task to group or sort in memory."""
    return read_with_small_splits(
        spark, lambda session: read_parquet(session, path, **options)
    )


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names; raise `SchemaError` if this results in duplicates."""
    names = [name.lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(f"columns occur more than once: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(raw_df: DataFrame) -> DataFrame:
    """Align raw data with the declared schema without changing its values or types.

    Column names are lowercased, and declared columns come before undeclared ones. Missing
    optional columns are filled with null; missing required columns raise `SchemaError`.
    """
    raw_df = lower_case_columns(raw_df)
    columns = raw_df.columns
    missing = [
        name for name in RAW_TYPES if name not in (*columns, *OPTIONAL_RAW_COLUMNS)
    ]
    if missing:
        raise SchemaError(f"required columns are missing: {', '.join(missing)}")
    declared_exprs = [
        name if name in columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in RAW_TYPES.items()
    ]
    return raw_df.selectExpr(
        *declared_exprs, *(quoted(name) for name in columns if name not in RAW_TYPES)
    )


def cast_to_declared_types(raw_df: DataFrame) -> DataFrame:
    """Conform raw data and cast its columns to the declared types, as streaming reads require."""
    casts = {
        name: F.expr(f"try_cast({name} AS {dtype})")
        for name, dtype in RAW_TYPES.items()
    }
    return conform_to_schema(raw_df).withColumns(casts)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read raw data and conform it to the declared schema. Column types must match across files."""
    return conform_to_schema(read_records(spark, path, merge_schemas=True))


def has_source_file(df: DataFrame) -> bool:
    """Return whether `df` has a `source_file` column, ignoring case."""
    return SOURCE_FILE in map(str.lower, df.columns)


def read_with_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Read raw data as is, deriving `source_file` from the file name if the column is missing."""

    def read(session: SparkSession) -> DataFrame:
        df = read_parquet(session, path, merge_schemas=True)
        if has_source_file(df):
            return df
        return df.withColumn(SOURCE_FILE, source_name_from_uri(FILE_URI))

    return read_with_small_splits(spark, read)


def stream_raw(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw files that arrive in `folder` or its subfolders, using the declared schema."""

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(f"{RAW_SCHEMA}, {SOURCE_FILE} string")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = reader.parquet(folder, recursiveFileLookup=True)
        return df.withColumn(
            SOURCE_FILE, F.coalesce(SOURCE_FILE, source_name_from_uri(FILE_URI))
        )

    return read_with_small_splits(spark, read_stream)
