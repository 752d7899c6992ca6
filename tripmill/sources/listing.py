"""List the objects in storage containers as a DataFrame, without reading their contents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.filesystem import FileSystemPath
from tripmill.frames import create_empty_df
from tripmill.operators.relational import union_all

LISTING_SCHEMA = "object_name string, container_name string, size_bytes bigint, modified_at timestamp_ntz"


def list_objects(spark: SparkSession, containers: Mapping[str, str]) -> DataFrame:
    """Return one row per data file under each container's folder, with its UTC modification time.

    Missing folders are skipped. Spark's file index omits empty files and files whose names
    start with `_` or `.`; use the object store's own inventory if you need those.
    """
    listings = [create_empty_df(spark, LISTING_SCHEMA)]
    for name, folder in containers.items():
        root = FileSystemPath(spark, folder)
        if not root.exists():
            continue
        prefix = (
            root.file_system.makeQualified(root.hadoop_path).toString().rstrip("/")
            + "/"
        )
        files_df = spark.read.load(
            root.literal, format="binaryFile", recursiveFileLookup=True
        )
        modified_at = F.convert_timezone(None, F.lit("UTC"), "modificationTime")
        listings.append(
            files_df.select(
                F.substr("path", F.lit(len(prefix) + 1)).alias("object_name"),
                F.lit(name).alias("container_name"),
                F.col("length").alias("size_bytes"),
                modified_at.alias("modified_at"),
            )
        )
    return union_all(listings)
