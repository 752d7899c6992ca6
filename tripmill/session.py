"""Build Spark sessions and run Spark actions concurrently."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Static settings, fixed at session startup. Backfills and streams run the same plans repeatedly,
# and use more of them than the codegen cache holds by default.
_START_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# A task groups or sorts its input in memory, where records are ten times as large as in Parquet;
# larger splits would spill to disk.
MAX_RECORD_SPLIT = "32m"

# Defaults that apply unless the application's configuration overrides them.
DEFAULT_SETTINGS = {
    _SPLIT_SETTING: MAX_RECORD_SPLIT,
    "spark.sql.session.timeZone": "UTC",
}

MAX_CONCURRENT_ACTIONS = 8

_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16


def build_session(
    app_name: str = "tripmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; the master comes from `spark-submit`."""
    options = {**_START_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if name not in options and not submitted_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for local mode, where opening files and listing directories is cheap."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        _SHUFFLE_SETTING: str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return build_session(settings={**local_settings, **(settings or {})})


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_SETTING))


def with_max_shuffle_partitions(df: DataFrame, at_most: int) -> DataFrame:
    """Rebind a batch or streaming `df` to a cloned session with up to `at_most` shuffle partitions.

    The original session is not modified, so jobs that share it are not affected.
    """
    spark = df.sparkSession
    num_partitions = min(shuffle_partitions(spark), at_most)
    return _rebind_to_session(
        df, _clone_session_with_conf(spark, _SHUFFLE_SETTING, num_partitions)
    )


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Rebind `df` to a cloned session with concurrent output file writers enabled.

    By default a task buffers all its rows in memory to sort them by output partition. Here it keeps
    one file open per partition, and sorts only the rows remaining once `_MAX_OPEN_FILES` are open.
    """
    return _rebind_to_session(
        df,
        _clone_session_with_conf(df.sparkSession, _OPEN_FILES_SETTING, _MAX_OPEN_FILES),
    )


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run a batch or streaming `read_fn` with input splits capped at `MAX_RECORD_SPLIT`.

    By default the split size grows with the input up to 128 MB, which is over a gigabyte of
    records in memory. The session that opens the files determines the split size, so `read_fn`
    gets a cloned session. The result is rebound to `spark`, whose other reads are not affected.
    Hidden metadata columns are preserved only if `read_fn` selects them.
    """
    if _parse_size_bytes(spark.conf.get(_SPLIT_SETTING)) <= _parse_size_bytes(
        MAX_RECORD_SPLIT
    ):
        return read_fn(spark)
    return _rebind_to_session(
        read_fn(_clone_session_with_conf(spark, _SPLIT_SETTING, MAX_RECORD_SPLIT)),
        spark,
    )


def _parse_size_bytes(size: str) -> int:
    number, unit = re.search(r"(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _clone_session_with_conf(
    spark: SparkSession, conf_key: str, conf_value: str | int
) -> SparkSession:
    cloned_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # A builder can leave application-level settings in a session; these cannot be set at runtime.
        with suppress(AnalysisException):
            cloned_session.conf.set(name, value)
    cloned_session.conf.set(conf_key, conf_value)
    return cloned_session


def _rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    view_name = f"tripmill_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
