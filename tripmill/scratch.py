"""Scratch directories and intermediate tables in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet rather than cached on executors: they survive
executor loss, and the planner sees their actual size when it chooses a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripmill.errors import ConfigurationError
from tripmill.filesystem import FileSystemPath
from tripmill.session import runs_in_one_process

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> FileSystemPath:
    """The folder named by `spark.checkpoint.dir`. Only a one-process session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not runs_in_one_process(spark):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return FileSystemPath(spark, checkpoint_dir)


class Scratch:
    """A uniquely named temporary directory.

    It is created in the checkpoint directory, or as a hidden subdirectory of `inside` if given.
    It is deleted on application exit, or at the end of the block when used as a context manager.
    """

    def __init__(
        self, spark: SparkSession, label: str, inside: FileSystemPath | None = None
    ) -> None:
        self.spark = spark
        self.name = f"{'_' if inside else ''}tripmill-{label}-{uuid.uuid4().hex}"
        self._folder = (inside or shared_folder(spark)) / self.name
        self._folder.make_folder()
        self._folder.file_system.deleteOnExit(self._folder.hadoop_path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._folder.file_system.delete(self._folder.hadoop_path, True)
        self.outlive_application()

    def outlive_application(self) -> None:
        """Cancel deletion on application exit so a later run can resume from the directory."""
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path)

    def location(self, name: str) -> FileSystemPath:
        """Return the path of `name` inside the directory."""
        return self._folder / name

    def path(self, name: str) -> str:
        """Return the URI of `name` inside the directory."""
        return self.location(name).uri

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back, truncating its lineage."""
        table_path = self._folder / uuid.uuid4().hex
        df.write.parquet(table_path.uri)
        return self.spark.read.schema(df.schema).parquet(table_path.literal)

    def keep_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `df` like `keep`, and also return the metrics observed during the write."""
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        return self.keep(df.observe(observation, *metric_exprs)), observation.get


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in a scratch directory; the result is readable until the application exits."""
    return Scratch(df.sparkSession, label).keep(df)
