"""Tests that scratch data lives in the shared checkpoint directory and cleanup deletes only it."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tripmill.errors import ConfigurationError
from tripmill.scratch import Scratch, shared_folder
from tripmill.session import run_concurrently


def test_materialized_rows_are_read_from_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with Scratch(spark, "test") as scratch:
        materialized, metrics = scratch.keep_measured(spark.range(5), total=F.sum("id"))
        assert metrics == {"total": 10}
        assert materialized.inputFiles()
        assert all(checkpoint_dir in path for path in materialized.inputFiles())


def test_context_exit_removes_only_its_own_dir(spark):
    other_scratch = Scratch(spark, "test")
    with pytest.raises(KeyError), Scratch(spark, "test") as scratch:
        scratch.keep(spark.range(1))
        raise KeyError
    assert not Path(scratch.path("")).exists()
    assert Path(other_scratch.path("")).exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_without_checkpoint_dir_creates_temp_dir_once(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert shared_folder(session).uri == shared_folder(session).uri
    assert [str(path) for path in tmp_path.iterdir()] == checkpoint_dirs[1:]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(9).count())]
        )
    assert finished == [9]
