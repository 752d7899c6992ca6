"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_tables, write_empty_tables
from tests.builders import ZONES_SCHEMA, write_table, make_zone_rows
from tripmill.session import local_session
from tripmill.sinks.sql_store import SqlStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with task retries and a DST time zone to expose time zone bugs."""
    cores = min(os.cpu_count(), 8)
    spark_conf = {
        "spark.master": f"local[{cores},2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = local_session(cores, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, which holds about 30,000 raw trips."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a data directory of small edge-case tables."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory whose tables are empty except for the zone lookup."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def make_data_dir(tmp_path):
    """Return a factory that writes raw records and a zone lookup to a new data directory."""

    def make(records, boroughs=None, resent=()):
        data_dir = tmp_path / f"data-{len(list(tmp_path.iterdir()))}"
        write_table(data_dir / "raw_trips.parquet", records)
        write_table(data_dir / "raw_trips_resent.parquet", resent)
        write_table(
            data_dir / "zone_lookup.parquet",
            make_zone_rows(boroughs or {}),
            ZONES_SCHEMA,
        )
        return str(data_dir)

    return make


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty SQL store embedded in the test process."""
    return SqlStore.embedded(spark, str(tmp_path / "sql"))
