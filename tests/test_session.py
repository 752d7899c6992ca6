"""Tests that per-job config overrides do not modify the shared session."""

from tripmill.session import shuffle_partitions, with_max_shuffle_partitions


def test_shuffle_partition_cap_applies_to_cloned_session_with_inherited_config(spark):
    shared_session = spark.newSession()
    shared_session.conf.set("spark.sql.shuffle.partitions", "500")
    shared_session.conf.set("spark.tripmill.tableFormat", "orc")
    df = with_max_shuffle_partitions(shared_session.range(10), at_most=3)
    assert (
        shuffle_partitions(shared_session),
        shuffle_partitions(df.sparkSession),
    ) == (500, 3)
    assert df.sparkSession.conf.get("spark.tripmill.tableFormat") == "orc"
    assert df.count() == 10
    assert shared_session.catalog.listTables("global_temp") == []
