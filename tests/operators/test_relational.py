"""Tests for null-safe joins, duplicate counting and exact quantiles."""

import math
import random

from pyspark.sql import functions as F

from tests.builders import NAN, make_df
from tests.compare import collect_sorted_values
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.relational import (
    broadcast_if_small,
    count_copies,
    expand_copies,
    null_safe_join,
)


def test_null_safe_join_matches_null_nan_and_signed_zero(spark):
    schema = {"key": "double", "tag": "int"}
    left_df = make_df(
        spark,
        [{"key": key, "tag": i} for i, key in enumerate([None, NAN, -0.0, 1.0])],
        schema,
    )
    right_df = make_df(
        spark, [{"key": key} for key in (None, NAN, 0.0)], {"key": "double"}
    )
    assert collect_sorted_values(
        null_safe_join(left_df, right_df, ["key"], "inner"), "tag"
    ) == [0, 1, 2]


def test_only_small_tables_are_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for num_rows, expect_broadcast in ((1000, True), (10**7, False)):
        session.range(10**9).join(
            broadcast_if_small(session.range(num_rows)), "id"
        ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast


def test_expand_copies_spreads_large_counts_across_partitions(spark):
    counts = [
        {"id": 1, "copies": 80_001},
        {"id": 2, "copies": 1},
        {"id": 3, "copies": 0},
    ]
    expanded_df = expand_copies(
        make_df(spark, counts, {"id": "int", "copies": "bigint"})
    )
    assert collect_sorted_values(count_copies(expanded_df), "id", "copies") == [
        (1, 80_001),
        (2, 1),
    ]
    assert expanded_df.select(F.spark_partition_id()).distinct().count() > 1


def test_exact_quantiles_match_nearest_rank_method(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(-5, 9) for _ in range(size)]
        for size in (1, 2, 3, 10, 40, 101)
    }
    rows = [
        {"size": size, "x": x}
        for size, values in groups.items()
        for x in [*values, None]
    ]
    percentiles = {"q25": 25, "q50": 50, "q90": 90}
    df = make_df(spark, rows, {"size": "int", "x": "int"})
    quantiles_df = exact_quantiles(df, ["size"], "x", percentiles)
    assert collect_sorted_values(quantiles_df, "value_count", *percentiles) == [
        (
            size,
            *(
                sorted(values)[math.ceil(size * pct / 100) - 1]
                for pct in percentiles.values()
            ),
        )
        for size, values in groups.items()
    ]
