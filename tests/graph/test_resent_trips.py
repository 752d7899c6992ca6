"""Test resent-trip clustering against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.builders import BASE_TIME, make_df, make_raw_record
from tests.compare import assert_same_rows, query_trip_stages, collect_sorted_values
from tripmill.graph.components import connected_components
from tripmill.graph.queries import resent_trip_clusters
from tripmill.graph.resent_trips import RIDE_KEY
from tripmill.scratch import Scratch

MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)


def brute_force_clusters(trips):
    times_by_ride = defaultdict(list)
    for trip in trips:
        times = trip["pickup_datetime"], trip["dropoff_datetime"]
        times_by_ride[tuple(trip[name] for name in RIDE_KEY)].append(times)
    for ride_key, unvisited in times_by_ride.items():
        while unvisited:
            cluster = [unvisited.pop()]
            for x, y in cluster:
                neighbors = [
                    (a, b)
                    for a, b in unvisited
                    if max(abs(a - x), abs(b - y)) <= MINUTE
                ]
                unvisited = [times for times in unvisited if times not in neighbors]
                cluster += neighbors
            if len(cluster) > 1:
                yield {
                    **dict(zip(RIDE_KEY, ride_key)),
                    **dict(zip(("first_pickup", "first_dropoff"), min(cluster))),
                    "last_pickup": max(cluster)[0],
                    "trip_count": len(cluster),
                }


def make_shifted_record(start, pickup_shift, dropoff_shift, **overrides):
    dropoff = start + timedelta(hours=1) + dropoff_shift
    return make_raw_record(
        start + pickup_shift, tpep_dropoff_datetime=dropoff, **overrides
    )


@pytest.fixture
def scattered_dir(make_data_dir):
    """Write near-duplicate trips about a minute apart, many a microsecond from the threshold."""
    rng = random.Random(5)

    def random_shift():
        return timedelta(seconds=20 * rng.randint(-9, 9)) + MICROSECOND * rng.choice(
            [-1, 0, 1, 9000]
        )

    return make_data_dir(
        make_shifted_record(
            start,
            random_shift(),
            random_shift(),
            fare_amount=float(ride_index),
            vendorid=vendor,
        )
        for start, vendor in [(BASE_TIME, 1), (datetime(1970, 1, 1), None)]
        for ride_index in range(150)
        for _ in range(rng.randint(1, 16))
    )


@pytest.mark.parametrize(
    "tables", ["scattered_dir", "awkward_dir", "empty_dir", "sample_dir"]
)
def test_clusters_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = list(brute_force_clusters(query_trip_stages(data_dir)))
    assert_same_rows(resent_trip_clusters(spark, data_dir), expected)


def test_ignores_exact_duplicates_but_clusters_trips_with_different_tips(
    spark, make_data_dir
):
    records = [make_raw_record(pu=7)] * 3 + [
        make_raw_record(tip_amount=tip) for tip in (1.0, 1.0, 2.0)
    ]
    clusters_df = resent_trip_clusters(spark, make_data_dir(records))
    assert collect_sorted_values(clusters_df, "pu_location_id", "trip_count") == [
        (161, 2)
    ]


def test_long_chain_converges_to_one_component_in_few_iterations(spark, monkeypatch):
    pairs = [(n, n + 1) for n in range(2000)] + [(-1, -2)]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in pairs], {"a": "bigint", "b": "bigint"}
    )
    with Scratch(spark, "test") as scratch:
        original_keep, checkpoints = scratch.keep, []
        monkeypatch.setattr(
            scratch, "keep", lambda df: checkpoints.append(df) or original_keep(df)
        )
        sizes_df = connected_components(edges_df, scratch).groupBy("component").count()
        assert collect_sorted_values(sizes_df, "count") == [2, 2001]
    assert len(checkpoints) < 60
