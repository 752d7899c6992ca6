"""Test PageRank, travel times and community detection against reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from statistics import median_low

import numpy as np
import pytest

from tests.builders import NAN, offset_time, make_raw_record
from tests.compare import (
    assert_same_rows,
    collect_rows,
    query_trip_stages,
    collect_sorted_values,
)
from tripmill.graph.queries import airport_travel_times, zone_communities, zone_pagerank
from tripmill.schema import AIRPORT_ZONES

DATA_DIR_FIXTURES = ["districts_dir", "awkward_dir", "empty_dir", "sample_dir"]


def make_route_records(pu, do, count=2, minutes=30):
    return [
        make_raw_record(offset_time(hours=n), minutes, pu, do) for n in range(count)
    ]


@pytest.fixture
def districts_dir(make_data_dir):
    """Write a ring of four dense districts, a sink, an isolated self-loop and a disconnected pair."""
    rng = random.Random(3)
    records = (
        make_route_records(1, 10)
        + make_route_records(20, 999)
        + make_route_records(7, 7)
        + make_route_records(-5, 0)
        + make_route_records(0, -5, count=9)
    )
    for first_zone in (10, 20, 30, 40):
        zones = range(first_zone, first_zone + 5)
        for _ in range(12):
            records += make_route_records(
                *rng.sample(zones, 2), rng.randint(1, 6), rng.randint(5, 40)
            )
        records += make_route_records(first_zone, first_zone % 40 + 10)
    records += [
        make_raw_record(pu=None),
        make_raw_record(pu=50, total_amount=NAN),
        *records[:20],
    ]
    return make_data_dir(
        records, {zone: f"District {zone // 10}" for zone in range(10, 40)}
    )


def count_trips_by_route(data_dir):
    trips = query_trip_stages(
        data_dir, "SELECT pu_location_id AS pu, do_location_id AS do FROM trips"
    )
    return Counter((trip["pu"], trip["do"]) for trip in trips)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_pagerank_matches_linear_system_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    route_counts = count_trips_by_route(data_dir)
    zones = sorted({zone for route in route_counts for zone in route})
    num_zones = len(zones)
    counts = np.array([route_counts[a, b] for a in zones for b in zones]).reshape(
        num_zones, num_zones
    )
    weights = np.where(counts.sum(axis=1, keepdims=True) > 0, counts, 1)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = (
        np.linalg.solve(
            np.eye(num_zones) - 0.85 * transition_matrix.T, np.ones(num_zones) * 0.15
        )
        / num_zones
    )
    expected = [
        {
            "location_id": zone,
            "trips_out": int(trips_out),
            "trips_in": int(trips_in),
            "score": float(score),
        }
        for zone, trips_out, trips_in, score in zip(
            zones, counts.sum(axis=1), counts.sum(axis=0), scores
        )
    ]
    assert_same_rows(zone_pagerank(spark, data_dir), expected)


def dijkstra(graph, origin):
    shortest_paths, queue = {}, [(0, 0, origin)]
    while queue:
        seconds, num_legs, zone = heapq.heappop(queue)
        if zone not in shortest_paths:
            shortest_paths[zone] = {"travel_seconds": seconds, "legs": num_legs}
            for target, cost in graph[zone].items():
                heapq.heappush(queue, (seconds + cost, num_legs + 1, target))
    return [
        {"airport_zone": origin, "location_id": zone, **path}
        for zone, path in shortest_paths.items()
    ]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_travel_times_match_dijkstra(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    durations = defaultdict(list)
    graph = defaultdict(dict)
    for trip in query_trip_stages(
        data_dir, "SELECT * FROM trips WHERE trip_duration_minutes >= 1"
    ):
        route = trip["pu_location_id"], trip["do_location_id"]
        durations[route].append(round(trip["trip_duration_minutes"] * 60))
    for (source, target), seconds in durations.items():
        if source != target and len(seconds) >= 2:
            graph[source][target] = median_low(seconds)
    expected = [row for airport in AIRPORT_ZONES for row in dijkstra(graph, airport)]
    assert_same_rows(airport_travel_times(spark, data_dir), expected)


def test_selects_fastest_path_and_breaks_ties_by_fewest_legs(spark, make_data_dir):
    chain = [
        record
        for zone in range(1, 5)
        for record in make_route_records(zone, zone + 1, minutes=10)
    ]
    shortcuts = make_route_records(1, 3, minutes=20) + make_route_records(
        1, 5, minutes=41
    )
    travel_times_df = airport_travel_times(
        spark, make_data_dir(chain + shortcuts)
    ).filter("location_id = 5")
    assert collect_sorted_values(travel_times_df, "travel_seconds", "legs") == [
        (2400, 3)
    ]


def modularity(weights, labels):
    labels = np.array(labels, dtype=object)
    normalized = weights / weights.sum()
    community_masks = [labels == label for label in set(labels)]
    return sum(
        normalized[np.ix_(mask, mask)].sum() - normalized[mask].sum() ** 2
        for mask in community_masks
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_modularity_is_locally_optimal_and_comparable_to_borough_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    route_counts = Counter(
        {(a, b): n for (a, b), n in count_trips_by_route(data_dir).items() if a != b}
    )
    zones = sorted({zone for route in route_counts for zone in route})
    actual = collect_rows(zone_communities(spark, data_dir).orderBy("location_id"))
    assert [row["location_id"] for row in actual] == zones
    if not zones:
        return
    weights = np.array(
        [[route_counts[a, b] + route_counts[b, a] for b in zones] for a in zones]
    )
    lookup = query_trip_stages(data_dir, "SELECT * FROM zone_lookup")
    boroughs = {row["location_id"]: row["borough"] for row in lookup}
    labels = [row["community_id"] for row in actual]
    community_modularity = modularity(weights, labels)
    borough_modularity = modularity(weights, [boroughs.get(zone) for zone in zones])
    assert community_modularity >= 0.8 * borough_modularity
    for i, row in enumerate(actual):
        assert row["weighted_degree"] == weights[i].sum()
        assert row["community_id"] == zones[labels.index(row["community_id"])]
        assert (row["modularity"], row["borough_modularity"]) == pytest.approx(
            (community_modularity, borough_modularity)
        )
        for target_label in set(labels):
            candidate_labels = [*labels[:i], target_label, *labels[i + 1 :]]
            assert modularity(weights, candidate_labels) <= community_modularity + 0.001
