"""Tests for zone demand forecasting and zone profile clustering."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_raw_record
from tests.compare import (
    assert_same_rows,
    collect_rows,
    query_trip_stages,
    collect_sorted_values,
)
from tripmill.models.queries import zone_demand_forecast, zone_profile_clusters

NEW_YEAR = datetime(2024, 1, 1)
HORIZON = datetime(2024, 3, 25)
BOROUGHS = {1: "North", 2: "North", 3: None}


def make_daily_pickups(zone, hour, days=91, trips_per_day=1):
    return [
        make_raw_record(NEW_YEAR + timedelta(days=day, hours=hour, minutes=n), pu=zone)
        for day in range(days)
        for n in range(trips_per_day)
    ]


def make_commuter_records(days=91):
    """Build trips for a morning zone, a night zone and a zone missing from the lookup table.

    Zone 3 is in the lookup table but has no trips.
    """
    records = make_daily_pickups(1, 8, days, 6) + make_daily_pickups(2, 2, days, 3)
    records += make_daily_pickups(99, 5, days)
    return [
        *records,
        *records[:30],
        make_raw_record(datetime(2001, 1, 1), pu=1),
        make_raw_record(pu=None),
    ]


@pytest.fixture
def commuter_dir(make_data_dir):
    return make_data_dir(make_commuter_records(), BOROUGHS)


@pytest.mark.parametrize(
    ("tables", "bound"),
    [
        ("commuter_dir", 0.1),
        ("sample_dir", 1),
        ("awkward_dir", None),
        ("empty_dir", None),
    ],
)
def test_forecast_covers_every_zone_hour_and_beats_the_baseline(
    spark, request, tables, bound
):
    data_dir = request.getfixturevalue(tables)
    training_counts = Counter()
    hourly_counts = Counter()
    for trip in query_trip_stages(data_dir):
        zone, pickup = trip["pu_location_id"], trip["pickup_datetime"]
        training_counts[zone] += NEW_YEAR <= pickup < HORIZON
        hourly_counts[zone, pickup.replace(minute=0, second=0, microsecond=0)] += 1
    expected = [
        {
            "location_id": zone["location_id"],
            "hour_start": hour_start,
            "actual_trips": hourly_counts[zone["location_id"], hour_start],
            "baseline_trips": training_counts[zone["location_id"]] / 2016,
        }
        for zone in query_trip_stages(data_dir, "SELECT * FROM zone_lookup")
        for hour_start in (HORIZON + timedelta(hours=hour) for hour in range(168))
    ]
    result = zone_demand_forecast(spark, data_dir)
    assert_same_rows(result.drop("forecast_trips"), expected)
    forecast_pdf = pd.DataFrame(collect_rows(result))
    assert (
        np.isfinite(forecast_pdf.forecast_trips) & (forecast_pdf.forecast_trips >= 0)
    ).all()
    if bound:
        error = np.linalg.norm(forecast_pdf.forecast_trips - forecast_pdf.actual_trips)
        assert error < bound * np.linalg.norm(
            forecast_pdf.baseline_trips - forecast_pdf.actual_trips
        )


def test_trips_after_training_window_do_not_leak_into_forecast(spark, make_data_dir):
    data_dirs = [
        make_data_dir(make_commuter_records(days), BOROUGHS) for days in (84, 91)
    ]
    assert_same_rows(
        *(zone_demand_forecast(spark, d).drop("actual_trips") for d in data_dirs)
    )


@pytest.fixture
def rhythms_dir(make_data_dir):
    """Create three zones for each of four peak hours, plus one just below the minimum trip count."""
    records = make_daily_pickups(500, 4, days=19) * 2
    for zone in range(12):
        records += make_daily_pickups(zone, zone % 4 * 6, days=20) + make_daily_pickups(
            zone, 23, days=zone
        )
    return make_data_dir(records)


@pytest.mark.parametrize("tables", ["rhythms_dir", "awkward_dir", "sample_dir"])
def test_zone_clusters_are_a_k_means_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for trip in query_trip_stages(data_dir):
        hourly_counts[trip["pu_location_id"]][trip["pickup_hour"]] += 1
    counts = pd.DataFrame(
        {zone: n for zone, n in sorted(hourly_counts.items()) if n.sum() >= 20}
    ).T
    profiles = counts.div(counts.sum(axis=1), axis=0)
    clusters_pdf = pd.DataFrame(collect_rows(zone_profile_clusters(spark, data_dir)))
    clusters_pdf = clusters_pdf.set_index("pu_location_id").sort_index()
    assert list(clusters_pdf.index) == list(counts.index)
    assert list(clusters_pdf.trip_count) == list(counts.sum(axis=1))
    assert list(clusters_pdf.peak_hour) == list(counts.idxmax(axis=1))

    centroids = profiles.groupby(clusters_pdf.cluster_id).mean()
    distances = pd.DataFrame(
        {
            cluster: ((profiles - centroid) ** 2).sum(axis=1)
            for cluster, centroid in centroids.iterrows()
        }
    )
    assigned_distances = [
        distances.at[zone, cluster] for zone, cluster in clusters_pdf.cluster_id.items()
    ]
    assert list(centroids.index) == sorted(
        clusters_pdf.cluster_id.drop_duplicates().index
    )
    assert len(centroids) == 4
    assert list(clusters_pdf.squared_distance) == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    assert (
        sum(assigned_distances)
        <= 0.75 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize(
    ("peaks", "sizes"),
    [([], []), ([7, 7, 9], [1, 2]), ([7] * 9 + [1, 2, 3, 4], [1, 1, 2, 9])],
)
def test_cluster_count_is_limited_by_distinct_profiles(
    spark, make_data_dir, peaks, sizes
):
    records = [
        row
        for zone, hour in enumerate(peaks)
        for row in make_daily_pickups(zone, hour, 20)
    ]
    cluster_sizes_df = (
        zone_profile_clusters(spark, make_data_dir(records))
        .groupBy("cluster_id")
        .count()
    )
    assert collect_sorted_values(cluster_sizes_df, "count") == sizes
