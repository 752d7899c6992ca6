"""Tests that the trip models are accurate on held-out trips and free of data leakage."""

import math
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from tests.builders import (
    INF,
    NAN,
    ZONES_SCHEMA,
    make_df,
    make_raw_record,
    make_trips_df,
)
from tests.compare import (
    assert_same_rows,
    collect_rows,
    query_trip_stages,
    collect_sorted_values,
)
from tripmill.models.fare import fit_tariff
from tripmill.models.queries import fare_model, generous_tip_model, trip_duration_model
from tripmill.models.tips import fit_tip_model

MARCH = datetime(2024, 3, 1)
BOROUGHS = {1: "North", 2: "North", 3: "South", 4: "South", 5: None}
VALID_DURATION_FILTER = "trip_duration_minutes BETWEEN 1 AND 180"

# Model -> (SQL filter for eligible trips, prediction column).
MODELS = {
    fare_model: (
        f"rate_code_id = 1 AND trip_distance > 0 AND trip_distance <= 100 AND {VALID_DURATION_FILTER}",
        "predicted_fare",
    ),
    trip_duration_model: (VALID_DURATION_FILTER, "predicted_minutes"),
    generous_tip_model: (
        "payment_type = 1 AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0",
        "probability",
    ),
}


def generate_trip_records(count=3000):
    """Generate three months of trips with a known tariff and higher tips from 15:00 onward."""
    rng = random.Random(11)
    records = []
    for n in range(count):
        pickup = datetime(2024, 1, 1) + timedelta(days=90) * n / count
        pu = rng.choice(list(BOROUGHS))
        do = rng.choice(list(BOROUGHS))
        miles = (1 + 3 * abs(pu - do)) * rng.uniform(0.8, 1.2)
        minutes = round(miles * rng.uniform(3, 5))
        fare = 3 + 2.5 * miles + 0.5 * minutes if rng.random() > 0.01 else 150.0
        is_generous = rng.random() < (0.85 if pickup.hour >= 15 else 0.25)
        amounts = {
            "fare_amount": fare,
            "tip_amount": fare * (0.25 if is_generous else 0.1),
        }
        records.append(
            make_raw_record(pickup, minutes, pu, do, trip_distance=miles, **amounts)
        )
    unseen_category_record = make_raw_record(
        MARCH + timedelta(seconds=1), pu=777, do=-1, vendorid=None
    )
    return [
        *records,
        *records[:50],
        unseen_category_record,
        make_raw_record(tip_amount=NAN),
        make_raw_record(tip_amount=INF),
    ]


@pytest.fixture
def town_dir(make_data_dir):
    return make_data_dir(generate_trip_records(), BOROUGHS)


def query_eligible_trips(data_dir, model, date_operator):
    predicate = f"{MODELS[model][0]} AND pickup_date {date_operator} '2024-03-01'"
    return query_trip_stages(
        data_dir, f"SELECT *, tip_pct >= 20 AS generous FROM trips WHERE {predicate}"
    )


def score_and_check_trips(spark, data_dir, model):
    """Return scored trips, asserting that every eligible held-out trip has a valid prediction."""
    scored_rows = collect_rows(model(spark, data_dir))
    prediction_col = MODELS[model][1]
    trip_cols = [name for name in scored_rows[0] if name != prediction_col]
    actual_and_expected = scored_rows, query_eligible_trips(data_dir, model, ">=")
    projected = (
        [{name: row[name] for name in trip_cols} for row in rows]
        for rows in actual_and_expected
    )
    assert_same_rows(*projected)
    assert all(
        math.isfinite(row[prediction_col]) and row[prediction_col] >= 0
        for row in scored_rows
    )
    return pd.DataFrame(scored_rows)


@pytest.mark.parametrize("tables", ["town_dir", "sample_dir"])
@pytest.mark.parametrize(
    ("model", "actual", "bound"),
    [
        (fare_model, "fare_amount", 0.4),
        (trip_duration_model, "trip_duration_minutes", 0.75),
    ],
)
def test_regression_models_beat_training_median_baseline(
    spark, request, tables, model, actual, bound
):
    data_dir = request.getfixturevalue(tables)
    scored_pdf = score_and_check_trips(spark, data_dir, model)
    training_median = pd.DataFrame(query_eligible_trips(data_dir, model, "<"))[
        actual
    ].median()
    mae = (scored_pdf[MODELS[model][1]] - scored_pdf[actual]).abs().mean()
    assert mae <= bound * (training_median - scored_pdf[actual]).abs().mean()


@pytest.mark.parametrize("tables", ["town_dir", "sample_dir"])
def test_tip_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, request, tables
):
    scored_pdf = score_and_check_trips(
        spark, request.getfixturevalue(tables), generous_tip_model
    )
    num_positive = scored_pdf.generous.sum()
    num_negative = (~scored_pdf.generous).sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf.generous].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.63
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.generous.mean(), abs=0.05
    )
    assert scored_pdf.probability.max() <= 1


def test_high_cardinality_feature_has_one_weight_per_category(spark):
    records = [
        make_raw_record(vendorid=vendor, tip_amount=5.0 * (vendor % 2))
        for vendor in range(1500)
    ]
    model = fit_tip_model(
        make_trips_df(spark, records), make_df(spark, [], ZONES_SCHEMA)
    )
    assert len(model.weights["vendor"]) == 1500


@pytest.mark.parametrize("model", MODELS)
def test_scores_all_eligible_edge_case_trips(spark, awkward_dir, model):
    assert not score_and_check_trips(spark, awkward_dir, model).empty


@pytest.mark.parametrize("model", MODELS)
def test_returns_no_rows_without_training_data(spark, make_data_dir, model):
    result = model(spark, make_data_dir([make_raw_record(MARCH)]))
    assert result.isEmpty()
    assert result.dtypes[-1] == (MODELS[model][1], "double")


@pytest.mark.parametrize(("model", "expected"), list(zip(MODELS, (20.0, 30.0, 1.0))))
def test_fits_on_single_training_trip(spark, make_data_dir, model, expected):
    result = model(
        spark,
        make_data_dir([make_raw_record(), make_raw_record(MARCH, 10, tip_amount=0.0)]),
    )
    assert collect_sorted_values(result, MODELS[model][1]) == [pytest.approx(expected)]


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (
            fare_model,
            lambda row: {"fare_amount": 1.0, "tip_amount": 50.0, "total_amount": 51.0},
        ),
        (generous_tip_model, lambda row: {"tip_amount": 0.0, "total_amount": 1.0}),
        (
            trip_duration_model,
            lambda row: {
                "tpep_dropoff_datetime": row["tpep_pickup_datetime"]
                + timedelta(hours=2),
                "trip_distance": 1.0,
            },
        ),
    ],
)
def test_held_out_outcomes_do_not_leak_into_predictions(
    spark, make_data_dir, model, outcome
):
    records = generate_trip_records(600)
    modified_records = [
        {**row, **outcome(row)} if row["tpep_pickup_datetime"] >= MARCH else row
        for row in records
    ]
    results = [
        model(spark, make_data_dir(rows, BOROUGHS))
        for rows in (records, modified_records)
    ]
    assert_same_rows(
        *(result.select("pickup_datetime", MODELS[model][1]) for result in results)
    )


def test_tariff_fit_is_robust_to_fare_outliers(spark):
    tariff = fit_tariff(make_trips_df(spark, generate_trip_records()))
    coefficients = tariff.base, tariff.per_mile, tariff.per_minute
    assert coefficients == pytest.approx((3, 2.5, 0.5), abs=0.03)
