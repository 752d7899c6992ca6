"""Predict the probability of a generous tip on card-paid trips using logistic regression."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.operators.zones import with_route_areas
from tripmill.schema import ROUTE, TRIP_TIMES
from tripmill.scratch import Scratch

CARD_PAYMENT = 1
GENEROUS_TIP_PCT = 20

# Categorical feature name -> SQL expression. Distance and fare are bucketed on a log scale. No
# feature uses the tip or the total, which would leak the label.
_FEATURES = {
    "hour": "pickup_hour",
    "weekend": "weekday(pickup_date) >= 5",
    "pickup_area": "concat_ws('/', pu_borough, pu_service_zone)",
    "dropoff_area": "do_service_zone",
    "distance_band": "floor(log2(1 + trip_distance) * 2)",
    "fare_band": "floor(log2(1 + fare_amount) * 2)",
    "vendor": "vendor_id",
    "shared_ride": "passenger_count > 1",
}

# L2 regularization strength, as an equivalent number of trips. The penalty decays as data grows,
# down to a floor that keeps collinear features from slowing convergence.
_PRIOR_TRIPS = 100
_MIN_PENALTY = 0.003


@dataclass(frozen=True)
class TipModel:
    """The log odds of a generous tip: an intercept plus a weight per feature and category."""

    intercept: float
    weights: dict[str, dict[str, float]]

    def predict(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Add the `probability` of a generous tip. Unseen categories have no effect."""
        log_odds = F.lit(self.intercept)
        for feature, weights in self.weights.items():
            lookup = F.map_from_arrays(
                F.lit(list(weights)), F.lit(list(weights.values()))
            )
            log_odds += F.coalesce(
                F.try_element_at(lookup, _category_column(feature)), F.lit(0.0)
            )
        probability = 1 / (1 + F.exp(-log_odds))
        enriched_trips = with_route_areas(trips, zones)
        return enriched_trips.select(*trips.columns, probability.alias("probability"))


def has_recorded_tip() -> Column:
    """Return whether a trip has a valid card tip. Meters do not record cash tips."""
    tip = F.col("tip_amount")
    paid_by_card = (F.col("payment_type") == CARD_PAYMENT) & (F.col("fare_amount") > 0)
    return paid_by_card & is_finite(tip) & (tip >= 0)


def is_generous() -> Column:
    """Return whether the tip is at least 20% of the fare."""
    return F.col("tip_pct") >= GENEROUS_TIP_PCT


def fit_tip_model(trips: DataFrame, zones: DataFrame) -> TipModel | None:
    """Fit the model to the trips with a recorded tip, or return None if there are none."""
    aggregates = (
        with_route_areas(trips.filter(has_recorded_tip()), zones)
        .groupBy(
            *map(_category_column, _FEATURES),
            is_generous().cast("double").alias("label"),
        )
        .agg(F.count("*").alias("trips"))
    )
    terms = F.array(*(F.concat(F.lit(f"{feature}="), feature) for feature in _FEATURES))
    with Scratch(trips.sparkSession, "tip-model") as scratch:
        aggregates, stats = scratch.keep_measured(
            aggregates, trips=F.sum("trips"), cells=F.count("*")
        )
        if not stats["trips"]:
            return None
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        aggregates = aggregates.withColumn("terms", terms).withMetadata(
            "label", label_metadata
        )
        vocab_size = min(stats["cells"] * len(_FEATURES), 2**31 - 1)
        encoder = CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=vocab_size
        )
        encoder_model = encoder.fit(aggregates)
        penalty = max(_PRIOR_TRIPS / stats["trips"], _MIN_PENALTY)
        regression = LogisticRegression(weightCol="trips", regParam=penalty)
        model = regression.fit(encoder_model.transform(aggregates))
    weights = defaultdict(dict)
    for term, weight in sorted(
        zip(encoder_model.vocabulary, model.coefficients.toArray().tolist())
    ):
        feature, _, category = term.partition("=")
        weights[feature][category] = weight
    return TipModel(model.intercept, dict(weights))


def _category_column(feature: str) -> Column:
    return F.expr(f"coalesce(string({_FEATURES[feature]}), '')").alias(feature)


def predict_later_tips(trips: DataFrame, zones: DataFrame, cutoff: date) -> DataFrame:
    """Train on card-paid trips before `cutoff` and return `probability` for the holdout trips."""
    is_before_cutoff = F.col("pickup_date") < cutoff
    model = fit_tip_model(trips.filter(is_before_cutoff), zones)
    holdout = trips.filter(has_recorded_tip() & ~is_before_cutoff)
    if model is None:
        scored = holdout.limit(0).withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = model.predict(holdout, zones)
    label = is_generous().alias("generous")
    return scored.select(*TRIP_TIMES, *ROUTE, "fare_amount", label, "probability")
