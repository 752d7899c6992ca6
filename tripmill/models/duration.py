"""Predict trip duration from features known at pickup: origin, destination and time.

Log duration is modeled as a sum of effects, fitted from coarse to fine. Each effect is the
mean residual of the coarser effects, shrunk toward zero for groups with few trips. A route
or zone not seen in training falls back to the borough-level estimate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.wallclock import is_weekend
from tripmill.operators.metrics import has_plausible_duration
from tripmill.operators.relational import broadcast_if_small, null_safe_join
from tripmill.operators.zones import with_route_areas
from tripmill.schema import ROUTE, TRIP_TIMES
from tripmill.scratch import Scratch

# Each effect's key columns, and the trip count at which it gets half weight.
_EFFECTS = (
    (
        (
            "pu_borough",
            "pu_service_zone",
            "do_borough",
            "do_service_zone",
            "within_zone",
        ),
        2,
    ),
    (("is_weekend", "pickup_hour"), 5),
    (("pu_location_id", "do_borough"), 3),
    (("do_location_id", "pu_borough"), 3),
    (("lower_zone", "higher_zone"), 1),
)


@dataclass(frozen=True)
class DurationModel:
    """The global mean of log minutes, and one lookup table per effect (keys and `effect`)."""

    zones: DataFrame
    mean_log_minutes: float
    effects: list[DataFrame]

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_minutes`. Requires only both zone IDs, `pickup_date` and `pickup_hour`."""
        df = _with_features(
            trips.withColumn("is_weekend", is_weekend("pickup_date")), self.zones
        )
        df = df.withColumn("estimate", F.lit(self.mean_log_minutes))
        for effect in self.effects:
            df = _add_effect(df, effect)
        return df.select(*trips.columns, F.exp("estimate").alias("predicted_minutes"))


def fit_duration_model(trips: DataFrame, zones: DataFrame) -> DurationModel | None:
    """Fit the model to trips with a plausible duration, or return None if there are none."""
    aggregates = (
        trips.filter(has_plausible_duration())
        .groupBy(*ROUTE, is_weekend("pickup_date").alias("is_weekend"), "pickup_hour")
        .agg(
            F.count("*").alias("trips"),
            F.sum(F.log("trip_duration_minutes")).alias("log_sum"),
        )
    )
    scratch = Scratch(trips.sparkSession, "duration-model")
    aggregates, stats = scratch.keep_measured(
        _with_features(aggregates, zones), mean=F.sum("log_sum") / F.sum("trips")
    )
    if stats["mean"] is None:
        return None
    aggregates = aggregates.withColumn("estimate", F.lit(stats["mean"]))
    residual_sum = F.sum(F.col("log_sum") - F.col("trips") * F.col("estimate"))
    effects = []
    for key_columns, prior_trips in _EFFECTS:
        shrunk_mean = residual_sum / (F.sum("trips") + prior_trips)
        effects.append(
            scratch.keep(
                aggregates.groupBy(*key_columns).agg(shrunk_mean.alias("effect"))
            )
        )
        aggregates = _add_effect(aggregates, effects[-1])
    return DurationModel(zones, stats["mean"], effects)


def _with_features(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add route features. The zone pair is unordered, as both directions take about as long."""
    return with_route_areas(df, zones).withColumns(
        {
            "within_zone": F.col("pu_location_id") == F.col("do_location_id"),
            "lower_zone": F.least(*ROUTE),
            "higher_zone": F.greatest(*ROUTE),
        }
    )


def _add_effect(df: DataFrame, effect: DataFrame) -> DataFrame:
    joined = null_safe_join(df, broadcast_if_small(effect), effect.columns[:-1], "left")
    return joined.withColumn("estimate", F.expr("estimate + coalesce(effect, 0)")).drop(
        "effect"
    )


def predict_later_durations(
    trips: DataFrame, zones: DataFrame, cutoff: date
) -> DataFrame:
    """Train on trips before `cutoff` and return `predicted_minutes` for the holdout trips."""
    is_before_cutoff = F.col("pickup_date") < cutoff
    model = fit_duration_model(trips.filter(is_before_cutoff), zones)
    holdout = trips.filter(has_plausible_duration() & ~is_before_cutoff)
    if model is None:
        scored = holdout.limit(0).withColumn(
            "predicted_minutes", F.lit(None).cast("double")
        )
    else:
        scored = model.predict(holdout)
    return scored.select(
        *TRIP_TIMES, *ROUTE, "trip_duration_minutes", "predicted_minutes"
    )
