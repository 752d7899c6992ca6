"""Learn the standard tariff: a base fare, a price per mile and a price per minute."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.metrics import has_plausible_duration
from tripmill.schema import ROUTE, TRIP_TIMES
from tripmill.scratch import Scratch

logger = logging.getLogger(__name__)

STANDARD_RATE_CODE = 1
MAX_METERED_MILES = 100

_INPUTS = ("trip_distance", "trip_duration_minutes")

# Residuals above this threshold are penalized linearly instead of quadratically.
_HUBER_DELTA = 0.5


@dataclass(frozen=True)
class Tariff:
    """Coefficients of the linear model for metered fares."""

    base: float
    per_mile: float
    per_minute: float

    def fare(self) -> Column:
        """Return a trip's predicted fare, floored at zero."""
        miles, minutes = map(F.col, _INPUTS)
        return F.greatest(
            miles * self.per_mile + minutes * self.per_minute + self.base, F.lit(0.0)
        )


def is_metered() -> Column:
    """Return whether a trip uses the standard rate and has a plausible distance and duration."""
    miles = F.col("trip_distance")
    in_range = (miles > 0) & (miles <= MAX_METERED_MILES) & has_plausible_duration()
    return (F.col("rate_code_id") == STANDARD_RATE_CODE) & in_range


def fit_tariff(
    trips: DataFrame, tolerance: float = 0.005, max_reweightings: int = 25
) -> Tariff | None:
    """Fit the tariff to the metered trips, or return None if there are none.

    Minimizes Huber loss by iteratively reweighted least squares, for robustness to overcharged
    and free rides. Trips are pre-aggregated into weighted buckets of 0.25 miles, one minute and
    one fare unit. Stops when every coefficient changes by less than `tolerance`, or logs a
    warning if the fit does not converge.
    """
    miles, minutes = map(F.col, _INPUTS)
    aggregates = (
        trips.filter(is_metered())
        .groupBy(F.floor(miles * 4), F.floor(minutes), F.floor("fare_amount"))
        .agg(
            F.count("*").alias("trips"),
            *(F.avg(name).alias(name) for name in (*_INPUTS, "fare_amount")),
        )
        .select(*_INPUTS, "fare_amount", "trips")
    )
    with Scratch(trips.sparkSession, "tariff") as scratch:
        aggregates, stats = scratch.keep_measured(aggregates, cells=F.count("*"))
        if not stats["cells"]:
            return None
        tariff = _least_squares(aggregates, F.col("trips"))
        for _ in range(max_reweightings):
            error = F.greatest(
                F.abs(F.col("fare_amount") - tariff.fare()), F.lit(_HUBER_DELTA)
            )
            previous, tariff = tariff, _least_squares(
                aggregates, F.col("trips") / error
            )
            if all(
                abs(a - b) < tolerance
                for a, b in zip(astuple(previous), astuple(tariff))
            ):
                return tariff
        logger.warning("the tariff still moves after %d reweightings", max_reweightings)
        return tariff


def _least_squares(aggregates: DataFrame, weight: Column) -> Tariff:
    assembler = VectorAssembler(inputCols=list(_INPUTS), outputCol="features")
    regression = LinearRegression(
        labelCol="fare_amount", weightCol="weight", solver="normal", regParam=1e-6
    )
    model = regression.fit(assembler.transform(aggregates.withColumn("weight", weight)))
    return Tariff(model.intercept, *map(float, model.coefficients))


def predict_later_fares(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on metered trips before `cutoff` and return `predicted_fare` for the holdout trips."""
    is_before_cutoff = F.col("pickup_date") < cutoff
    tariff = fit_tariff(trips.filter(is_before_cutoff))
    predicted = tariff.fare() if tariff else F.lit(None).cast("double")
    return trips.filter(
        is_metered() & ~is_before_cutoff & predicted.isNotNull()
    ).select(
        *TRIP_TIMES,
        *ROUTE,
        "trip_distance",
        "fare_amount",
        predicted.alias("predicted_fare"),
    )
