"""Score trips for meter faults and overcharging that fixed thresholds miss.

A fare of 60 is normal for an airport trip but not for half a mile, so each signal is compared
with its peer group. The baseline is the group's median and spread, which are robust to outliers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import explode_rows, quoted
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.relational import broadcast_if_small
from tripmill.schema import CHARGE_COLUMNS, ROUTE, TRIP_TIMES
from tripmill.scratch import materialize


class Signal(NamedTuple):
    """SQL for a log-scale value and its peer group keys (finest first), plus a minimum spread."""

    value: str
    peers: tuple[str, ...]
    min_spread: float


# Log-scale buckets for distance and duration.
_BANDS = {
    "miles_band": "floor(log2(1 + trip_distance) * 4)",
    "minutes_band": "floor(log2(1 + trip_duration_minutes) * 2)",
}
_ZONE_PAIR = (
    "least(pu_location_id, do_location_id), greatest(pu_location_id, do_location_id)"
)
_CHARGES = " + ".join(f"coalesce({name}, 0)" for name in CHARGE_COLUMNS)

SIGNALS = {
    "fare": Signal(
        "log1p(fare_amount)",
        ("rate_code_id, miles_band, minutes_band", "rate_code_id"),
        0.08,
    ),
    "distance": Signal("log1p(trip_distance)", (_ZONE_PAIR, "is_airport_trip"), 0.15),
    "duration": Signal(
        "log1p(trip_duration_minutes)", ("miles_band", "is_airport_trip"), 0.2
    ),
    "tip": Signal("asinh(tip_pct / 100)", ("payment_type",), 0.1),
    "total": Signal(f"asinh(total_amount - ({_CHARGES}))", ("vendor_id",), 0.4),
}

ANOMALY_THRESHOLD = 6.0

# Cap on signal scores, also used as the score of a NaN or infinite signal.
MAX_SCORE = 100.0

_STEPS_PER_UNIT = 100
_IQR_IN_SIGMAS = 1.349


def _peer_columns(name: str) -> dict[str, str]:
    """Map each of a signal's peer group ID columns to the SQL for its grouping key."""
    return {
        f"{name}_peers_{level}": sql for level, sql in enumerate(SIGNALS[name].peers)
    }


def _with_signals(trips: DataFrame) -> DataFrame:
    """Add each signal's value and its peer group IDs, as 64-bit hashes namespaced by signal."""
    value_exprs = [
        f"{signal.value} AS {name}_value" for name, signal in SIGNALS.items()
    ]
    group_id_exprs = [
        f"xxhash64(xxhash64('{column}'), {sql}) AS {column}"
        for name in SIGNALS
        for column, sql in _peer_columns(name).items()
    ]
    bucketed_trips = trips.withColumns(
        {name: F.expr(sql) for name, sql in _BANDS.items()}
    )
    return bucketed_trips.selectExpr("*", *value_exprs, *group_id_exprs)


def fit_peer_baselines(trips: DataFrame, min_peers: int = 20) -> DataFrame:
    """Compute the signal's `median` and `spread` per `peer_group` with at least `min_peers` trips.

    Values are quantized to about 1%, so even the largest group reduces to a few thousand rows.
    """
    observation_expr = explode_rows(
        {
            "peer_group": F.col(column),
            "step": F.expr(f"try_cast(rint({name}_value * {_STEPS_PER_UNIT}) AS int)"),
        }
        for name in SIGNALS
        for column in _peer_columns(name)
    )
    observations = _with_signals(trips).select(observation_expr)
    quartiles = exact_quantiles(
        observations, ["peer_group"], "step", {"q1": 25, "q2": 50, "q3": 75}
    )
    spread = (F.col("q3") - F.col("q1")) / _IQR_IN_SIGMAS
    return quartiles.filter(F.col("value_count") >= min_peers).select(
        "peer_group",
        (F.col("q2") / _STEPS_PER_UNIT).alias("median"),
        (spread / _STEPS_PER_UNIT).alias("spread"),
    )


def score_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add a `<signal>_score` per signal, and the trip's `anomaly_score`, `reason`, `is_anomaly`.

    Each signal gets a robust z-score against the finest peer group with a baseline; positive
    means above the median. It is 0 if the value or baseline is missing. The trip's score is
    the largest absolute signal score, and the reason names that signal and its direction.
    """
    df = _with_signals(trips)
    baselines = broadcast_if_small(baselines)
    for name in SIGNALS:
        for column in _peer_columns(name):
            baseline = baselines.toDF(column, f"{column}_median", f"{column}_spread")
            df = df.join(baseline, column, "left")
    scores = {name: F.col(f"{name}_score") for name in SIGNALS}
    anomaly_score = F.col("anomaly_score")
    reasons = [
        F.when(score == anomaly_score, f"{name}_high").when(
            score == -anomaly_score, f"{name}_low"
        )
        for name, score in scores.items()
    ]
    return (
        df.selectExpr(*map(quoted, trips.columns), *map(_score, SIGNALS))
        .withColumn("anomaly_score", F.greatest(*map(F.abs, scores.values())))
        .withColumn("reason", F.when(anomaly_score > 0, F.coalesce(*reasons)))
        .withColumn("is_anomaly", anomaly_score >= ANOMALY_THRESHOLD)
    )


def _score(name: str) -> str:
    """Build the SQL that scores a signal's value against its peer group baselines."""
    value = f"{name}_value"
    min_spread = SIGNALS[name].min_spread
    z_scores = ", ".join(
        f"({value} - {column}_median) / greatest({column}_spread, {min_spread})"
        for column in _peer_columns(name)
    )
    score = f"if(isnan({value}), {MAX_SCORE}, coalesce({z_scores}, 0))"
    return f"least(greatest({score}, -{MAX_SCORE}), {MAX_SCORE}) AS {name}_score"


def find_anomalies(trips: DataFrame) -> DataFrame:
    """Fit peer baselines and score every trip. Materializes `trips` to avoid recomputing it."""
    trips = materialize(trips, "trips")
    scored = score_trips(trips, materialize(fit_peer_baselines(trips), "trip-norms"))
    return scored.select(
        "vendor_id",
        *TRIP_TIMES,
        *ROUTE,
        "trip_distance",
        "fare_amount",
        "total_amount",
        *(f"{name}_score" for name in SIGNALS),
        "anomaly_score",
        "reason",
        "is_anomaly",
    )
