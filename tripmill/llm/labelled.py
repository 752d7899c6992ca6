"""Sample training examples for a classifier and calibrate its raw scores into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.tasks import id_and_text
from tripmill.scratch import Scratch

MAX_EXAMPLES = 20_000

_EXAMPLES_PER_FILE = 2_500
_NEWTON_STEPS = 200


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, scratch: Scratch
) -> DataFrame:
    """Sample and materialize up to `max_examples` labelled texts as `doc_id`, `text` and `label`.

    `labels` has the columns `doc_id` and `label`. Null labels and labels with no matching document
    are ignored, and a document with several labels gets the maximum. Sampling is by a hash of the
    id, so it is deterministic. The sample is deduplicated on text and label.
    """
    documents = id_and_text(documents)
    matched_df = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    # Filter out hashes far above the cutoff so fewer rows reach the single task applying the limit.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = matched_df.filter(
        sample_key * matched_df.count() <= 2 * max_examples + 100
    )
    sampled_df = candidates_df.orderBy(sample_key, "doc_id").limit(max_examples)
    return scratch.keep(
        documents.join(F.broadcast(sampled_df), "doc_id")
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .repartition(max_examples // _EXAMPLES_PER_FILE + 1)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, strength: float
) -> np.ndarray:
    """Fit a low-dimensional logistic regression with L2 regularization towards `prior`."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        penalty = strength / 2 * np.sum((coefficients - prior) ** 2)
        return np.sum(np.logaddexp(0.0, log_odds) - labels * log_odds) + penalty

    weights = np.array(prior, float)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + strength * (weights - prior)
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + strength * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
