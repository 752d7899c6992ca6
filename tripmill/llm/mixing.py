"""Resample a corpus to target domain proportions using soft domain assignments.

A classifier gives each document i a posterior p[i, d] over the domains. With sampling rate r[i] and
t[i] tokens per document, the mixture is expected to contain sum(r[i] * t[i] * p[i, d]) tokens of
domain d. The rates are fitted to the targets by least squares, using accelerated gradient descent
projected onto [0, max_rate].

Each gradient step is the posterior matrix times a vector with one value per domain. The sequence of
these small vectors thus determines every rate, so each iteration is a single scan of a narrow table
and no per-document state has to be rewritten.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.errors import SchemaError
from tripmill.llm.arrays import segment_sums, uniform
from tripmill.llm.counting import count_buckets
from tripmill.llm.labelled import MAX_EXAMPLES, sample_examples
from tripmill.llm.tasks import Columns, id_and_text, list_column, map_batches, map_texts
from tripmill.llm.texts import Words
from tripmill.operators.relational import broadcast_if_small
from tripmill.scratch import Scratch, materialize

logger = logging.getLogger(__name__)

MAX_DOMAINS = 128
UNKNOWN_DOMAIN = "unknown"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS

# Maximum gap between a reduced token total and an infeasible one, as a fraction of the original.
_SEARCH_TOLERANCE = 0.005


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words, with one row of `log_likelihoods` per domain."""

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def posteriors(self, words: Words) -> np.ndarray:
        """Return the domain posteriors, one row per text.

        Words are not independent, so the log-likelihood of n words is scaled by 1 / sqrt(n).
        """
        buckets = _hash_buckets(words)
        sums = [
            segment_sums(row[buckets], words.offsets) for row in self.log_likelihoods
        ]
        scores = (
            np.transpose(sums / np.sqrt(np.maximum(words.counts, 1))) + self.log_priors
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture, with the target and expected token counts per domain.

    `rows` has one row per input row: `doc_id`, `n_tokens`, the most likely `domain`, `posteriors`
    in the order of `targets`, the sampling `rate`, and the integer number of `copies` sampled.
    """

    rows: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    reached: bool


def fit_domains(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Train a domain classifier (e.g. by source or language) on up to `max_examples` documents.

    `labels` has the columns `doc_id` and `label`. With no examples, the only domain is `unknown`.
    The model is broadcast to every task, so more than `MAX_DOMAINS` domains raises `SchemaError`.
    """
    labels = labels.select("doc_id", F.col("label").cast("string"))
    with Scratch(documents.sparkSession, "domains") as scratch:
        train_df = sample_examples(documents, labels, max_examples, scratch)
        sizes = dict(sorted(train_df.groupBy("label").count().collect())) or {
            UNKNOWN_DOMAIN: 1
        }
        if len(sizes) > MAX_DOMAINS:
            raise SchemaError(f"the labels name more than {MAX_DOMAINS} domains")
        domain_offsets = {domain: i * _BUCKETS for i, domain in enumerate(sizes)}

        def assign_domain_buckets(block: pa.RecordBatch) -> np.ndarray:
            words = Words.split(block["text"])
            bucket_offsets = [
                domain_offsets[label] for label in block["label"].to_pylist()
            ]
            return _hash_buckets(words) + np.repeat(bucket_offsets, words.counts)

        counts = count_buckets(train_df, assign_domain_buckets, len(sizes) * _BUCKETS)
    counts = counts.reshape(len(sizes), -1)
    priors = np.array(list(sizes.values()))
    # Smooth every domain equally towards the pooled distribution to avoid favouring small ones.
    pooled = (counts.sum(axis=0) + 1) / (counts.sum() + _BUCKETS)
    likelihoods = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) + 0.01 * pooled
    )
    log_likelihoods = np.log(likelihoods, dtype=np.float32)
    return DomainClassifier(list(sizes), np.log(priors / priors.sum()), log_likelihoods)


def plan_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates that split `total_tokens` across domains in proportion to `weights`.

    Tokens are words. The total defaults to the corpus size, or less if the scarcest domain would
    need a rate above `max_rate`. Domains without a weight are excluded. Weights for domains
    unknown to the classifier are redistributed among the others, and if none remain the corpus
    proportions are kept. Fitting stops when every domain is within `tolerance` times the total of
    its target, or when progress stalls; `reached` is false if the targets were not met.

    When the scarcest domain limits the total, the fit targets all of its tokens. Its documents
    also contribute to other domains through soft assignment, which can make that infeasible. Only
    then is the total reduced, with a warning, to the largest that the fit achieves, found to
    within 0.5 % of the original total.

    Null or empty text has no tokens, and its posterior is the prior. Sampling uses a hash of
    `seed` and the id, so duplicate rows get identical results. Null ids are preserved.
    """
    if min(weights.values(), default=0) < 0 or max_rate <= 0:
        raise ValueError("weights must not be negative, and max_rate must be positive")
    posteriors_df = materialize(
        _classify_documents(documents, classifier), "memberships"
    )
    domains = classifier.domains
    domain_tokens = _expected_tokens(
        posteriors_df, _SamplingRates(1.0, 1.0), len(domains)
    )
    shares = np.array([weights.get(domain, 0.0) for domain in domains], float) * (
        domain_tokens > 0
    )
    shares = shares if shares.any() else np.maximum(domain_tokens, 1e-9)
    shares /= shares.sum()
    can_reduce_total = False
    if total_tokens is None:
        max_tokens = np.min(domain_tokens[shares > 0] / shares[shares > 0]) * max_rate
        can_reduce_total = max_tokens < domain_tokens.sum() * (1 - tolerance)
        total_tokens = max_tokens if can_reduce_total else domain_tokens.sum()

    def fit_for_total(total: float) -> _RateFit:
        return _fit_rates(
            posteriors_df, domain_tokens, shares, total, max_rate, tolerance, max_steps
        )

    fit = fit_for_total(total_tokens)
    if can_reduce_total and not fit.reached:
        fit = _fit_reduced_total(fit, fit_for_total)
    rates, targets, expected, targets_met = (
        fit.rates,
        fit.targets,
        fit.expected,
        fit.reached,
    )
    targets, expected = (
        dict(zip(domains, tokens.tolist())) for tokens in (targets, expected)
    )
    if not targets_met:
        logger.warning(
            "the mixture misses its targets %s and has %s", targets, expected
        )
    return Mixture(
        _assign_sampling_rates(posteriors_df, rates, domains, seed),
        targets,
        expected,
        targets_met,
    )


def apply_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row of `documents`, with all its columns, by the copy count for its id.

    Rows with the same id, including a null id, all use the maximum copy count among them.
    """
    sampled_df = mixture.rows.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    sampled_df = sampled_df.select(
        F.explode(F.array_repeat("doc_id", "copies")).alias("doc_id")
    )
    sampled_df = broadcast_if_small(materialize(sampled_df, "mixture"))
    join_condition = documents["doc_id"].eqNullSafe(sampled_df["doc_id"])
    return documents.join(sampled_df, join_condition).select(documents["*"])


@dataclass(frozen=True)
class _SamplingRates:
    """Per-document sampling rates, stored as a shared initial rate and the gradient steps."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        rates = lookahead = np.full(len(posteriors), self.start)
        for iteration, step in enumerate(self.steps, start=1):
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ step, 0, self.max_rate)
            lookahead = rates + _momentum(iteration) * (rates - prev_rates)
        return rates


@dataclass(frozen=True)
class _RateFit:
    """Sampling rates fitted for one token total, with the target and expected token counts."""

    total: float
    rates: _SamplingRates
    targets: np.ndarray
    expected: np.ndarray
    reached: bool


def _fit_rates(
    posteriors_df: DataFrame,
    domain_tokens: np.ndarray,
    shares: np.ndarray,
    total: float,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> _RateFit:
    targets, atol = shares * total, tolerance * total
    rates = _SamplingRates(
        min(total / domain_tokens.sum() if domain_tokens.any() else 1.0, max_rate),
        max_rate,
    )
    expected = lookahead = rates.start * domain_tokens
    while np.abs(expected - targets).max() > atol and len(rates.steps) < max_steps:
        step = np.divide(
            lookahead - targets,
            domain_tokens,
            out=np.zeros(len(domain_tokens)),
            where=domain_tokens > 0,
        )
        rates = replace(rates, steps=(*rates.steps, step))
        previous = expected
        expected = _expected_tokens(posteriors_df, rates, len(domain_tokens))
        lookahead = expected + _momentum(len(rates.steps)) * (expected - previous)
        if np.abs(expected - previous).max() < atol / 100:
            break
    return _RateFit(
        total, rates, targets, expected, bool(np.abs(expected - targets).max() <= atol)
    )


def _fit_reduced_total(
    initial_fit: _RateFit, fit_for_total: Callable[[float], _RateFit]
) -> _RateFit:
    """Return a fit that meets its targets with a lower total, or `initial_fit` if none is found.

    The total is first reduced by the largest relative shortfall of any domain. The reduction is
    doubled until the targets are met, then refined by bisection.
    """
    has_target = initial_fit.targets > 0
    shortfall = 1 - np.min(
        initial_fit.expected[has_target] / initial_fit.targets[has_target]
    )
    reduction = max(
        shortfall,
        np.abs(initial_fit.expected - initial_fit.targets).max() / initial_fit.total,
    )
    best, low, high = initial_fit, 0.0, 1.0
    while high - low > _SEARCH_TOLERANCE:
        reduction = min(reduction, (low + high) / 2)
        if (fit := fit_for_total(initial_fit.total * (1 - reduction))).reached:
            best, high = fit, reduction
        else:
            low, reduction = reduction, 2 * reduction
    if best.reached:
        logger.warning(
            "the targets allow only %.0f of %.0f tokens", best.total, initial_fit.total
        )
    return best


def _momentum(iteration: int) -> float:
    return (iteration - 1) / (iteration + 2)


def _hash_buckets(words: Words) -> np.ndarray:
    return (words.hashes() >> (64 - _BUCKET_BITS)).view(np.int64)


def _posterior_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["posteriors"].flatten().to_numpy().reshape(len(batch), -1)


def _classify_documents(
    documents: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    classifier_bc = documents.sparkSession.sparkContext.broadcast(classifier)

    def classify_domains(block: pa.RecordBatch) -> Columns:
        words = Words.split(block["text"])
        posteriors = classifier_bc.value.posteriors(words)
        offsets = np.arange(len(posteriors) + 1) * posteriors.shape[1]
        return [block["doc_id"], words.counts, list_column(posteriors.ravel(), offsets)]

    schema = "doc_id bigint, n_tokens bigint, posteriors array<double>"
    return map_texts(id_and_text(documents), classify_domains, schema)


def _expected_tokens(
    posteriors_df: DataFrame, rates: _SamplingRates, n_domains: int
) -> np.ndarray:
    def sum_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            posteriors = _posterior_matrix(batch)
            tokens = rates.of(posteriors) * batch["n_tokens"].to_numpy()
            yield [np.arange(n_domains), tokens @ posteriors]

    partial_sums_df = map_batches(
        posteriors_df.drop("doc_id"), sum_tokens, "domain int, tokens double"
    )
    totals = dict(partial_sums_df.groupBy("domain").sum("tokens").collect())
    return np.array([totals.get(domain, 0.0) for domain in range(n_domains)])


def _assign_sampling_rates(
    posteriors_df: DataFrame, rates: _SamplingRates, domains: list[str], seed: int
) -> DataFrame:
    def sample_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            posteriors = _posterior_matrix(batch)
            rate = rates.of(posteriors)
            draws = uniform(batch["draw"].to_numpy().view(np.uint64))
            top_domain = pa.array(domains).take(posteriors.argmax(axis=1))
            copies = (rate + draws).astype(np.int32)
            yield [
                batch["doc_id"],
                batch["n_tokens"],
                top_domain,
                batch["posteriors"],
                rate,
                copies,
            ]

    schema = (
        "doc_id bigint, n_tokens bigint, domain string, posteriors array<double>, rate double, "
        "copies int"
    )
    hashed_df = posteriors_df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    return map_batches(hashed_df, sample_copies, schema)
