"""Classify document quality with a support vector machine on naive Bayes features (NBSVM).

See Wang and Manning, "Baselines and bigrams" (ACL 2012). A document is represented by its set of
hashed n-grams, each scaled by its log-count ratio between the two classes. A linear hinge-loss
model is fitted to these vectors by dual coordinate descent (Hsieh et al., ICML 2008).

Features are word n-grams and word shape n-grams. Shapes let the model recognise all-caps text,
navigation menus and repeated words, even when the words are out of vocabulary.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    distinct,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from tripmill.llm.counting import count_buckets
from tripmill.llm.labelled import MAX_EXAMPLES, sample_examples, fit_logistic, sigmoid
from tripmill.llm.tasks import Columns, id_and_text, list_column, map_texts
from tripmill.llm.texts import Words, gram_hashes
from tripmill.operators.relational import broadcast_if_small
from tripmill.scratch import Scratch, materialize

ACCEPT_SCORE = 0.7

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_WORD_GRAM_SIZES = (1, 2)
_SHAPE_GRAM_SIZES = (1, 2, 3)

# Character classes used in word shapes. All other bytes are treated as lowercase letters.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,;:",
    "!?",
)
_CHAR_CLASS_BY_BYTE = np.zeros(256, np.uint64)
for _kind, _members in enumerate(_CHAR_CLASSES, start=1):
    _CHAR_CLASS_BY_BYTE[list(_members.encode())] = _kind

# Prior for the intercept and slope that map a margin to log odds.
_CALIBRATION_PRIOR = np.array([1.0, 4.0])


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: per-bucket log-count ratios and weights, bias and margin calibration."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        buckets, offsets = _ngram_features(texts)
        values = self.ratios[buckets]
        norms = np.sqrt(segment_sums(values * values, offsets))
        dot_products = segment_sums(values * self.weights[buckets], offsets)
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return sigmoid(self.calibration[0] + self.calibration[1] * margins)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    cost: float = 1.0,
    min_doc_freq: int = 3,
) -> QualityModel:
    """Fit a model on up to `max_examples` documents with `label` 1 (high quality) or 0 (low).

    `cost` trades off hinge loss against regularization. An n-gram is used only if it occurs in at
    least `min_doc_freq` examples. With no training examples, the model accepts every document.
    """

    def extract_class_buckets(batch: pa.RecordBatch) -> np.ndarray:
        buckets, offsets = _ngram_features(batch["text"])
        return (
            buckets + np.repeat(batch["label"].to_numpy(), np.diff(offsets)) * _BUCKETS
        )

    def select_features(batch: pa.RecordBatch) -> Columns:
        buckets, offsets = _ngram_features(batch["text"])
        is_selected = feature_mask.value[buckets]
        bucket_lists = list_column(
            buckets[is_selected].astype(np.int32),
            lengths_to_offsets(is_selected)[offsets],
        )
        return [batch["doc_id"], batch["label"], bucket_lists]

    spark = documents.sparkSession
    labels = labels.select(
        "doc_id", (F.col("label").cast("int") > 0).cast("int").alias("label")
    )
    with Scratch(spark, "quality") as scratch:
        examples = sample_examples(documents, labels, max_examples, scratch)
        negatives, positives = count_buckets(
            examples, extract_class_buckets, 2 * _BUCKETS
        ).reshape(2, -1)
        ratios = _log_count_ratios(positives, negatives, min_doc_freq)
        feature_mask = spark.sparkContext.broadcast(ratios != 0)
        schema = "doc_id bigint, label int, buckets array<int>"
        table = map_texts(examples, select_features, schema).toArrow()

    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    rows = [row.values.to_numpy() for row in table["buckets"]]
    positives = table["label"].to_numpy()[order]
    weights, bias, margins = fit_hinge(
        [rows[i] for i in order], ratios, 2.0 * positives - 1, cost
    )
    features = np.column_stack([np.ones(len(margins)), margins])
    calibration = fit_logistic(features, positives, _CALIBRATION_PRIOR, strength=1.0)
    return QualityModel(ratios, weights.astype(np.float32), bias, calibration)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = ACCEPT_SCORE
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if accepted) for each input row.

    Null or empty texts have no n-grams and are scored on the bias alone. Duplicate rows get
    identical results, and null ids are passed through.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return [batch["doc_id"], broadcast_model.value.scores(batch["text"])]

    scored = map_texts(
        id_and_text(documents), score_batch, "doc_id bigint, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = ACCEPT_SCORE
) -> DataFrame:
    """Drop the rows of `documents` whose id the model rejects, preserving all columns.

    Rows with a null id never match the anti join and are kept.
    """
    rejected = score_quality(documents, model, threshold).filter("predicted = 0")
    rejected = broadcast_if_small(materialize(rejected.select("doc_id"), "rejected"))
    return documents.join(
        rejected, documents["doc_id"] == rejected["doc_id"], "left_anti"
    )


def fit_hinge(
    rows: list[np.ndarray],
    scales: np.ndarray,
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 200,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit a linear SVM by dual coordinate descent and return its weights, bias and row margins.

    Each row lists its feature indices, and its vector is the L2-normalized `scales` of those
    features. `labels` are +1 or -1. As a shrinking heuristic, passes visit only the support
    vectors until they converge, then recheck all rows.
    """
    weights, bias = np.zeros(len(scales)), 0.0
    duals = np.zeros(len(rows))
    margins = np.zeros(len(rows))
    norms = [float(np.linalg.norm(scales[row])) for row in rows]
    rng = np.random.default_rng(0)
    active = all_indices = np.arange(len(rows))
    for _ in range(max_passes):
        max_violation = 0.0
        for i in rng.permutation(active).tolist():
            row = rows[i].astype(np.intp)
            vector = scales[row] / (norms[i] or 1.0)
            margins[i] = weights[row] @ vector + bias
            gradient = labels[i] * margins[i] - 1
            squared_norm = 2.0 if norms[i] else 1.0
            delta = min(max(duals[i] - gradient / squared_norm, 0.0), cost) - duals[i]
            if delta:
                max_violation = max(max_violation, abs(delta) * squared_norm)
                duals[i] += delta
                weights[row] += delta * labels[i] * vector
                bias += delta * labels[i]
        if max_violation < tolerance and len(active) == len(rows):
            break
        active = all_indices if max_violation < tolerance else np.flatnonzero(duals)
    return weights, bias, margins


def _log_count_ratios(
    pos_counts: np.ndarray, neg_counts: np.ndarray, min_doc_freq: int
) -> np.ndarray:
    """Return each bucket's log-count ratio of high-quality to low-quality documents, in nats."""
    frequent = np.flatnonzero(pos_counts + neg_counts >= min_doc_freq)
    pos_counts = pos_counts[frequent] + 1.0
    neg_counts = neg_counts[frequent] + 1.0
    ratios = np.zeros(_BUCKETS, np.float32)
    ratios[frequent] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def _ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram buckets of each text as a ragged array."""
    words = Words.split(texts, lower=False)
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.offsets)
    streams = (hashes, _WORD_GRAM_SIZES), (
        _word_shape_hashes(words, hashes, text_ids),
        _SHAPE_GRAM_SIZES,
    )
    key_prefixes = text_ids << _BUCKET_BITS
    key_arrays = []
    for symbols, sizes in streams:
        for size in sizes:
            buckets = (gram_hashes(symbols, size) >> (64 - _BUCKET_BITS)).view(np.int64)
            in_same_text = text_ids[: len(buckets)] == text_ids[size - 1 :]
            key_arrays.append((buckets | key_prefixes[: len(buckets)])[in_same_text])
    key_dtype = np.min_scalar_type(len(texts) << _BUCKET_BITS)
    keys = distinct(
        np.concatenate(key_arrays, dtype=key_dtype, casting="unsafe")
    ).astype(np.int64)
    return keys & (_BUCKETS - 1), np.searchsorted(
        keys, np.arange(len(texts) + 1) << _BUCKET_BITS
    )


def _word_shape_hashes(
    words: Words, hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last character class and whether it repeats the previous word."""
    first_class = _CHAR_CLASS_BY_BYTE[words.data[words.starts]]
    last_class = _CHAR_CLASS_BY_BYTE[words.data[words.starts + words.lengths - 1]]
    shapes = first_class * 16 + last_class * 2 + 256
    shapes[1:] += (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    return mix64(shapes)
