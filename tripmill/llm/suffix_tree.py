"""Score texts with a word-level probabilistic suffix tree.

See Ron, Singer and Tishby, "The power of amnesia" (1996). The root is a unigram model. A longer
context becomes a state if it is frequent and its next-token distribution diverges from that of its
suffix. Each token is scored by the longest state that ends immediately before it.

A state stores discounted probabilities for its frequent next tokens and backs off to its suffix
for all other tokens, which share the remaining mass. Every distribution therefore sums to 1.

All counts are exact and cover the whole training corpus, and the frequency threshold does not
scale with size. The vocabulary and levels grow with the corpus and remain distributed DataFrames.

A token's probability is its unigram probability times a backoff factor for each state that ends
before it, and another factor if that state has an entry for the token. A text's log probability is
therefore a sum of weights, one per n-gram occurrence, which can be looked up in any order.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import lengths_to_offsets, segment_sums
from tripmill.llm.counting import count_keys, count_pairs, hash_key_pairs, sum_weights
from tripmill.llm.key_filter import KeyBloomFilter
from tripmill.llm.tasks import (
    Columns,
    id_and_text,
    repartition_for_write,
    list_column,
    map_texts,
    valid_text,
)
from tripmill.llm.texts import Words
from tripmill.operators.relational import broadcast_if_small, union_all
from tripmill.scratch import Scratch, materialize

MAX_BROADCAST_ENTRIES = 1_000_000

_END_OF_TEXT = 0
_ROOT_PRIOR = 0.5


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting and smoothing a suffix tree.

    Contexts have at most `depth` tokens. An n-gram is frequent if it occurs at least `min_count`
    times. A context is retained if its count times its Kullback-Leibler divergence from its suffix
    is at least `min_divergence` nats. `discount` is subtracted from each entry's count, and the
    suffix's distribution acts as a prior worth `suffix_weight` observations.
    """

    depth: int = 3
    min_count: int = 3
    min_divergence: float = 8.0
    discount: float = 1.0
    suffix_weight: float = 2.0

    def __post_init__(self) -> None:
        if not self.min_count >= self.discount >= 0:
            raise ValueError("the discount must lie between 0 and min_count")


@dataclass(frozen=True)
class Level:
    """The contexts of a single length and their frequent next tokens.

    An entry is a (context, next token) pair. `entries` holds its `key`, `count` and `prob` and, if
    the context is a state, its log10 `gain` over backing off. Pruned contexts inherit the
    probabilities of their suffix, so the longest state always applies. `states` holds each
    retained `context`, its count (`seen`) and the backoff weight for all other tokens (`rest`).
    """

    entries: DataFrame
    states: DataFrame


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree: materialized token counts (`key`, `count`), levels and n-gram weights.

    `weights` holds the `key` and `count` of each n-gram that affects scoring, and what one
    occurrence adds to the unigram score (`base`) and the tree's `score`. Both are relative to a
    text of out-of-vocabulary tokens, so `base` is positive only for unigrams.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    levels: list[Level]
    weights: DataFrame

    @property
    def root_total(self) -> float:
        """The sum of the smoothed unigram counts, including one out-of-vocabulary bucket."""
        return _root_total(self.train_tokens, self.distinct_tokens)


def fit_suffix_tree(
    documents: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree on the `text` column, in one pass per level.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended; a
    null text yields only that token. Tokens and n-grams are identified by 64-bit hashes. Input
    rows are not deduplicated.
    """
    spark = documents.sparkSession
    texts = documents.select(valid_text().alias("text"))
    storage = Scratch(spark, "suffix-tree")
    vocabulary, totals = storage.keep_measured(
        repartition_for_write(
            count_keys(texts, lambda batch: _tokenize(batch["text"])[0])
        ),
        tokens=F.coalesce(F.sum("count"), F.lit(0)),
        distinct=F.count("*"),
    )
    root_total = _root_total(totals["tokens"], totals["distinct"])
    parents = vocabulary.withColumn("prob", (F.col("count") + _ROOT_PRIOR) / root_total)
    levels, n_parents = [], totals["distinct"]
    while len(levels) < settings.depth and n_parents:
        bloom = KeyBloomFilter.of(
            parents.where(F.col("count") >= settings.min_count), n_parents
        )
        with Scratch(spark, "level") as scratch:
            counts = _count_sequences(texts, len(levels) + 2, bloom, settings.min_count)
            counts, metrics = scratch.keep_measured(counts, size=F.count("*"))
            levels.append(_fit_level(counts, parents, settings, scratch, storage))
        parents = levels[-1].entries
        n_parents = metrics["size"]
    weights = storage.keep(_compute_weights(vocabulary, levels))
    return SuffixTree(vocabulary, totals["tokens"], totals["distinct"], levels, weights)


def score_texts(
    documents: DataFrame, tree: SuffixTree, max_broadcast: int = MAX_BROADCAST_ENTRIES
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the text's log10 probability under the full tree, and `base_score` under the unigram
    model alone. `n_known` counts in-vocabulary tokens. A null or empty text is scored as a single
    end-of-text token. Duplicate rows get identical results, and null ids are passed through. A
    tree fitted on no data scores every text as 0.

    Up to `max_broadcast` of the most frequent n-grams are broadcast and scored map-side. The rest
    are looked up in shards of the weights, so no shard has a hot key and the limit does not affect
    the scores.
    """
    min_count, n_rare = _find_broadcast_threshold(tree.weights, max_broadcast)
    is_common = F.col("count") >= min_count
    common_weights = (
        tree.weights.where(is_common).select("key", "base", "score").toArrow()
    )
    keys, bases, scores = (column.to_numpy() for column in common_weights.columns)
    rare_df = tree.weights.where(~is_common)
    sc = documents.sparkSession.sparkContext
    max_order = len(tree.levels) + 1
    lookup_bc = sc.broadcast(
        (pd.Index(keys), bases, scores, KeyBloomFilter.of(rare_df, n_rare))
    )

    def score_common_sequences(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            *_score_block(batch["text"], max_order, *lookup_bc.value),
        ]

    schema = (
        "doc_id bigint, n_tokens bigint, known bigint, base double, score double, "
        "rare array<bigint>"
    )
    partial_df = map_texts(id_and_text(documents), score_common_sequences, schema)
    partial_df = materialize(
        partial_df.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    rare_weights = rare_df.selectExpr(
        "key",
        "double(base > 0) AS rare_known",
        "base AS rare_base",
        "score AS rare_score",
    )
    rare_sums = sum_weights(
        partial_df.selectExpr("row", "rare AS keys"), rare_weights, n_rare
    )
    oov_score = F.col("n_tokens") * math.log10(_ROOT_PRIOR / tree.root_total)
    return (
        partial_df.withColumn("as_unknown", oov_score)
        .join(rare_sums, "row", "left")
        .fillna(0, ["rare_known", "rare_base", "rare_score"])
        .selectExpr(
            "doc_id",
            "n_tokens",
            "known + bigint(rare_known) AS n_known",
            "as_unknown + base + rare_base AS base_score",
            "as_unknown + score + rare_score AS score",
        )
    )


def _root_total(n_tokens: int, vocab_size: int) -> float:
    return n_tokens + _ROOT_PRIOR * (vocab_size + 1)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of each text as a ragged array of (values, offsets)."""
    words = Words.split(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_OF_TEXT)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _iter_ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the keys of the n-grams ending at each token and a validity mask."""
    keys = tokens
    is_valid = np.ones(len(tokens), bool)
    yield keys, is_valid
    for _ in range(1, max_order):
        keys = hash_key_pairs(np.roll(keys, 1), keys)
        is_valid = _with_preceding(is_valid, offsets)
        yield keys, is_valid


def _with_preceding(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether `mask` is set for both each token and its predecessor in the same text."""
    pair_mask = mask & np.roll(mask, 1)
    pair_mask[offsets[:-1]] = False
    return pair_mask


def _count_sequences(
    texts: DataFrame, order: int, bloom: KeyBloomFilter, min_count: int
) -> DataFrame:
    """Count the frequent n-grams of one order, including their `context` and `suffix` keys.

    The context and suffix are at least as frequent as the n-gram itself, so it is counted only if
    both pass the Bloom filter.
    """
    bloom_bc = texts.sparkSession.sparkContext.broadcast(bloom)

    def extract_candidate_pairs(batch: pa.RecordBatch) -> np.ndarray:
        tokens, offsets = _tokenize(batch["text"])
        *_, (keys, is_valid) = _iter_ngram_keys(tokens, offsets, order - 1)
        indices = np.flatnonzero(
            _with_preceding(is_valid & bloom_bc.value.may_hold(keys), offsets)
        )
        return np.column_stack([keys[indices - 1], keys[indices]])

    return count_pairs(texts, extract_candidate_pairs, min_count).toDF(
        "key", "context", "suffix", "count"
    )


def _fit_level(
    counts: DataFrame,
    parents: DataFrame,
    settings: TreeSettings,
    scratch: Scratch,
    storage: Scratch,
) -> Level:
    """Smooth each context's next-token distribution and prune those too close to their suffix."""
    suffixes = broadcast_if_small(parents).selectExpr(
        "key AS suffix", "prob AS inherited"
    )
    ngrams = scratch.keep(counts.join(suffixes, "suffix").drop("suffix"))
    prior_weight = settings.suffix_weight + settings.discount
    smoothed = F.col("count") - settings.discount + prior_weight * F.col("inherited")
    total = F.col("seen") + settings.suffix_weight

    context_sums = ngrams.groupBy("context").agg(
        F.sum(F.col("count") - settings.discount).alias("taken"),
        F.sum("inherited").alias("covered"),
        F.sum(smoothed).alias("mass"),
        F.sum(smoothed * F.log(smoothed / F.col("inherited"))).alias("log_ratios"),
    )
    # Derive the backoff weight from counts: when the next token is almost certain, one minus the
    # sum of the entry probabilities would round to zero.
    residual = F.greatest(1 - F.col("covered"), F.lit(sys.float_info.epsilon))
    backoff = (
        (F.col("seen") - settings.discount - F.col("taken")) / residual + prior_weight
    ) / total
    entry_divergence = (F.col("log_ratios") - F.col("mass") * F.log(total)) / total
    divergence = entry_divergence + backoff * residual * F.log(backoff)
    states = storage.keep(
        context_sums.join(
            parents.selectExpr("key AS context", "count AS seen"), "context"
        )
        .where(F.col("seen") * divergence >= settings.min_divergence)
        .select("context", "seen", backoff.alias("rest"))
    )

    smoothed_prob = smoothed / total
    entries = ngrams.join(broadcast_if_small(states), "context", "left").select(
        "key",
        "count",
        F.coalesce(smoothed_prob, "inherited").alias("prob"),
        F.log10(smoothed_prob / (F.col("rest") * F.col("inherited"))).alias("gain"),
    )
    return Level(storage.keep(entries), states)


def _compute_weights(vocabulary: DataFrame, levels: list[Level]) -> DataFrame:
    """Sum the unigram weight, entry gain and log backoff weight of each n-gram."""
    unigram_weight = F.log10(F.col("count") / _ROOT_PRIOR + 1)
    weight_dfs = [
        vocabulary.withColumns({"base": unigram_weight, "score": unigram_weight})
    ]
    for level in levels:
        weight_dfs += [
            level.entries.where("gain IS NOT NULL").selectExpr(
                "key", "count", "gain AS score"
            ),
            level.states.selectExpr(
                "context AS key", "seen AS count", "log10(rest) AS score"
            ),
        ]
    by_ngram = union_all(weight_dfs).fillna(0, "base").groupBy("key", "count")
    return by_ngram.agg(F.sum("base").alias("base"), F.sum("score").alias("score"))


def _find_broadcast_threshold(
    weights: DataFrame, max_broadcast: int
) -> tuple[int, int]:
    """Return the lowest count met by at most `max_broadcast` rows, and how many fall below it."""
    histogram = sorted(weights.groupBy("count").agg(F.count("*")).collect())
    min_count = 0
    n_rare = 0
    total = sum(n_rows for _, n_rows in histogram)
    for count, n_rows in histogram:
        if total - n_rare <= max_broadcast:
            break
        min_count, n_rare = count + 1, n_rare + n_rows
    return min_count, n_rare


def _score_block(
    texts: pa.Array,
    max_order: int,
    common_keys: pd.Index,
    bases: np.ndarray,
    scores: np.ndarray,
    rare_filter: KeyBloomFilter,
) -> Columns:
    """Return per-text token counts, partial sums over common n-grams, and rare keys to look up."""
    tokens, token_offsets = _tokenize(texts)
    by_order = zip(*_iter_ngram_keys(tokens, token_offsets, max_order))
    keys, is_valid = (np.column_stack(columns).ravel() for columns in by_order)
    keys = keys[is_valid]
    offsets = lengths_to_offsets(is_valid)[token_offsets * max_order]
    indices = common_keys.get_indexer(keys)
    hits = np.flatnonzero(indices >= 0)
    misses = np.flatnonzero(indices < 0)
    misses = misses[rare_filter.may_hold(keys[misses])]
    base = bases[indices[hits]]
    score = scores[indices[hits]]
    bounds = hits.searchsorted(offsets)
    return [
        np.diff(token_offsets),
        np.diff(lengths_to_offsets(base > 0)[bounds]),
        segment_sums(base, bounds),
        segment_sums(score, bounds),
        list_column(keys[misses], misses.searchsorted(offsets)),
    ]
