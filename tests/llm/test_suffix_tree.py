"""Tests for suffix-tree scoring against a recursive reference implementation."""

import math
import random
from collections import Counter
from functools import cache

import pytest

from tests.compare import collect_rows, collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tripmill.llm import key_filter
from tripmill.llm.suffix_tree import TreeSettings, fit_suffix_tree, score_texts

SETTINGS = TreeSettings()
PHRASES = ["the old cat sleeps", "my old cat eats", "the young dog", "A dog sleeps"]


def text(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice([*PHRASES, generate_text(rng.random(), 2)]) for _ in range(12)
    )


def tokens_of(text):
    return (*(text or "").encode().lower().split(), None)


class ReferenceModel:
    def __init__(self, texts):
        self.counts = Counter(
            tokens[start : start + size]
            for tokens in map(tokens_of, texts)
            for size in range(1, SETTINGS.depth + 2)
            for start in range(len(tokens) - size + 1)
        )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[(token,)] + 0.5 for token in self.vocabulary) + 0.5

    @cache
    def state(self, context):
        context_count = self.counts[context]
        probs = {}
        backoff_probs = {}
        for token in self.vocabulary if context_count >= SETTINGS.min_count else ():
            if (count := self.counts[(*context, token)]) >= SETTINGS.min_count:
                backoff_probs[token] = self.probability(context[1:], token)
                prior = (SETTINGS.suffix_weight + SETTINGS.discount) * backoff_probs[
                    token
                ]
                probs[token] = (count - SETTINGS.discount + prior) / (
                    context_count + SETTINGS.suffix_weight
                )
        remaining_mass = 1 - sum(probs.values())
        backoff_weight = remaining_mass / (1 - sum(backoff_probs.values()))
        partial_kl = sum(
            p * math.log(p / backoff_probs[token]) for token, p in probs.items()
        )
        is_retained = (
            context_count * (partial_kl + remaining_mass * math.log(backoff_weight))
            >= SETTINGS.min_divergence
        )
        return (probs, backoff_weight) if is_retained else ({}, 1)

    def probability(self, context, token):
        if not context:
            return (self.counts[(token,)] + 0.5) / self.total
        probs, backoff_weight = self.state(context)
        return probs.get(token) or backoff_weight * self.probability(context[1:], token)

    def score(self, tokens, depth):
        contexts = (tokens[max(i - depth, 0) : i] for i in range(len(tokens)))
        return sum(map(math.log10, map(self.probability, contexts, tokens)))


TRAINING = [*map(text, range(150)), None, "", text(0)]
REFERENCE_MODEL = ReferenceModel(TRAINING)


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(spark):
    tree = fit_suffix_tree(with_conflicting_columns(make_documents_df(spark, TRAINING)))
    contexts_df = tree.vocabulary.filter(f"count >= {SETTINGS.min_count}")
    for level in tree.levels:
        assert 0 < level.states.count() < contexts_df.count()
        contexts_df = level.entries
    rows = [(seed, text(seed)) for seed in range(140, 170)] + EDGE_CASE_ROWS
    scored_rows = collect_rows(
        score_texts(with_conflicting_columns(make_documents_df(spark, rows)), tree)
    )
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        tokens = tokens_of(dict(rows)[row["doc_id"]])
        assert row["n_tokens"] == len(tokens)
        assert row["n_known"] == sum(
            (token,) in REFERENCE_MODEL.counts for token in tokens
        )
        assert row["base_score"] == pytest.approx(
            REFERENCE_MODEL.score(tokens, 0), rel=1e-9
        )
        assert row["score"] == pytest.approx(
            REFERENCE_MODEL.score(tokens, SETTINGS.depth), rel=1e-9
        )
        assert row["doc_id"] not in range(150, 170) or row["score"] > row["base_score"]


def assert_scores_match_reference(spark, tree, reference, **options):
    texts = [*map(text, range(140, 170)), "never seen before", None]
    scored_rows = collect_rows(
        score_texts(make_documents_df(spark, texts), tree, **options)
    )
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        tokens = tokens_of(texts[row["doc_id"]])
        assert row["n_known"] == sum((token,) in reference.counts for token in tokens)
        assert row["base_score"] == pytest.approx(reference.score(tokens, 0), rel=1e-9)
        assert row["score"] == pytest.approx(
            reference.score(tokens, SETTINGS.depth), rel=1e-9
        )


def test_retains_ngrams_at_min_count_in_large_corpus(spark):
    training_texts = [*TRAINING, *["pad " * 1000] * 3100]
    tree = fit_suffix_tree(make_documents_df(spark, training_texts))
    reference = ReferenceModel(training_texts)
    assert_scores_match_reference(spark, tree, reference)
    counts_by_order = Counter(
        len(ngram) for ngram, n in reference.counts.items() if n >= SETTINGS.min_count
    )
    assert [level.entries.count() for level in tree.levels] == [
        counts_by_order[2],
        counts_by_order[3],
        counts_by_order[4],
    ]


def test_scores_are_independent_of_broadcast_limit_and_filter_size(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 8)
    tree = fit_suffix_tree(make_documents_df(spark, TRAINING))
    for max_broadcast in (0, 50):
        assert_scores_match_reference(
            spark, tree, REFERENCE_MODEL, max_broadcast=max_broadcast
        )


@pytest.mark.parametrize(
    "context", [b"", b"the", b"old cat", b"my old cat", b"unseen dog"]
)
def test_every_distribution_sums_to_one(context):
    probs = [
        REFERENCE_MODEL.probability(tuple(context.split()), t)
        for t in [*REFERENCE_MODEL.vocabulary, b"new"]
    ]
    assert sum(probs) == pytest.approx(1)


def test_score_is_zero_without_training_data(spark):
    tree = fit_suffix_tree(make_documents_df(spark, []))
    assert score_texts(make_documents_df(spark, []), tree).isEmpty()
    scored_df = score_texts(make_documents_df(spark, ["two words"]), tree)
    assert collect_sorted_values(scored_df, "n_tokens", "n_known", "score") == [
        (3, 0, 0.0)
    ]


def test_query_plan_does_not_explode_rare_ngrams(spark, capsys):
    tree = fit_suffix_tree(make_documents_df(spark, TRAINING), TreeSettings(depth=0))
    score_texts(make_documents_df(spark, TRAINING), tree, max_broadcast=0).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan
    assert "Join [key" not in plan
