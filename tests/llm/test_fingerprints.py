"""Test feature selection against a naive implementation, and similarity against known overlaps."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from tests.compare import collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tripmill.llm import fingerprints
from tripmill.llm.fingerprints import (
    MIN_VOTES,
    WINDOW,
    fingerprint_texts,
    fit_rarity,
    likeness,
)

TEXTS = [generate_text(seed, 150, "de") for seed in range(8)] + [
    "",
    "short",
    "ab" * 90,
    "y" * 31,
]


def entropy_classes(text):
    data = (text.encode() + b"\n").ljust(WINDOW, b"\xff")
    windows = (Counter(data[i : i + WINDOW]) for i in range(len(data) - WINDOW + 1))
    return [
        sum(round(4 * n * math.log2(n)) for n in counts.values()) for counts in windows
    ]


@pytest.fixture(scope="module")
def rarity(spark):
    return fit_rarity(make_documents_df(spark, TEXTS))


def test_entropy_classes_are_ranked_by_corpus_frequency(rarity):
    counts = Counter(
        entropy_class for text in TEXTS for entropy_class in entropy_classes(text)
    )
    high_entropy_classes = [
        entropy_class for entropy_class in counts if entropy_class < 500
    ]
    assert sorted(high_entropy_classes, key=rarity.__getitem__) == sorted(
        high_entropy_classes, key=lambda c: (counts[c], c)
    )


@pytest.mark.parametrize("segment_bytes", [100, 2**16])
def test_selects_windows_that_reach_min_votes(rarity, monkeypatch, segment_bytes):
    monkeypatch.setattr(fingerprints, "_SEGMENT_BYTES", segment_bytes)
    data, offsets = fingerprints._to_padded_bytes(pa.array(TEXTS))
    expected = []
    for text, offset in zip(TEXTS, offsets):
        keys = [
            (rarity[entropy_class], i)
            for i, entropy_class in enumerate(entropy_classes(text))
        ]
        key_windows = (
            keys[max(end - WINDOW, 0) : end] for end in range(1, len(keys) + WINDOW)
        )
        votes = Counter(min(key_window)[1] for key_window in key_windows)
        expected += [
            offset + 2 * WINDOW + i for i in sorted(votes) if votes[i] >= MIN_VOTES
        ]
    assert fingerprints._select_features(data, rarity).tolist() == expected


@pytest.mark.parametrize("words", [400, 20_000])
def test_similarity_tracks_overlap_regardless_of_position(spark, rarity, words):
    original = generate_text(1, words, "de")
    unrelated = generate_text(2, words, "de")
    overlaps = [0, 0.25, 0.5, 0.9, 1]
    prefix_lengths = [int(overlap * len(original)) for overlap in overlaps]
    rows = [
        (i, original, unrelated[length : len(original)] + original[:length])
        for i, length in enumerate(prefix_lengths)
    ]
    pairs_df = make_documents_df(
        spark, rows, "doc_id bigint, text string, other string"
    )
    actual = collect_by_id(fingerprint_texts(pairs_df, rarity, versus=["other"]))
    similarities = [actual[i]["near_other"] for i in range(len(overlaps))]
    assert similarities == sorted(similarities)
    assert similarities[-1] == 1
    assert all(
        0.45 * overlap <= score <= overlap + 0.1
        for overlap, score in zip(overlaps, similarities)
    )
    reverse_similarity = likeness(
        actual[2]["other_fingerprint"], actual[2]["fingerprint"]
    )
    assert reverse_similarity == pytest.approx(similarities[2])


@pytest.mark.parametrize("length", [8, 20, 60, 120])
def test_short_text_scores_half_overlap_above_unrelated_text(rarity, length):
    original = generate_text(1, lang="de")[:length]
    unrelated = generate_text(2, lang="es")[:length]
    texts = pa.array(
        [original, original[: length // 2] + unrelated[length // 2 :], unrelated]
    )
    original_digest, half_digest, unrelated_digest = map(
        str, fingerprints.compute_digests(texts, rarity)
    )
    assert (
        likeness(original_digest, unrelated_digest)
        < 0.1
        < likeness(original_digest, half_digest)
        < 0.6
    )


def test_short_text_is_similar_to_slightly_longer_text_without_fine_filter(rarity):
    short, longer = fingerprints.compute_digests(
        pa.array([generate_text(1)[:155], generate_text(1)[:165]]), rarity
    )
    assert (len(short.fine), len(longer.fine)) == (1, 0)
    assert short.likeness(longer) > 0.7


def test_identical_edge_case_texts_have_identical_fingerprints(spark, rarity):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS * 2)
    )
    fingerprints_df = fingerprint_texts(documents_df, rarity, carry=["score"])
    assert collect_sorted_values(fingerprints_df, "score") == ["mine"] * 2 * len(
        EDGE_CASE_ROWS
    )
    distinct_fingerprints = set(collect_sorted_values(fingerprints_df, "fingerprint"))
    assert len(distinct_fingerprints) == len({text or "" for _, text in EDGE_CASE_ROWS})
    assert all(
        likeness(fingerprint, fingerprint) == 1 for fingerprint in distinct_fingerprints
    )


def test_empty_input_returns_no_fingerprints(spark):
    empty_df = make_documents_df(spark, [])
    assert fingerprint_texts(empty_df, fit_rarity(empty_df)).isEmpty()
