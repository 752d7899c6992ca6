"""Tests for the quality classifier's held-out accuracy and its solver's local optimality."""

import numpy as np
import pytest

from tests.compare import collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    make_labels_df,
    generate_text,
    with_conflicting_columns,
)
from tripmill.llm.quality import (
    fit_hinge,
    fit_quality,
    filter_by_quality,
    score_quality,
)

# Synthetic corruptions: all-caps exclamations, menu-style separators and repeated words.
TEXT_CORRUPTIONS = [
    lambda words: "!! ".join(words).upper(),
    " | ".join,
    lambda words: " ".join(word for word in words[:8] for _ in range(10)),
]


def make_mixed_quality_texts(seeds, lang="en"):
    """Generate one text per seed, corrupting those at even indices."""
    texts = [generate_text(seed, lang=lang) for seed in seeds]
    return [
        text if i % 2 else TEXT_CORRUPTIONS[i % 3](text.split())
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    documents = with_conflicting_columns(
        make_documents_df(spark, make_mixed_quality_texts(range(120)) + EDGE_CASE_ROWS)
    )
    labels = [i % 2 for i in range(120)] + [
        (901, None),
        (902, 1),
        (907, 1),
        (907, 1),
        (None, 0),
    ]
    return fit_quality(documents, make_labels_df(spark, labels))


@pytest.mark.parametrize("lang", ["en", "es"])
def test_drops_held_out_low_quality_texts_in_seen_and_unseen_languages(
    spark, model, lang
):
    documents = with_conflicting_columns(
        make_documents_df(spark, make_mixed_quality_texts(range(500, 560), lang))
    )
    filtered_df = filter_by_quality(documents, model)
    assert filtered_df.columns == documents.columns
    assert collect_sorted_values(filtered_df, "doc_id") == list(range(1, 60, 2))


def test_scores_all_edge_case_rows(spark, model):
    scored_df = score_quality(make_documents_df(spark, EDGE_CASE_ROWS), model)
    rows_by_id = collect_by_id(scored_df)
    assert (scored_df.count(), scored_df.distinct().count()) == (
        len(EDGE_CASE_ROWS),
        len(rows_by_id),
    )
    assert all(0 <= row["score"] <= 1 for row in rows_by_id.values())
    assert rows_by_id[901]["score"] == rows_by_id[902]["score"]
    assert rows_by_id[905]["predicted"] == rows_by_id[None]["predicted"] == 1


def test_accepts_all_documents_without_training_data(spark):
    model = fit_quality(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
    assert (
        filter_by_quality(
            make_documents_df(spark, make_mixed_quality_texts(range(4))), model
        ).count()
        == 4
    )


def test_fitted_weights_are_locally_optimal():
    rng = np.random.default_rng(0)
    rows = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(80)]
    scales = rng.normal(size=12)
    vectors = np.zeros((80, 13))
    for vector, row in zip(vectors, rows):
        vector[row], vector[-1] = scales[row] / np.linalg.norm(scales[row]), 1
    labels = np.sign(vectors @ rng.normal(size=13) + rng.normal(size=80) * 0.3)

    def objective(params):
        return (
            params @ params / 2 + np.maximum(0, 1 - labels * (vectors @ params)).sum()
        )

    weights, bias, _ = fit_hinge(
        rows, scales, labels, cost=1.0, tolerance=1e-7, max_passes=5000
    )
    fitted_params = np.append(weights, bias)
    assert objective(fitted_params) <= min(
        map(objective, fitted_params + rng.normal(size=(500, 13)) * 0.01)
    )
