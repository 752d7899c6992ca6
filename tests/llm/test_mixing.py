"""Tests that domain mixtures meet their token targets, including for ambiguous documents."""

import numpy as np
import pytest

from tests.compare import collect_rows, collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tripmill.llm.mixing import apply_mixture, fit_domains, plan_mixture

LABELS_SCHEMA = "doc_id bigint, label string"
LANGUAGES = ["en"] * 300 + ["de"] * 150 + ["es"] * 100
MONOLINGUAL_TEXTS = [
    generate_text(seed, 40, lang) for seed, lang in enumerate(LANGUAGES)
]
BILINGUAL_TEXTS = [
    f"{generate_text(seed, 3, 'en')} {generate_text(seed, 3, 'es')}"
    for seed in range(200)
]
WEIGHTS = {"de": 1, "en": 1, "es": 2}


@pytest.fixture(scope="module")
def documents(spark):
    return with_conflicting_columns(
        make_documents_df(spark, MONOLINGUAL_TEXTS + BILINGUAL_TEXTS)
    )


@pytest.fixture(scope="module")
def classifier(spark, documents):
    labels = [lang if i % 2 else None for i, lang in enumerate(LANGUAGES)]
    return fit_domains(documents, make_documents_df(spark, labels, LABELS_SCHEMA))


def tokens_per_domain(rows, weight_col):
    return sum(
        row[weight_col] * row["n_tokens"] * np.array(row["posteriors"]) for row in rows
    )


def test_expected_and_sampled_token_counts_match_targets(documents, classifier):
    mixture = plan_mixture(documents, classifier, WEIGHTS | {"absent": 5})
    rows = list(collect_by_id(mixture.rows.orderBy("doc_id")).values())
    assert [row["domain"] for row in rows[: len(MONOLINGUAL_TEXTS)]] == LANGUAGES
    assert sum(max(row["posteriors"]) < 0.9 for row in rows) > 50
    targets = np.array([0.25, 0.25, 0.5]) * (550 * 40 + 200 * 6)
    assert mixture.reached
    assert tokens_per_domain(rows, "rate") == pytest.approx(targets, rel=1e-3)
    assert tokens_per_domain(rows, "copies") == pytest.approx(targets, rel=0.2)
    assert all(
        0 <= row["rate"] <= 4 and abs(row["copies"] - row["rate"]) < 1 for row in rows
    )
    mixed_df = apply_mixture(documents, mixture)
    assert mixed_df.columns == documents.columns
    assert collect_sorted_values(mixed_df, "doc_id") == [
        r["doc_id"] for r in rows for _ in range(r["copies"])
    ]


def test_scarcest_domain_limits_total_without_upsampling(documents, classifier):
    rows = collect_rows(plan_mixture(documents, classifier, WEIGHTS, max_rate=1).rows)
    token_counts = tokens_per_domain(rows, "rate")
    assert token_counts / token_counts.sum() == pytest.approx(
        [0.25, 0.25, 0.5], abs=1e-3
    )
    assert 0.9 < max(row["rate"] for row in rows) <= 1


def test_scarce_domain_with_confident_posteriors_is_fully_sampled(spark, classifier):
    mixture = plan_mixture(
        make_documents_df(spark, MONOLINGUAL_TEXTS), classifier, WEIGHTS, max_rate=1
    )
    assert mixture.reached
    assert mixture.expected["es"] == pytest.approx(100 * 40, rel=1e-3)


def test_reports_infeasible_targets(documents, classifier):
    mixture = plan_mixture(
        documents, classifier, {"es": 1}, total_tokens=1e5, max_rate=2
    )
    assert not mixture.reached
    assert set(collect_sorted_values(mixture.rows.filter("domain = 'es'"), "rate")) == {
        2.0
    }


def test_preserves_edge_case_rows_when_no_target_domain_is_known(spark, classifier):
    documents = make_documents_df(spark, EDGE_CASE_ROWS)
    mixture = plan_mixture(documents, classifier, {"absent": 1}, max_rate=1)
    rows_by_id = collect_by_id(mixture.rows)
    assert [rows_by_id[doc_id]["n_tokens"] for doc_id in (901, 902, 905)] == [
        0,
        0,
        120_000,
    ]
    assert rows_by_id[901]["posteriors"] == pytest.approx(np.exp(classifier.log_priors))
    assert collect_sorted_values(
        apply_mixture(documents, mixture), "doc_id"
    ) == collect_sorted_values(documents, "doc_id")


def test_empty_input_returns_empty_mixture(spark):
    empty_df = make_documents_df(spark, [])
    classifier = fit_domains(empty_df, make_documents_df(spark, [], LABELS_SCHEMA))
    assert classifier.domains == ["unknown"]
    assert apply_mixture(
        empty_df, plan_mixture(empty_df, classifier, WEIGHTS)
    ).isEmpty()
