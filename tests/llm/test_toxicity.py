"""Tests for the clause grammar and supervised toxicity model. All abusive text is synthetic."""

import random

import numpy as np
import pyarrow as pa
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
from tripmill.llm.clause_grammar import Grammar, Symbol
from tripmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

UNTRAINED = ToxicityModel.of()


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What a fine day.", 0),
        ("An idiot did it.", 1),
        ("YOU IDIOT!", 2),
        ("You’re a total idiot", 2.5),
        ("He isn't an idiot.", 0.05),
        ("Not so. Idiot.", 1),
        ("Not kind but stupid", 1),
        ("She said that he is an idiot.", 0.15),
        ("The note: “Go away. Idiot.” Moron", 1.15),
        ('A 5" disk\nidiot', 1),
        ("I will kill you", 3),
        ("I will never hurt you", 0.15),
        ("I will kill the process", 0),
    ],
)
def test_clause_weights_follow_grammar_rules(text, weight):
    features, _, _ = UNTRAINED.read(pa.array(["not", text]))
    assert np.expm1(features[:, 1]) == pytest.approx([0, weight])


def test_composed_transducer_matches_sequential_application():
    symbols = random.Random(0).choices(list(Symbol), k=20_000)
    expected_symbols = symbols
    expected_weights = np.ones(len(symbols))
    for transducer in Grammar().parts():
        expected_symbols, factors = zip(*transducer.run(expected_symbols))
        expected_weights *= factors
    actual_symbols, actual_weights = zip(*Grammar().compile().run(symbols))
    assert actual_symbols == expected_symbols
    assert np.allclose(actual_weights, expected_weights)


def test_learns_toxic_stems_in_unknown_language(spark):
    def make_text(seed):
        words = generate_text(seed, lang="de").split()
        if seed % 5 == 0:
            words[10:10] = [
                f"grumpf{suffix}" for suffix in generate_text(seed, 2).lower().split()
            ]
        return " ".join(words)

    documents = with_conflicting_columns(
        make_documents_df(spark, [*map(make_text, range(400)), *EDGE_CASE_ROWS])
    )
    labels = [int(seed % 5 == 0) for seed in range(200)] + [
        (901, 0),
        (902, None),
        (None, 1),
    ]
    scored_df = score_toxicity(
        documents, fit_toxicity(documents, make_labels_df(spark, labels))
    )
    assert collect_sorted_values(scored_df.filter("predicted = 1"), "doc_id") == list(
        range(0, 400, 5)
    )
    assert scored_df.count() == 400 + len(EDGE_CASE_ROWS)
    rows_by_id = collect_by_id(scored_df)
    assert (
        0
        < rows_by_id[901]["score"]
        == rows_by_id[902]["score"]
        == rows_by_id[None]["score"]
        < 0.1
    )


def test_stem_shared_with_clean_texts_is_flagged_only_when_frequent(spark):
    def make_text(seed):
        num_occurrences = {0: 4, 1: 1}.get(seed % 5, 0)
        suffixes = generate_text(f"endings {seed}", 4).lower().split()[:num_occurrences]
        return " ".join(
            [
                *(f"grumpf{suffix}" for suffix in suffixes),
                generate_text(seed, lang="de"),
            ]
        )

    documents = make_documents_df(spark, list(map(make_text, range(400))))
    labels_df = make_labels_df(spark, [int(seed % 5 == 0) for seed in range(200)])
    scored_df = score_toxicity(documents, fit_toxicity(documents, labels_df))
    assert collect_sorted_values(scored_df.filter("predicted = 1"), "doc_id") == list(
        range(0, 400, 5)
    )


def test_learns_both_toxic_terms_when_they_always_cooccur(spark):
    texts = [
        generate_text(seed) + " Grumpf zorbel." * (seed % 5 == 0) for seed in range(200)
    ]
    labels_df = make_labels_df(spark, [int(seed % 5 == 0) for seed in range(200)])
    model = fit_toxicity(make_documents_df(spark, texts), labels_df)
    _, clause_counts, _ = model.read(pa.array(["Grumpf!", "Zorbel!", generate_text(1)]))
    assert clause_counts.tolist() == [1, 1, 0]


def test_untrained_model_falls_back_to_lexicon_and_fully_scans_long_texts(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
    texts = [f"{generate_text(1, 100_000)} You moron!", "You are not a moron."]
    scored_df = score_toxicity(make_documents_df(spark, texts), model)
    actual = collect_sorted_values(scored_df, "doc_id", "predicted", "worst_clause")
    assert actual == [(0, 1, "you moron"), (1, 0, "you are not a moron")]
