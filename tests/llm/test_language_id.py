"""Test language profiles against naive n-gram counting and on held-out documents."""

from collections import Counter

import pytest

from tests.compare import collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tripmill.llm.language_id import fit_profiles, identify_languages

COLUMNS = "doc_id bigint, text string, lang string"
TRAINING = [
    (seed, generate_text(seed, 300, lang), lang)
    for seed in range(10)
    for lang in SYLLABLES
]


def top_ngrams(texts, limit):
    counts = Counter()
    for word in "".join(
        c if c.isalpha() else " " for c in " ".join(texts).lower()
    ).split():
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        *TRAINING,
        (50, generate_text(50), None),
        (51, None, "xx"),
        (52, "123", "xx"),
    ]
    return fit_profiles(
        with_conflicting_columns(make_documents_df(spark, rows, COLUMNS)), 200
    )


def test_classifies_held_out_documents_by_out_of_place_distance(spark, profiles):
    cases = [
        (generate_text(seed, 25, lang), lang)
        for seed in range(100, 110)
        for lang in SYLLABLES
    ]
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(spark, [c[0] for c in cases]), profiles, 50
        )
    )
    for doc_id, (text, lang) in enumerate(cases):
        lang_profile = top_ngrams([row[1] for row in TRAINING if row[2] == lang], 200)
        doc_profile = enumerate(top_ngrams([text], 50))
        distance = sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 200
            for rank, ngram in doc_profile
        )
        assert predictions[doc_id]["lang_pred"] == lang
        assert predictions[doc_id]["score"] == pytest.approx(1 - distance / (50 * 200))


def test_texts_without_letters_are_undetermined(spark, profiles):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "12 + ½ 🙂"), *EDGE_CASE_ROWS])
    )
    predictions_df = identify_languages(documents_df, profiles)
    undetermined = collect_sorted_values(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == [(doc_id, 0.0) for doc_id in (1, 901, 902, 903)]
    assert collect_sorted_values(
        predictions_df.filter("lang_pred = 'en'"), "doc_id"
    ) == [None, 905, 907, 907]


def test_language_ties_are_broken_alphabetically(spark):
    duplicates_df = make_documents_df(
        spark, [(1, "same", "b"), (2, "same", "a")], COLUMNS
    )
    assert collect_sorted_values(
        identify_languages(duplicates_df, fit_profiles(duplicates_df)), "lang_pred"
    ) == ["a", "a"]


def test_all_texts_are_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, [], COLUMNS)
    profiles = fit_profiles(empty_df)
    assert identify_languages(empty_df, profiles).isEmpty()
    assert profiles.nearest("words", 300) == ("und", 0.0)
