"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.compare import collect_sorted_values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tripmill.llm.chosen_path import ChosenPathConfig
from tripmill.llm.near_dedup import drop_near_duplicates, near_duplicate_groups

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_groups(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    shingles.pop(None, None)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in sorted(shingles)
    ]


def mutate_text(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_text(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force_including_edge_cases(spark, size):
    rng = random.Random(size)
    texts = [
        mutate_text(generate_text(seed % 25), rng.randrange(7), rng)
        for seed in range(200)
    ]
    texts += [make_numbered_text(start, start + 60) for start in range(0, 150, 5)]
    texts += [
        "one",
        "ONE\n",
        "one two",
        "One\ttwo",
        "É",
        "é",
        LONG_TEXT + " more",
        None,
        "",
    ]
    # Jaccard similarity boundary: 8/10 meets the 0.8 threshold, while 79/99 is just below it.
    texts += [make_numbered_text(1000, 1000 + count + size - 1) for count in (8, 10)]
    texts += [make_numbered_text(2000, 2000 + count + size - 1) for count in (79, 99)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows)), size
    )
    assert collect_sorted_values(groups_df, *COLUMNS) == brute_force_groups(rows, size)


def test_large_cluster_spanning_leaves_and_chunks_matches_brute_force(spark):
    rng = random.Random(3)
    base_text = generate_text("crowd", 100)
    variants = [mutate_text(base_text, rng.randrange(9), rng) for _ in range(250)]
    distant_variants = [mutate_text(text, 4, rng) for text in variants[:60]]
    extended_texts = [f"{base_text} {generate_text(seed, 120)}" for seed in range(60)]
    rows = list(
        enumerate(distant_variants + variants + extended_texts + [base_text] * 100)
    )
    config = ChosenPathConfig(leaf_size=20, task_size=100)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), 2, config, chunk_shingles=40_000
    )
    assert collect_sorted_values(groups_df, *COLUMNS) == brute_force_groups(rows, 2)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, generate_text(1)),
        (2, generate_text(1).upper() + " end"),
        (3, generate_text(3)),
        *EDGE_CASE_ROWS,
    ]
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        None,
        1,
        3,
        *range(901, 908),
    ]


def test_duplicate_id_is_grouped_by_its_largest_text(spark):
    long_text = generate_text(1, 90)
    short_text = generate_text(2, 60)
    rows = [(1, short_text), (1, long_text), (2, short_text), (3, f"{long_text} more")]
    groups_df = near_duplicate_groups(make_documents_df(spark, rows))
    assert collect_sorted_values(groups_df, "doc_id", "component_id", "n_rows") == [
        (1, 1, 2),
        (2, 2, 1),
        (3, 1, 1),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathConfig(threshold=1).trees
        == 1
        < ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
    )
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)
