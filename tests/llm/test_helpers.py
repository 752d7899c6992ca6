"""Test the word splitting, hashing, counting, grouping and connected-components helpers."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
)
from tripmill.llm import components
from tripmill.llm.counting import count_keys, sum_weights
from tripmill.llm.labelled import sample_examples
from tripmill.llm.tasks import id_and_text, map_groups
from tripmill.llm.texts import Words
from tripmill.scratch import Scratch


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("abAéÉ\x00\x1f\xa0 \t\x0b\r", max_size=80), min_size=1)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_long_word_hashes_depend_on_every_position():
    words = [
        "a" * i + "b" + "a" * (size - i) for size in range(45) for i in range(size + 1)
    ]
    assert len(set(Words.split(pa.array(words)).hashes().tolist())) == len(words)


def test_count_keys_returns_exact_counts(spark):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        generate_text(seed) for seed in range(50)
    ]
    expected = Counter(Words.split(pa.array(texts)).hashes().view(np.int64).tolist())
    counts_df = count_keys(
        make_documents_df(spark, texts),
        lambda batch: Words.split(batch["text"]).hashes(),
    )
    assert collect_sorted_values(counts_df, "key", "count") == sorted(expected.items())


def test_groups_are_not_split_across_batches(spark):
    def compute_group_sizes(batch, offsets):
        return [batch["key"].take(offsets[:-1]), np.diff(offsets)]

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    keys_df = session.range(900).selectExpr("floor(sqrt(id)) AS key")
    sizes_df = map_groups(
        keys_df, "key", compute_group_sizes, "key bigint, size bigint"
    )
    assert collect_sorted_values(sizes_df, "key", "size") == [
        (key, 2 * key + 1) for key in range(30)
    ]


@pytest.mark.parametrize("edges_per_task", [0, 1000])
def test_components_are_independent_of_merge_strategy(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", edges_per_task)
    ids = random.Random(1).sample(range(-50, 50), 40)
    chains = ids[:30], ids[30:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    with Scratch(spark, "test") as scratch:
        components_df = components.label_components(
            make_documents_df(spark, edges, components.EDGE_SCHEMA), scratch
        )
        expected = sorted((node, min(chain)) for chain in chains for node in chain)
        assert collect_sorted_values(components_df, "id", "component") == expected


def test_sample_examples_respects_limit_and_requires_label_and_text(spark):
    documents_df = make_documents_df(spark, [generate_text(seed) for seed in range(20)])
    labels_df = make_labels_df(spark, [None] * 10 + [1] * 90)
    with Scratch(spark, "test") as scratch:
        sampled_ids = collect_sorted_values(
            sample_examples(documents_df, labels_df, 6, scratch), "doc_id"
        )
    assert len(sampled_ids) == 6
    assert set(sampled_ids) <= set(range(10, 20))


def test_invalid_utf8_is_replaced(spark):
    # The corrupted text is synthetic test data.
    corrupted_df = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS STRING) AS text"
    )
    assert collect_sorted_values(id_and_text(corrupted_df), "text") == ["a\ufffdb"]


def test_weights_are_summed_for_every_listed_key(spark):
    rng = random.Random(0)
    keys = [rng.randrange(-(2**63), 2**63) for _ in range(12)]
    weights = [(key, float(i), 1.0) for i, key in enumerate([*keys[:5], keys[0]])]
    key_lists = [(row_id, rng.choices(keys, k=row_id % 9)) for row_id in range(60)]
    expected = [
        (row_id, sum(matched_weights), float(len(matched_weights)))
        for row_id, row_keys in key_lists
        if (
            matched_weights := [
                size
                for row_key in row_keys
                for key, size, _ in weights
                if key == row_key
            ]
        )
    ]
    sums_df = sum_weights(
        make_documents_df(
            spark, key_lists, "row bigint, keys array<bigint>"
        ).repartition(3),
        make_documents_df(spark, weights, "key bigint, size double, hits double"),
        len(weights),
    )
    assert sorted(map(tuple, sums_df.collect())) == expected
