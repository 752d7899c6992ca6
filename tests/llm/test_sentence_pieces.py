"""Tests for segmentation sampling against exhaustive enumeration, and for round-trip decoding."""

import math
from collections import Counter, defaultdict

import pytest
import sentencepiece

from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tripmill.llm.piece_lattice import piece_table
from tripmill.llm.sentence_pieces import decode_pieces, read_model, sample_segmentations


@pytest.fixture(scope="module")
def model():
    return read_model()


def all_segmentations(model, text, alpha):
    """Map every possible segmentation of `text` to its probability."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def iter_segmentations(remaining):
        if not remaining:
            yield ()
        for size in range(1, len(remaining) + 1):
            if (
                piece_id := processor.piece_to_id(remaining[:size])
            ) != processor.unk_id():
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(remaining[size:])
                )

    log_probs = piece_table(model).log_probs
    normalized = f" {text}".replace(" ", "▁")
    weights = {
        seg: math.exp(alpha * log_probs[list(seg)].sum())
        for seg in iter_segmentations(normalized)
    }
    return {seg: weight / sum(weights.values()) for seg, weight in weights.items()}


def test_sample_frequencies_match_sampling_without_replacement(spark, model):
    exact_probs = all_segmentations(model, "to be", 0.1)
    num_draws = 20_000
    sampled_df = sample_segmentations(
        make_documents_df(spark, ["to be"] * num_draws), model, 3, alpha=0.1
    )
    frequencies = Counter()
    estimates = defaultdict(float)
    for row in collect_rows(sampled_df):
        segmentation = tuple(row["piece_ids"])
        assert math.isclose(row["log_prob"], math.log(exact_probs[segmentation]))
        frequencies[row["sample"], segmentation] += 1 / num_draws
        estimates[segmentation] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / num_draws
        )
    for segmentation, prob in exact_probs.items():
        other_probs = [p for other, p in exact_probs.items() if other != segmentation]
        second_draw_prob = sum(p * prob / (1 - p) for p in other_probs)
        third_draw_prob = sum(
            p * q / (1 - p) * prob / (1 - p - q)
            for i, p in enumerate(other_probs)
            for j, q in enumerate(other_probs)
            if i != j
        )
        actual = [frequencies[sample, segmentation] for sample in range(3)] + [
            estimates[segmentation]
        ]
        assert actual == pytest.approx(
            [prob, second_draw_prob, third_draw_prob, prob], abs=0.012
        )


def test_exhaustive_sampling_returns_each_segmentation_once_with_probability_one(
    spark, model
):
    rows = collect_rows(
        sample_segmentations(make_documents_df(spark, ["then  é"]), model, samples=500)
    )
    segmentations = sorted(tuple(row["piece_ids"]) for row in rows)
    assert segmentations == sorted(all_segmentations(model, "then  é", 0.5))
    assert {row["log_inclusion"] for row in rows} == {0.0}


def test_edge_case_texts_round_trip_losslessly(spark, model):
    documents = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    sampled_df = sample_segmentations(documents, model).cache()
    assert set(collect_sorted_values(sampled_df, "lossless")) == {True}
    decoded = set(
        collect_sorted_values(decode_pieces(sampled_df, model), "doc_id", "text")
    )
    assert decoded == {(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS}
    assert collect_sorted_values(
        sampled_df.filter("doc_id IN (901, 902)"), "n_pieces"
    ) == [0, 0]
    duplicates_df = sampled_df.filter("doc_id = 907").select("piece_ids")
    assert (duplicates_df.count(), duplicates_df.distinct().count()) == (4, 2)


def test_sampling_depends_on_seed_but_not_partitioning(spark, model):
    texts = [generate_text(seed, lang="es") + "\n漢𠀀" for seed in range(30)]
    documents = make_documents_df(spark, texts)
    single_partition_rows = collect_rows(
        sample_segmentations(documents.coalesce(1), model)
    )
    assert_same_rows(
        sample_segmentations(documents.repartition(7), model), single_partition_rows
    )
    assert (
        collect_rows(sample_segmentations(documents.coalesce(1), model, seed=1))
        != single_partition_rows
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert all(
        processor.decode(row["piece_ids"]) == texts[row["doc_id"]]
        for row in single_partition_rows
    )


def test_decoding_handles_null_empty_and_invalid_ids(spark, model):
    # Synthetic malformed inputs; 258 is the piece ID for byte 0xFF.
    id_lists = [None, [], [1, None, -5, 10**6, 2], [258]]
    encoded_df = make_documents_df(
        spark, id_lists, "doc_id bigint, piece_ids array<int>"
    )
    assert collect_sorted_values(decode_pieces(encoded_df, model), "text") == [
        None,
        "",
        "",
        "\ufffd",
    ]
    assert decode_pieces(
        sample_segmentations(make_documents_df(spark, []), model), model
    ).isEmpty()
