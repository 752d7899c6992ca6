"""Test embedding deduplication against a brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.builders import INF, NAN
from tests.compare import collect_sorted_values
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tripmill.llm.embedding_dedup import _plan_tiles, embedding_groups

COLUMNS = "vec_id", "n_links", "component_id", "kept"


def collect_embedding_groups(spark, rows, element_type="double", **kwargs):
    vectors_df = make_documents_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return collect_sorted_values(
        embedding_groups(with_conflicting_columns(vectors_df), **kwargs), *COLUMNS
    )


@pytest.mark.parametrize("tile_rows", [150, 10_000])
def test_links_and_groups_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(200, 16)) * np.linspace(2, 0.5, 16)
    cluster_ids = np.append(rng.integers(200, size=1000), np.zeros(500, int))
    vectors = (centroids[cluster_ids] + rng.normal(size=(1500, 16)) * 0.3).astype(
        np.float32
    )
    vectors[::7] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency, labels = unit_vectors @ unit_vectors.T >= 0.95, np.arange(
        len(unit_vectors)
    )
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    expected = [
        (i, adjacency[i].sum() - 1, label, i == label) for i, label in enumerate(labels)
    ]
    assert (
        collect_embedding_groups(
            spark, vectors.tolist(), "float", tile_numbers=16 * tile_rows
        )
        == expected
    )


def test_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [INF, 1.0],
        [-INF, 1.0],
    ] * 2
    parallel = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    unmatched = [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [1.0, 1.0])]
    assert collect_embedding_groups(spark, invalid + parallel + unmatched) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(14)),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)),
        *((vec_id, 0, vec_id, True) for vec_id in (23, 24)),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_embedding_groups(spark, []) == []


def test_tile_plan_splits_skewed_band_and_prunes_distant_tile_pairs():
    tile_plan = _plan_tiles([(0, 4), (1, 4), (2, 35), (200, 9)], tile_rows=10, reach=40)
    actual = [
        (row["first"], row["tiles"], row["lowest"], row["highest"]) for row in tile_plan
    ]
    assert actual == [(0, 1, 0, 4), (0, 1, 0, 4), (1, 4, 0, 4), (5, 1, 5, 5)]
