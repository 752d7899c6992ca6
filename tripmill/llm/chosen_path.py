"""Generate candidate pairs for a set similarity join using Chosen Path trees.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018). Each set
is embedded as a MinHash signature of 128 tokens. A tree node selects 1 / threshold signature
positions on average, and has one child per selected position and token. A pair at the threshold
thus shares one node per level on average, while less similar pairs quickly diverge. Small nodes
are compared by brute force, and independent trees are built to reach the target recall.

Downstream steps only need connectivity, so no node emits more edges than it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    uniform,
)
from tripmill.llm.components import EDGE_SCHEMA, merge_labels
from tripmill.llm.tasks import (
    Columns,
    repartition_for_write,
    join_summary,
    map_batches,
    map_groups,
)
from tripmill.llm.texts import text_bytes
from tripmill.operators.relational import broadcast_if_small, union_all
from tripmill.scratch import Scratch

SIGNATURE_LENGTH = 128

_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_LEVELS_PER_SHUFFLE = 4
_SAFETY_DEVIATIONS = 4.5


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold, target recall and size limits for a Chosen Path search.

    A pair whose Jaccard similarity equals `threshold` is found with probability `recall` if its
    nodes become leaves by level `depth`. More similar pairs, and pairs in sparser regions of the
    corpus, are missed far less often. A node is a leaf if at most `leaf_size` members are
    dissimilar to its pivot (first member), and fits in one task with up to `task_size` members.
    """

    threshold: float = 0.8
    recall: float = 0.999
    depth: int = 8
    leaf_size: int = 64
    task_size: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def trees(self) -> int:
        """The number of trees needed for the target recall, given the per-tree miss probability."""
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        miss_prob = 0.0
        for _ in range(self.depth):
            child_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    @property
    def min_matches(self) -> int:
        """A high-probability lower bound on the matching tokens of a pair at the threshold."""
        stddev = math.sqrt(SIGNATURE_LENGTH * self.threshold * (1 - self.threshold))
        return math.floor(
            SIGNATURE_LENGTH * self.threshold - _SAFETY_DEVIATIONS * stddev
        )


def compute_minhash_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a MinHash signature of one-byte tokens per set of hashes; zeros for an empty set."""
    is_nonempty = offsets[1:] > offsets[:-1]
    starts = offsets[:-1][is_nonempty]
    hashes32 = hashes.astype(np.uint32)
    min_hashes = np.array(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ]
    )
    signatures = np.zeros((len(is_nonempty), SIGNATURE_LENGTH), np.uint8)
    signatures[is_nonempty] = mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8)
    return signatures


def to_signature_matrix(column: pa.Array) -> np.ndarray:
    """Convert a binary column of signatures to a matrix with one signature per row."""
    return text_bytes(column)[0].reshape(-1, SIGNATURE_LENGTH)


def count_matching_positions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the positions at which each pair of signatures matches."""
    return (left == right).view(np.uint8).sum(axis=-1, dtype=np.uint8)


def find_candidate_edges(
    sketches: DataFrame, config: ChosenPathConfig, scratch: Scratch
) -> DataFrame:
    """Return edges (`a`, `b`) that connect potentially similar sets, directly or transitively.

    `sketches` is a materialized table of `id` and `tokens`. A node that fits in one task is
    processed locally. An oversized node is never collected into one task: its members are compared
    with its pivot through a join, and split further in another shuffle unless all are similar to it.
    """
    roots = [
        F.xxhash64(F.lit(config.seed), F.lit(tree)) for tree in range(config.trees)
    ]
    frontier = sketches.select("id", "tokens", F.array(*roots).alias("nodes"))
    subtrees, edges = [], []
    is_oversized = F.col("size") > config.task_size
    while True:
        members = _descend(frontier, config)
        nodes = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("id").alias("pivot")
        )
        nodes, metrics = scratch.keep_measured(
            repartition_for_write(nodes.filter("size > 1")),
            crowds=F.count_if(is_oversized),
        )
        members = members.join(broadcast_if_small(nodes), "node").join(sketches, "id")
        subtrees.append(members.filter(~is_oversized).select("node", "id", "tokens"))
        if not metrics["crowds"]:
            break
        pivot_comparisons, metrics = scratch.keep_measured(
            repartition_for_write(
                _compare_to_pivots(members.filter(is_oversized), sketches, config)
            ),
            far=F.count_if(~F.col("near")),
        )
        edges.append(
            pivot_comparisons.filter("near").selectExpr("id AS a", "pivot AS b")
        )
        if not metrics["far"]:
            break
        nodes_to_split = pivot_comparisons.filter("NOT near").select("node").distinct()
        frontier = join_summary(pivot_comparisons, nodes_to_split, "node", scratch)
        frontier = frontier.select("id", "tokens", F.array("node").alias("nodes"))

    def find_subtree_edges(batch: pa.RecordBatch, _offsets: np.ndarray) -> Columns:
        ids, first_indices, rows = np.unique(
            batch["id"].to_numpy(), return_index=True, return_inverse=True
        )
        signatures = to_signature_matrix(batch["tokens"])[first_indices]
        nodes = batch["node"].to_numpy().view(np.uint64)
        a, b = map(
            np.concatenate, zip(*_find_similar_rows(nodes, rows, signatures, config))
        )
        component_ids = ids[merge_labels(np.arange(len(ids)), a, b)]
        return [ids[ids != component_ids], component_ids[ids != component_ids]]

    return union_all(
        [
            map_groups(union_all(subtrees), "node", find_subtree_edges, EDGE_SCHEMA),
            *edges,
        ]
    )


def _branch(
    nodes: np.ndarray, rows: np.ndarray, signatures: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assign rows of `signatures` to child nodes, using positions selected by each node's hash."""
    child_counts = (1 / threshold + uniform(nodes)).astype(np.int64)
    rows = np.repeat(rows, child_counts)
    branch_hashes = mix64(
        np.repeat(nodes, child_counts)
        + concat_ranges(1, child_counts).view(np.uint64) * GOLDEN_GAMMA
    )
    return (
        mix64(
            branch_hashes
            ^ signatures[rows, (branch_hashes % SIGNATURE_LENGTH).view(np.int64)]
        ),
        rows,
    )


def _descend(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Advance each set `_LEVELS_PER_SHUFFLE` levels below its `nodes`, without a shuffle."""

    def descend_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            signatures = to_signature_matrix(batch["tokens"])
            nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
            rows = batch["nodes"].value_parent_indices().to_numpy()
            for _ in range(_LEVELS_PER_SHUFFLE):
                nodes, rows = _branch(nodes, rows, signatures, config.threshold)
            yield [nodes.view(np.int64), batch["id"].to_numpy()[rows]]

    return map_batches(members, descend_trees, "node bigint, id bigint")


def _compare_to_pivots(
    members: DataFrame, sketches: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Flag each member as `near` if it is similar to its node's pivot."""

    def compare_with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            match_counts = count_matching_positions(
                to_signature_matrix(batch["tokens"]),
                to_signature_matrix(batch["pivot_tokens"]),
            )
            passthrough_columns = batch.select(
                ["node", "id", "pivot", "tokens"]
            ).columns
            yield [*passthrough_columns, match_counts >= config.min_matches]

    pivots = sketches.selectExpr("id AS pivot", "tokens AS pivot_tokens")
    schema = "node bigint, id bigint, pivot bigint, tokens binary, near boolean"
    return map_batches(members.join(pivots, "pivot"), compare_with_pivots, schema)


def _find_similar_rows(
    nodes: np.ndarray,
    rows: np.ndarray,
    signatures: np.ndarray,
    config: ChosenPathConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the sorted `nodes` level by level until all are leaves, yielding edges between rows.

    Members similar to their node's pivot (first member) are connected through it. In a leaf,
    each remaining member is compared with every member.
    """
    while len(rows):
        offsets = run_offsets(nodes)
        node_indices = offsets_to_segment_ids(offsets)
        pivots = rows[offsets[node_indices]]
        is_similar = (
            count_matching_positions(signatures[rows], signatures[pivots])
            >= config.min_matches
        )
        yield rows[is_similar], pivots[is_similar]
        dissimilar_counts = np.bincount(
            node_indices[~is_similar], minlength=len(offsets) - 1
        )
        needs_brute_force = (
            (dissimilar_counts > 0)
            & (dissimilar_counts <= config.leaf_size)
            & (np.diff(offsets) > 2)
        )
        for leaf in np.flatnonzero(needs_brute_force).tolist():
            leaf_slice = slice(offsets[leaf], offsets[leaf + 1])
            leaf_signatures = signatures[rows[leaf_slice]]
            dissimilar_indices = np.flatnonzero(~is_similar[leaf_slice])
            a, b = np.nonzero(
                count_matching_positions(
                    leaf_signatures[dissimilar_indices, None], leaf_signatures
                )
                >= config.min_matches
            )
            if len(a) > len(dissimilar_indices):
                yield rows[leaf_slice], rows[leaf_slice][
                    merge_labels(
                        np.arange(len(leaf_signatures)), dissimilar_indices[a], b
                    )
                ]
        needs_split = dissimilar_counts[node_indices] > config.leaf_size
        nodes, rows = _branch(
            nodes[needs_split], rows[needs_split], signatures, config.threshold
        )
        order = np.argsort(nodes)
        nodes, rows = nodes[order], rows[order]
