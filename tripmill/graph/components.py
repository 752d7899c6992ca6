"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into its neighbour with the smallest hash, which removes a constant
fraction of the nodes. A chain of n nodes takes O(log n) iterations, whereas label propagation
would take n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a (`node`, `component`) row for each node in the undirected edges (`a`, `b`).

    Each component is labelled with one of its nodes. The result is backed by tables in `scratch`.
    """
    edges = scratch.keep(edges)
    mappings = []
    while True:
        mappings.append(scratch.keep(_choose_leaders(edges, salt=len(mappings))))
        edges, metrics = scratch.keep_measured(
            _contract_edges(edges, mappings[-1]), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("leader", "final"), "leader", "left")
        labels = scratch.keep(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return labels.toDF("node", "component")


def _choose_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to its leader: the node with the smallest hash among it and its neighbours."""
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    return candidates.groupBy("node").agg(
        F.min_by("candidate", F.xxhash64(F.lit(salt), "candidate")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace edge endpoints with their leaders, dropping self-loops and duplicate edges."""
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
