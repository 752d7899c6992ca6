"""Group zones into service areas using Louvain community detection.

See Blondel et al., "Fast unfolding of communities in large networks" (2008). Zones move to the
neighbouring community with the highest modularity gain, then whole communities do the same. The
two phases alternate until neither improves modularity.

A graph is a table of (`node`, `neighbour`, `weight`) with every edge in both directions.
Community membership is a table of (`node`, `degree`, `community`).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.relational import align_totals_by_key, union_all
from tripmill.operators.zones import with_zone
from tripmill.schema import ROUTE
from tripmill.scratch import Scratch, materialize

_MOVE_FRACTION = 0.9


def find_service_areas(
    trips: DataFrame, zones: DataFrame, min_gain: float = 1e-5
) -> DataFrame:
    """Return each zone's community, with the modularity of the communities and of the boroughs.

    At convergence, no single zone can raise modularity by more than `min_gain` by changing
    community. Boroughs are only a baseline; communities are derived from the trips alone.
    """
    with Scratch(trips.sparkSession, "communities") as scratch:
        graph, metrics = scratch.keep_measured(
            _build_zone_graph(trips), weight=F.sum("weight")
        )
        search = _CommunitySearch(metrics["weight"] or 1, min_gain, scratch)
        degrees = scratch.keep(
            graph.groupBy("node").agg(F.sum("weight").alias("degree"))
        )
        membership = search.run(graph, degrees)
        borough_membership = with_zone(degrees, zones, "node", community="borough")
        areas = membership.select(
            F.col("node").alias("location_id"),
            F.col("degree").alias("weighted_degree"),
            F.min("node").over(Window.partitionBy("community")).alias("community_id"),
            F.lit(modularity(graph, membership)).alias("modularity"),
            F.lit(modularity(graph, borough_membership)).alias("borough_modularity"),
        )
        return materialize(areas, "service-areas")


def modularity(graph: DataFrame, membership: DataFrame) -> float:
    """Compute the weighted Newman modularity, treating null as a regular community label."""
    intra = _map_edges_to_communities(graph, membership).filter("node <=> neighbour")
    community_totals = align_totals_by_key(
        ["community"],
        [
            intra.selectExpr("node AS community", "weight"),
            membership.select("community", "degree"),
        ],
    )
    score_expr = "sum(weight) / sum(degree) - sum(pow(degree, 2)) / pow(sum(degree), 2)"
    return community_totals.selectExpr(score_expr).first()[0] or 0.0


def _build_zone_graph(trips: DataFrame) -> DataFrame:
    routes = trips.groupBy(*ROUTE).count().toDF("a", "b", "weight").filter("a != b")
    symmetric_edges = routes.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "weight"
    )
    return align_totals_by_key(["node", "neighbour"], [symmetric_edges])


def _map_edges_to_communities(graph: DataFrame, membership: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their communities."""
    return (
        graph.join(membership.selectExpr("node", "community AS own"), "node")
        .join(
            membership.selectExpr("node AS neighbour", "community AS other"),
            "neighbour",
        )
        .selectExpr("own AS node", "other AS neighbour", "weight")
    )


@dataclass(frozen=True)
class _MoveProposals:
    """Community membership with each node's best `target` community and its modularity `gain`."""

    rows: DataFrame
    quality: float
    best_gain: float
    best_node: int | None


@dataclass(frozen=True)
class _CommunitySearch:
    total_weight: int
    min_gain: float
    scratch: Scratch

    def run(self, graph: DataFrame, degrees: DataFrame) -> DataFrame:
        """Alternate between moving nodes and merging communities until no communities merge."""
        membership = degrees.withColumn("community", F.col("node"))
        while True:
            membership, _ = self._move_nodes(graph, membership)
            coarse = _map_edges_to_communities(graph, membership).filter(
                "node != neighbour"
            )
            coarse = self.scratch.keep(
                align_totals_by_key(["node", "neighbour"], [coarse])
            )
            volumes = align_totals_by_key(
                ["community"], [membership.select("community", "degree")]
            )
            merged, moved = self._move_nodes(
                coarse, volumes.withColumn("node", F.col("community"))
            )
            if not moved:
                return membership
            label_mapping = merged.selectExpr(
                "node AS community", "community AS merged"
            )
            membership = membership.join(label_mapping, "community").selectExpr(
                "node", "degree", "merged AS community"
            )

    def _move_nodes(
        self, graph: DataFrame, membership: DataFrame
    ) -> tuple[DataFrame, bool]:
        """Move nodes until no gain exceeds `min_gain`; return the membership and whether any moved.

        Simultaneous moves can cancel each other's gains, so only a sampled fraction of nodes
        moves. A step that does not raise modularity enough is retried with half the fraction.
        The node with the best gain always moves, and that move alone always raises modularity.
        """
        initial = current = self._propose(graph, membership)
        fraction = _MOVE_FRACTION
        for attempt in count():
            if current.best_gain <= self.min_gain:
                break
            rand = F.xxhash64(F.lit(attempt), "node") / 2.0**64 + 0.5
            should_move = (F.col("gain") > 0) & (
                (rand < fraction) | (F.col("node") == current.best_node)
            )
            community = F.when(should_move, F.col("target")).otherwise(
                F.col("community")
            )
            candidate = self._propose(
                graph, current.rows.withColumn("community", community)
            )
            if candidate.quality > current.quality + self.min_gain / 2:
                current, fraction = candidate, _MOVE_FRACTION
            else:
                fraction /= 2
        return (
            current.rows.select("node", "degree", "community"),
            current is not initial,
        )

    def _propose(self, graph: DataFrame, membership: DataFrame) -> _MoveProposals:
        """Score each node against its current community and its neighbours' communities.

        Half the sum of the current-community scores is the modularity, up to a per-graph constant.
        A node has one row per neighbour regardless of its trip count, so a single shuffle by node
        is reused for all steps.
        """
        nodes = membership.selectExpr(
            "node",
            "degree",
            "community",
            "sum(degree) OVER (PARTITION BY community) AS volume",
        )
        neighbours = nodes.selectExpr("node AS neighbour", "community", "volume")
        self_loops = nodes.withColumnRenamed("degree", "own_part").withColumn(
            "weight", F.lit(0)
        )
        candidates = (
            union_all([graph.join(neighbours, "neighbour"), self_loops])
            .repartition("node")
            .groupBy("node", "community", "volume")
            .agg(
                F.expr("sum(weight) AS ties"),
                F.expr("coalesce(max(own_part), 0) AS own_part"),
            )
            .selectExpr("*", "max(own_part) OVER (PARTITION BY node) AS degree")
        )
        total = f"{self.total_weight}D"
        score_expr = (
            f"2 * (ties / {total} - degree / {total} * (volume - own_part) / {total})"
        )
        best_moves = (
            candidates.selectExpr("*", f"{score_expr} AS score")
            .groupBy("node", "degree")
            .agg(
                F.expr("max_by(struct(score, community), own_part) AS own"),
                F.expr("max(struct(score, community)) AS best"),
            )
            .selectExpr(
                "node",
                "degree",
                "own.community",
                "own.score",
                "best.community AS target",
                "best.score - own.score AS gain",
            )
        )
        proposals, metrics = self.scratch.keep_measured(
            best_moves,
            quality=F.expr("coalesce(sum(score) / 2, 0)"),
            best_gain=F.expr("coalesce(max(gain), 0)"),
            best_node=F.expr("max(struct(gain, node)).node"),
        )
        return _MoveProposals(proposals, **metrics)
