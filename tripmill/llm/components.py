"""Label each connected component with its minimum id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.graph.components import connected_components
from tripmill.llm.tasks import Columns, repartition_for_write, join_summary, map_batches
from tripmill.scratch import Scratch

EDGE_SCHEMA = "a bigint, b bigint"

MAX_EDGES_PER_TASK = 1_000_000


def label_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each vertex `id` in the edges (`a`, `b`) with the minimum id of its `component`.

    Each task first reduces its edges to star graphs with the same connectivity. The remaining
    edges are merged by one more such pass if they fit in one task, and by distributed contraction
    otherwise. The result is the same either way.
    """
    star_edges = map_batches(
        repartition_for_write(edges.distinct()), _stars, EDGE_SCHEMA
    )
    star_edges, metrics = scratch.keep_measured(star_edges, edges=F.count("*"))
    if metrics["edges"] <= MAX_EDGES_PER_TASK:
        return scratch.keep(
            map_batches(star_edges.coalesce(1), _stars, "id bigint, component bigint")
        )
    labels = connected_components(star_edges, scratch).toDF("id", "label")
    min_ids = labels.groupBy("label").agg(F.min("id").alias("component"))
    return scratch.keep(join_summary(labels, min_ids, "label", scratch).drop("label"))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of indices `a` and `b`, labelling each with its minimum index."""
    labels = labels.copy()
    while (needs_merge := labels[a] != labels[b]).any():
        a = labels[a[needs_merge]]
        b = labels[b[needs_merge]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Link each id to its local component's minimum id, buffering a bounded number of edges."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += len(batch)
        if n_edges > MAX_EDGES_PER_TASK:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(endpoints: np.ndarray) -> Columns:
    ids, indices = np.unique(endpoints.ravel(), return_inverse=True)
    return [ids, ids[merge_labels(np.arange(len(ids)), *indices.reshape(2, -1))]]
