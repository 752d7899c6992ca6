"""Find all pairs of near-duplicate embeddings by exact cosine similarity and cluster them.

Vectors are rotated onto their principal axes, so the leading dimensions carry the most energy. Dot
products are accumulated over these first. By the Cauchy-Schwarz inequality, the remaining
dimensions add at most the product of the two suffix norms, and a pair is pruned once this upper
bound falls below the threshold.

Vectors are partitioned into tiles of bounded size, ordered along the first axis. Only tiles close
enough on that axis are compared, and each tile pair returns link counts and a spanning forest
rather than all matching pairs. If the first axis separates the vectors poorly, the number of tile
pairs grows quadratically with the number of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.frames import create_empty_df, create_literal_df
from tripmill.llm.components import merge_labels, label_components
from tripmill.llm.tasks import Columns, repartition_for_write, map_batches, map_groups
from tripmill.operators.relational import union_all
from tripmill.scratch import Scratch, materialize

TILE_NUMBERS = 2**19

_BANDS = 256
_BLOCK_ROWS, _BLOCK_COLUMNS = 256, 1024
_LINKS_SCHEMA = "id bigint, links bigint, reaches bigint"

# Rounding tolerance for the float32 pruning bounds. The final similarity check uses float64.
_TOLERANCE = 1e-3


def embedding_groups(
    vectors: DataFrame, threshold: float = 0.95, tile_numbers: int = TILE_NUMBERS
) -> DataFrame:
    """Cluster near-duplicates, returning `n_links`, `component_id` and `kept` per `vec_id`.

    Two vectors in the `embedding` column are linked if their cosine similarity is at least
    `threshold`. `component_id` is the smallest id in the connected component, and that vector is
    marked as kept. A tile holds about `tile_numbers` scalar values, which bounds task memory
    without affecting the result.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links, and
    vectors of different dimensions are never linked. Identical vectors are deduplicated before
    comparison. Rows with a null id are dropped, and duplicate ids use the maximum valid vector.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    spark = vectors.sparkSession
    with Scratch(spark, "embeddings") as scratch:
        prepared_df = scratch.keep(repartition_for_write(_prepare_vectors(vectors)))
        by_vector = prepared_df.dropna(subset="vector").groupBy("vector")
        distinct_df = by_vector.agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        )
        distinct_df = scratch.keep(repartition_for_write(distinct_df))
        link_dfs = [create_empty_df(spark, _LINKS_SCHEMA)]
        for (dim,) in distinct_df.select(F.size("vector")).distinct().collect():
            dim_df = distinct_df.filter(F.size("vector") == dim)
            space = _ProjectionSpace(_compute_principal_axes(dim_df, dim), threshold)
            pairs_df = _replicate_to_tile_pairs(
                dim_df, space, max(tile_numbers // dim, 1), scratch
            )
            link_dfs.append(
                map_groups(pairs_df, "meeting", space.compare_tiles, _LINKS_SCHEMA)
            )
        links_df = scratch.keep(repartition_for_write(union_all(link_dfs)))
        edges_df = links_df.filter("id != reaches").select("id", "reaches")
        summary_df = (
            distinct_df.join(
                links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(label_components(edges_df, scratch), "id", "left")
            .selectExpr(
                "vector",
                "copies - 1 + coalesce(links, 0) AS links",
                "coalesce(component, id) AS component",
            )
        )
        groups_df = prepared_df.join(summary_df, "vector", "left").selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
            "vec_id = component_id AS kept",
        )
        return materialize(repartition_for_write(groups_df), "embedding-groups")


@dataclass(frozen=True)
class _ProjectionSpace:
    """Principal axes (as columns, by descending eigenvalue) and the cosine similarity threshold."""

    axes: np.ndarray
    threshold: float

    def compare_tiles(self, batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """Return each linked vector's id, link count and component representative per tile pair."""
        tile_pairs = (
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        )
        return [
            np.concatenate(column) for column in zip(*map(self._compare, tile_pairs))
        ]

    def _compare(self, tile_pair: pa.RecordBatch) -> Columns:
        tile_pair = tile_pair.sort_by("is_guest")
        ids = tile_pair["id"].to_numpy()
        copies = tile_pair["copies"].to_numpy()
        vectors, norms = _scale_vectors(tile_pair["vector"])
        stages = self._stages(vectors / norms[:, None])
        n_left = tile_pair["is_guest"].false_count
        link_counts = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        for row_start in range(0, n_left, _BLOCK_ROWS):
            rows = np.arange(row_start, min(row_start + _BLOCK_ROWS, n_left))
            first_column = row_start if tile_pair["is_alone"][0].as_py() else n_left
            for column_start in range(first_column, len(ids), _BLOCK_COLUMNS):
                columns = np.arange(
                    column_start, min(column_start + _BLOCK_COLUMNS, len(ids))
                )
                a, b = self._survivors(stages, rows, columns)
                cosines = vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
                is_linked = (cosines >= self.threshold) & (a[:, None] < b)
                link_counts[a] += is_linked @ copies[b]
                link_counts[b] += copies[a] @ is_linked
                new_a, new_b = np.nonzero(is_linked & (labels[a, None] != labels[b]))
                labels = merge_labels(labels, a[new_a], b[new_b])
        return [
            ids[link_counts > 0],
            link_counts[link_counts > 0],
            ids[labels[link_counts > 0]],
        ]

    def _stages(self, unit_vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build matrix pairs whose cumulative products give tightening upper bounds on the cosine.

        Each stage adds the dot product over more dimensions plus the product of the remaining
        suffix norms, and subtracts the previous stage's suffix norm product.
        """
        rotated = (unit_vectors @ self.axes).astype(np.float32)
        dim = len(self.axes)
        stages = []
        start = 0
        prev_norms = np.zeros(len(unit_vectors), np.float32)
        for stop in sorted({math.ceil(dim / 4), math.ceil(dim / 2)}):
            suffix_norms = np.linalg.norm(rotated[:, stop:], axis=1)
            shared = [rotated[:, start:stop], suffix_norms]
            stages.append(
                (
                    np.column_stack([*shared, prev_norms]),
                    np.column_stack([*shared, -prev_norms]),
                )
            )
            start, prev_norms = stop, suffix_norms
        return stages

    def _survivors(
        self,
        stages: list[tuple[np.ndarray, np.ndarray]],
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune a block to the rows and columns with a pair that may still meet the threshold."""
        bounds = None
        for left, right in stages:
            delta = left[rows] @ right[columns].T
            bounds = delta if bounds is None else bounds + delta
            is_candidate = bounds >= self.threshold - _TOLERANCE
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            if not len(rows):
                break
            bounds = bounds[row_mask][:, column_mask]
        return rows, columns


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id, setting `vector` to null unless it is non-zero, finite and null-free."""
    vector = F.col("embedding")
    if vectors.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    valid_vector = F.when(has_no_nulls & (max_abs > 0) & (max_abs < math.inf), vector)
    return (
        vectors.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(valid_vector).alias("vector"))
    )


def _scale_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled by powers of two to avoid overflow."""
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _normalize_vectors(column: pa.Array) -> np.ndarray:
    vectors, norms = _scale_vectors(column)
    return vectors / norms[:, None]


def _compute_principal_axes(df: DataFrame, dim: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix.

    The vectors are not centred, as that would change their cosine similarities.
    """

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        moments = np.zeros((dim, dim))
        for unit_vectors in (_normalize_vectors(batch["vector"]) for batch in batches):
            moments += unit_vectors.T @ unit_vectors
        yield [np.arange(moments.size), moments.ravel()]

    partial_sums_df = map_batches(
        df.select("vector"), sum_moments, "cell bigint, moment double"
    )
    moments = (
        partial_sums_df.groupBy("cell")
        .sum("moment")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    return np.linalg.eigh(moments.reshape(dim, dim)).eigenvectors[:, ::-1].copy()


def _replicate_to_tile_pairs(
    df: DataFrame, space: _ProjectionSpace, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Replicate each vector to every tile pair that includes its tile, including the self-pair."""
    first_axis = space.axes[:, 0].copy()

    def assign_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            bands = (_normalize_vectors(batch["vector"]) @ first_axis + 1) / 2 * _BANDS
            yield [*batch.columns, np.clip(bands.astype(np.int32), 0, _BANDS - 1)]

    df = scratch.keep(map_batches(df, assign_bands, f"{df.schema.toDDL()}, band int"))
    max_band_gap = (math.sqrt(2 - 2 * space.threshold) + _TOLERANCE) / 2 * _BANDS + 1
    layout = _plan_tiles(
        sorted(df.groupBy("band").count().collect()), tile_rows, max_band_gap
    )
    schema = "band int, first bigint, tiles bigint, lowest bigint, highest bigint"
    tile, other_tile = F.col("tile"), F.col("other")
    return (
        df.join(F.broadcast(create_literal_df(df.sparkSession, layout, schema)), "band")
        .withColumn("tile", F.col("first") + F.pmod(F.xxhash64("id"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence("lowest", "highest")))
        .select(
            _tile_pair_id(
                F.least(tile, other_tile), F.greatest(tile, other_tile)
            ).alias("meeting"),
            (tile > other_tile).alias("is_guest"),
            (tile == other_tile).alias("is_alone"),
            "id",
            "copies",
            "vector",
        )
    )


def _tile_pair_id(low: Column, high: Column) -> Column:
    return F.shiftleft(low, 32) + high


def _plan_tiles(
    band_counts: list[tuple[int, int]], tile_rows: int, reach: float
) -> list[dict]:
    """Return each band's assigned tiles and the range of tiles to compare them with.

    Sparse adjacent bands are coalesced into one group, and an oversized band is split across
    several tiles. Groups are compared if they are at most `reach` bands apart.
    """
    band_groups, sizes = [], []
    for band, count in band_counts:
        if not band_groups or sizes[-1] + count > tile_rows:
            band_groups.append([])
            sizes.append(0)
        band_groups[-1].append(band)
        sizes[-1] += count
    offsets = np.cumsum([0, *(math.ceil(size / tile_rows) for size in sizes)]).tolist()
    layout = []
    for i, bands in enumerate(band_groups):
        gaps = (
            max(other[0] - bands[-1], bands[0] - other[-1]) for other in band_groups
        )
        neighbours = [j for j, gap in enumerate(gaps) if gap <= reach]
        assigned_tiles = {"first": offsets[i], "tiles": offsets[i + 1] - offsets[i]}
        tile_range = {
            "lowest": offsets[neighbours[0]],
            "highest": offsets[neighbours[-1] + 1] - 1,
        }
        layout += [{"band": band, **assigned_tiles, **tile_range} for band in bands]
    return layout
