"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute each document's shingle set digest and MinHash signature in a single pass.
2. Deduplicate identical sets, keeping the smallest id as the representative.
3. Cluster the representatives into candidate groups using Chosen Path trees.
4. Shuffle only the candidates' texts and verify edges against the full sets. Clusters of any size
   are processed in tiles, skipping pairs that are already known to be connected.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import distinct, lengths_to_offsets
from tripmill.llm.chosen_path import (
    SIGNATURE_LENGTH,
    ChosenPathConfig,
    find_candidate_edges,
    count_matching_positions,
    compute_minhash_signatures,
    to_signature_matrix,
)
from tripmill.llm.components import EDGE_SCHEMA, label_components
from tripmill.llm.tasks import (
    Columns,
    binary_column,
    id_and_text,
    repartition_for_write,
    join_summary,
    materialize_and_count,
    map_groups,
    map_texts,
    text_blocks,
)
from tripmill.llm.texts import Words, gram_hashes
from tripmill.operators.relational import broadcast_if_small
from tripmill.scratch import Scratch, materialize

SHINGLE_WORDS = 5
CHUNK_SHINGLES = 2_000_000

# Fixed per-document weight on top of its shingle count, which also caps documents per chunk.
_DOCUMENT_OVERHEAD_SHINGLES = 1_000
_CHUNK_OVERLAP_MODULUS = 16
_SKETCH_COLUMNS = ("digest", "tokens")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: ChosenPathConfig = ChosenPathConfig(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return one row per id with `doc_id`, `n_shingles`, `component_id`, `kept` and `n_rows`.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Two documents share an edge if their Jaccard
    similarity is at least `config.threshold`. `component_id` is the smallest id in the connected
    component, and that document is marked `kept`. `chunk_shingles` limits task memory without
    affecting the result.

    Null or blank texts have no shingles and match nothing. Rows with a null id are dropped. The
    `n_rows` rows that share an id are treated as one document, using their largest shingle set.
    """
    texts = (
        id_and_text(documents).dropna(subset="doc_id").withColumnRenamed("doc_id", "id")
    )
    with Scratch(documents.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.keep(
            repartition_for_write(_build_sketches(texts, shingle_words))
        )
        by_sketch = sketches.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "tokens"
        )
        unique_sets = scratch.keep(
            repartition_for_write(by_sketch.agg(F.min("id").alias("id")))
        )
        candidate_edges = find_candidate_edges(
            unique_sets.select("id", "tokens"), config, scratch
        )
        verifier = _CandidateVerifier(
            texts, unique_sets, shingle_words, config, chunk_shingles, scratch
        )
        components = verifier.components(label_components(candidate_edges, scratch))
        groups = repartition_for_write(
            _assign_document_components(sketches, unique_sets, components)
        )
        return materialize(groups, "near-duplicate-groups")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Rows with a null id are kept."""
    groups = near_duplicate_groups(documents, shingle_words, config)
    scratch = Scratch(documents.sparkSession, "dropped-duplicates")

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_small(ids), documents["doc_id"] == ids["doc_id"], how
        )

    excluded_ids = scratch.keep(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id")
    )
    repeated_ids, n_repeated = materialize_and_count(
        scratch, groups.filter("kept AND n_rows > 1").select("doc_id")
    )
    unique_docs = join_on_doc_id(excluded_ids, "left_anti")
    if not n_repeated:
        return unique_docs
    return unique_docs.union(
        join_on_doc_id(repeated_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.split(texts)
    hashes = words.hashes()
    shingles = gram_hashes(hashes, shingle_words)
    offsets = words.offsets.tolist()
    return [
        (
            distinct(shingles[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else gram_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(offsets, offsets[1:])
    ]


def _build_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per id with the size, digest and MinHash signature of its shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = compute_minhash_signatures(
            np.concatenate(sets), lengths_to_offsets(sizes)
        )
        packed = binary_column(
            signatures.ravel(), np.arange(len(sets) + 1) * SIGNATURE_LENGTH
        )
        return [batch["id"], sizes, [xxhash.xxh3_128_digest(s) for s in sets], packed]

    schema = "id bigint, n_shingles bigint, digest binary, tokens binary"
    largest = F.max(F.struct("n_shingles", "digest", "tokens")).alias("largest")
    by_id = map_texts(texts, sketch_batch, schema).groupBy("id")
    return by_id.agg(largest, F.count("*").alias("n_rows")).select(
        "id", "largest.*", "n_rows"
    )


def _assign_document_components(
    sketches: DataFrame, unique_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each document to the component of its shingle set's representative."""
    digest_components = unique_sets.join(components, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    return sketches.join(digest_components, "digest", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "id = component_id AS kept",
        "n_rows",
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Splits candidate clusters into the connected components of their verified edges."""

    texts: DataFrame
    sets: DataFrame
    shingle_words: int
    search: ChosenPathConfig
    chunk_shingles: int
    scratch: Scratch

    def components(self, clusters: DataFrame) -> DataFrame:
        """Return the `component` of each `id` that has a verified edge.

        Each cluster is split into chunks, which are first verified independently. A few members
        of each chunk are replicated to another, so that a large duplicate group forms a single
        component. Members outside the largest component are then compared with the whole cluster.
        """
        weighted = self.sets.select(
            "id",
            *_SKETCH_COLUMNS,
            (F.col("n_shingles") + _DOCUMENT_OVERHEAD_SHINGLES).alias("weight"),
        ).join(clusters.toDF("id", "cluster"), "id")
        chunk_counts = weighted.groupBy("cluster").agg(
            self._chunks(F.lit(True)).alias("chunks")
        )
        members, metrics = self.scratch.keep_measured(
            repartition_for_write(
                join_summary(weighted, chunk_counts, "cluster", self.scratch)
            ),
            cut=F.count_if(F.col("chunks") > 1),
        )
        components = label_components(
            self._links(_assign_chunks(members), members), self.scratch
        )
        if not metrics["cut"]:
            return components
        assignments, n_assigned = materialize_and_count(
            self.scratch, self._outsider_tiles(members, components)
        )
        if not n_assigned:
            return components
        edges = self._links(assignments, assignments).union(components.toDF("a", "b"))
        return label_components(edges, self.scratch)

    def _chunks(self, condition: Column) -> Column:
        """Return the number of chunks needed for a group's rows that satisfy `condition`."""
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / self.chunk_shingles
        )

    def _outsider_tiles(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Assign one tile to each pair of a cluster's chunks, unless both are in its largest component."""
        labelled = (
            members.filter("chunks > 1")
            .join(components, "id", "left")
            .withColumn("component", F.coalesce("component", "id"))
        )
        component_weights = labelled.groupBy("cluster", "component").agg(
            F.sum("weight").alias("weight")
        )
        largest_components = component_weights.groupBy("cluster").agg(
            F.max(F.struct("weight", "component"))["component"].alias("largest")
        )
        outside_largest = F.col("component") != F.col("largest")
        chunk_counts = (
            join_summary(component_weights, largest_components, "cluster", self.scratch)
            .groupBy("cluster", "largest")
            .agg(
                self._chunks(outside_largest).alias("outer"),
                self._chunks(~outside_largest).alias("inner"),
            )
            .filter(F.col("outer") > 0)
        )
        n_outer = F.col("outer")
        n_inner = F.col("inner")
        id_hash = F.xxhash64("id")
        chunk = F.when(outside_largest, F.pmod(id_hash, n_outer)).otherwise(
            n_outer + F.pmod(id_hash, n_inner)
        )
        paired_chunks = F.sequence(
            F.lit(0), F.when(outside_largest, n_outer + n_inner).otherwise(n_outer) - 1
        )
        tiles = F.transform(
            paired_chunks,
            lambda other: F.xxhash64(
                "cluster", F.least(chunk, other), F.greatest(chunk, other)
            ),
        )
        return join_summary(labelled, chunk_counts, "cluster", self.scratch).select(
            "id", "component", *_SKETCH_COLUMNS, tiles.alias("tiles")
        )

    def _links(self, assignments: DataFrame, materialized: DataFrame) -> DataFrame:
        """Return the verified edges within each tile. `materialized` has the ids of `assignments`."""
        shingle_words = self.shingle_words
        config = self.search

        def verify_edges(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
            ids = batch["id"].to_numpy()
            labels = batch["component"].to_numpy().copy()
            signatures = to_signature_matrix(batch["tokens"])
            sets = (
                s
                for b in text_blocks([batch])
                for s in shingle_sets(b["text"], shingle_words)
            )
            # When texts share an id, only the one matching the sketch digest may form edges.
            with_digests = zip(sets, batch["digest"].to_pylist())
            sets = (
                s if xxhash.xxh3_128_digest(s) == digest else s[:0]
                for s, digest in with_digests
            )
            edges = []
            for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
                tile_sets = [next(sets) for _ in range(start, end)]
                tile_edges = _find_spanning_edges(
                    tile_sets, signatures[start:end], labels[start:end], config
                )
                edges += [(start + a, start + b) for a, b in tile_edges]
            return list(ids[np.array(edges, np.int64).reshape(-1, 2)].T)

        candidate_ids = broadcast_if_small(materialized.select("id"))
        candidates = self.texts.join(candidate_ids, "id", "left_semi").join(
            assignments, "id"
        )
        tiled = candidates.select(
            F.explode("tiles").alias("tile"),
            "id",
            "component",
            *_SKETCH_COLUMNS,
            "text",
        )
        return map_groups(tiled, "tile", verify_edges, EDGE_SCHEMA)


def _assign_chunks(members: DataFrame) -> DataFrame:
    """Hash members into chunks, replicating a sample to each chunk's parent in a binary tree."""
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks"))
    tile = F.xxhash64("cluster", chunk)
    parent_tile = F.xxhash64("cluster", F.shiftright(chunk, 1))
    is_replicated = (chunk > 0) & (
        F.pmod(F.hash("id"), F.lit(_CHUNK_OVERLAP_MODULUS)) == 0
    )
    tiles = F.when(is_replicated, F.array(tile, parent_tile)).otherwise(F.array(tile))
    return members.select(
        "id", F.col("id").alias("component"), *_SKETCH_COLUMNS, tiles.alias("tiles")
    )


def _find_spanning_edges(
    sets: list[np.ndarray],
    signatures: np.ndarray,
    labels: np.ndarray,
    config: ChosenPathConfig,
) -> list[tuple[int, int]]:
    """Return a spanning forest of verified edges, treating equal `labels` as already connected."""
    numerator, denominator = Fraction(str(config.threshold)).as_integer_ratio()
    edges = []
    for row in range(1, len(sets)):
        unconnected = np.flatnonzero(labels[:row] != labels[row])
        match_counts = count_matching_positions(
            signatures[unconnected], signatures[row]
        )
        is_candidate = match_counts >= config.min_matches
        for other in unconnected[is_candidate][
            np.argsort(match_counts[is_candidate])[::-1]
        ].tolist():
            if labels[other] == labels[row]:
                continue
            merged = np.sort(np.concatenate([sets[row], sets[other]]))
            n_shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
            if n_shared and denominator * n_shared >= numerator * (
                len(merged) - n_shared
            ):
                labels[labels == labels[row]] = labels[other]
                edges.append((row, other))
    return edges
