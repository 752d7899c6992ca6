"""Encode each text as several distinct SentencePiece segmentations, and decode them back to text.

Training on varied segmentations (subword regularization) makes a model robust to them. This module
samples k segmentations without replacement using the Gumbel-top-k trick: add Gumbel noise to the
log probability of every lattice path and take the top k (Kool, van Hoof and Welling, ICML 2019).
An A* search finds them without enumerating all paths by sampling the noise top-down (Maddison,
Tarlow and Minka, NeurIPS 2014).
"""

from __future__ import annotations

import heapq
import math
import os
import random
from collections.abc import Iterator, Sequence
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.errors import ConfigurationError
from tripmill.llm.arrays import mix64, lengths_to_offsets
from tripmill.llm.piece_lattice import Lattice, PieceTable, piece_table
from tripmill.llm.tasks import Columns, id_and_text, list_column, map_batches, map_texts
from tripmill.llm.texts import text_bytes

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SCHEMA = (
    "doc_id bigint, sample int, piece_ids array<int>, n_pieces bigint, log_prob double, "
    "log_inclusion double, lossless boolean"
)
_DECODE_BATCH_ROWS = 256


def read_model(path: str | None = None) -> bytes:
    """Read a model file on the driver, defaulting to `DEFAULT_MODEL_FILE` in `TOKENIZER_DIR`."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "name a SentencePiece model file, or set TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return Path(path).read_bytes()


def sample_segmentations(
    documents: DataFrame,
    model: bytes,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return `samples` distinct segmentations per input row, or all of them if there are fewer.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to `alpha`, which ranges from 0 (uniform) to 1. The output columns are `doc_id`; `sample`, the
    zero-based index in sampling order; `piece_ids` and `n_pieces`; `log_prob`; `log_inclusion`,
    the log inclusion probability, so weighting by `exp(log_prob - log_inclusion)` gives an
    unbiased estimate; and `lossless`, whether the pieces decode back to the original text.

    Sampling depends only on `seed`, the id and the text, so task retries and duplicate rows give
    identical results. Null ids are passed through. A null or empty text yields one sample with no
    pieces. Memory usage grows with the longest text. The model must use byte fallback and must
    not normalize its input.
    """
    if samples < 1 or not 0 <= alpha <= 1:
        raise ValueError("draw at least one sample, with an alpha from 0 to 1")
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def segment_texts(batch: pa.RecordBatch) -> Columns:
        return _segment(batch, piece_table(model_bc.value), samples, alpha)

    row_seed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")).alias("seed")
    return map_texts(id_and_text(documents, row_seed), segment_texts, _SCHEMA)


def decode_pieces(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode `piece_ids`, returning `doc_id` and `text` for each input row.

    A null array decodes to null. Null, special and unknown piece ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(model)

    def decode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                ids, piece_lists = batch.slice(start, _DECODE_BATCH_ROWS).columns
                offsets = lengths_to_offsets(
                    piece_lists.value_lengths().fill_null(0).to_numpy()
                )
                piece_ids = piece_lists.flatten().fill_null(-1).to_numpy()
                pairs = zip(
                    piece_table(model_bc.value).decode(piece_ids, offsets), piece_lists
                )
                yield [
                    ids,
                    [
                        t.decode(errors="replace") if p.is_valid else None
                        for t, p in pairs
                    ],
                ]

    df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("piece_ids").cast("array<int>")
    )
    return map_batches(df, decode_texts, "doc_id bigint, text string")


def _segment(
    batch: pa.RecordBatch, table: PieceTable, samples: int, alpha: float
) -> Columns:
    data, offsets = text_bytes(batch["text"], before=b" ")
    lattice = Lattice(table, data, offsets, alpha)
    seeds = batch["seed"].to_numpy().view(np.uint64)
    rollouts = zip(
        *(lattice.roll_out(mix64(seeds + sample)) for sample in range(samples))
    )
    records = []
    for row, (draws, seed) in enumerate(zip(rollouts, seeds.tolist())):
        is_empty = offsets[row + 1] - offsets[row] == 1
        top_k = (
            [(draws[0][:0], 0.0, 0.0)]
            if is_empty
            else _Search(lattice, seed).top_paths(draws)
        )
        records += [(row, sample, *path) for sample, path in enumerate(top_k)]
    rows, ranks, paths, log_probs, log_inclusions = map(list, zip(*records))
    lengths = np.array([len(path) for path in paths])
    pieces = lattice.pieces.take(np.concatenate(paths))
    bounds = lengths_to_offsets(lengths)
    originals = (data[offsets[row] + 1 : offsets[row + 1]].tobytes() for row in rows)
    lossless = [a == b for a, b in zip(table.decode(pieces, bounds), originals)]
    ids = batch["doc_id"].take(rows)
    return [
        ids,
        ranks,
        list_column(pieces, bounds),
        lengths,
        log_probs,
        log_inclusions,
        lossless,
    ]


class _Path(NamedTuple):
    """A segmentation's edges and their cumulative negative log probabilities, starting at 0."""

    edges: np.ndarray
    costs: np.ndarray


class _PathBranch(NamedTuple):
    """All paths that follow `path` for `step` edges and then take `edge`."""

    path: _Path
    step: int
    edge: int


class _BranchRange(NamedTuple):
    """All paths that branch off `path` at a step in the range [`start`, `stop`)."""

    path: _Path
    start: int
    stop: int


class _Search:
    """Gumbel-perturbed A* search over the lattice of a single text.

    The priority queue holds sets of paths, ranked by their maximum perturbed log probability: a
    Gumbel sample located at the set's log mass and truncated at its parent set's value. The best
    path in a set is distributed like an ordinary sample from it, so the search completes a path in
    one step using an unused rollout and enqueues the unexplored branches as one `_BranchRange`.
    """

    def __init__(self, lattice: Lattice, seed: int) -> None:
        self._lattice = lattice
        self._random = random.Random(seed)
        self._agenda, self._arrivals = [], count()
        self._ceiling = self._gumbel()

    def top_paths(
        self, rollouts: Sequence[np.ndarray]
    ) -> list[tuple[np.ndarray, float, float]]:
        """Return up to one (edges, log probability, log inclusion probability) per rollout."""
        paths = [self._emit(rollouts[0], 0)]
        while self._agenda and len(paths) < len(rollouts):
            cost, _, best = heapq.heappop(self._agenda)
            self._ceiling = -cost
            branch = self._split(best) if isinstance(best, _BranchRange) else best
            paths.append(
                self._emit(self._descend(branch, rollouts[len(paths)]), branch.step + 1)
            )
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            (p.edges, -p.costs[-1], _log_inclusion(-p.costs[-1] - threshold))
            for p in paths
        ]

    def _emit(self, edges: np.ndarray, branch_start: int) -> _Path:
        path = _Path(edges, np.zeros(len(edges) + 1))
        np.cumsum(-self._lattice.log_probs.take(edges), out=path.costs[1:])
        self._offer_stretch(_BranchRange(path, branch_start, len(edges)))
        return path

    def _descend(self, branch: _PathBranch, rollout: np.ndarray) -> np.ndarray:
        """Sample the rest of the branch's span, then append the later spans from the rollout."""
        lattice, new_edges = self._lattice, [branch.edge]
        while (node := lattice.targets[new_edges[-1]]) >= 0:
            new_edges.append(lattice.draw_edge(node, self._random.random()))
        prefix = np.concatenate([branch.path.edges[: branch.step], new_edges])
        n_bytes = lattice.sizes[prefix].sum()
        n_replaced = (
            lattice.sizes[rollout[:n_bytes]].cumsum().searchsorted(n_bytes, "right")
        )
        return np.concatenate([prefix, rollout[n_replaced:]])

    def _split(self, branches: _BranchRange) -> _PathBranch:
        """Sample the branch containing the range's best path, and enqueue the other branches."""
        path, start, stop = branches
        mass_delta = self._random.random() * math.expm1(
            path.costs[start] - path.costs[stop]
        )
        cost = min(
            path.costs[start] - math.log1p(mass_delta),
            math.nextafter(path.costs[stop], 0),
        )
        step = int(path.costs.searchsorted(cost, "right")) - 1
        log_masses = {
            edge: self._lattice.log_probs[edge] - path.costs[step]
            for edge in self._lattice.siblings(path.edges[step])
        }
        best_edge = max(log_masses, key=lambda edge: log_masses[edge] + self._gumbel())
        del log_masses[best_edge]
        for edge, log_mass in log_masses.items():
            self._offer(_PathBranch(path, step, edge), log_mass)
        self._offer_stretch(_BranchRange(path, start, step))
        self._offer_stretch(_BranchRange(path, step + 1, stop))
        return _PathBranch(path, step, best_edge)

    def _offer_stretch(self, branches: _BranchRange) -> None:
        cost_in = branches.path.costs[branches.start]
        cost_out = branches.path.costs[branches.stop]
        if cost_out > cost_in:
            self._offer(branches, math.log(-math.expm1(cost_in - cost_out)) - cost_in)

    def _offer(self, paths: _PathBranch | _BranchRange, log_mass: float) -> None:
        perturbed = log_mass + self._gumbel()
        cost = math.log1p(math.exp(-abs(perturbed - self._ceiling))) - min(
            perturbed, self._ceiling
        )
        heapq.heappush(self._agenda, (cost, next(self._arrivals), paths))

    def _gumbel(self) -> float:
        return -math.log(self._random.expovariate(1.0) or math.ulp(0.0))


def _log_inclusion(margin: float) -> float:
    """Return the log probability that a path's Gumbel-perturbed score exceeds the threshold.

    `margin` is the path's log probability minus that threshold.
    """
    if abs(margin) > 30:
        return min(margin, 0.0)
    return math.log(-math.expm1(-math.exp(margin)))
