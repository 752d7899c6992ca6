"""SentencePiece vocabulary table and segmentation lattice."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tripmill.errors import ConfigurationError
from tripmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    hash_spans,
    uniform,
)

_SPACE_MARK = "▁"

# A probe that any normalization would change, and its expected form if only spaces are escaped.
_PROBE = "Ａ  ﬁ"
_PROBE_UNCHANGED = "▁Ａ▁▁ﬁ"

_ZIPF_SHIFT = 10


class PieceTable:
    """A model's pieces as UTF-8 bytes, with their log probabilities and a lookup trie.

    Unigram models provide their own probabilities. BPE models only rank their pieces, so
    probabilities are derived from the ranks using Zipf's law.
    """

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if (
            processor.unk_id() in self.byte_pieces
            or processor.normalize(_PROBE) != _PROBE_UNCHANGED
        ):
            raise ConfigurationError(
                "the model must fall back on bytes and not normalize text"
            )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        texts = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in normal_ids
        }
        self._build_trie(texts)
        texts |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_pieces.tolist())
        }
        self.texts = pa.array(
            [texts.get(piece, b"") for piece in ids], pa.large_binary()
        )
        self.sizes = np.array([len(texts.get(piece, b"")) for piece in ids])

        scores = np.array([processor.get_score(piece) for piece in normal_ids])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (
                np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_SHIFT
            )
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probs = np.full(len(ids), scores.min())
        self.log_probs[normal_ids] = scores

    def decode(self, pieces: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each slice of piece ids to bytes, skipping special and unknown ids."""
        masked_ids = pa.array(pieces, mask=(pieces < 0) | (pieces >= len(self.texts)))
        _, byte_offsets, data = self.texts.take(masked_ids).buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64, len(pieces) + 1)[
            offsets
        ].tolist()
        data = data.to_pybytes() if data else b""
        return [
            data[start:end].removeprefix(b" ") for start, end in pairwise(byte_offsets)
        ]

    def _build_trie(self, texts: dict[int, bytes]) -> None:
        """Build the trie as a flat transition table.

        `steps[256 * state + byte]` is the next state, or 0 if there is none. `endings[state]` is
        the id of the piece that ends in that state, or -1.
        """
        prefixes = {
            text[:size] for text in texts.values() for size in range(len(text) + 1)
        }
        states = {prefix: state for state, prefix in enumerate(sorted(prefixes))}
        self.steps = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self.adjoining = np.zeros(256 * 256, bool)
        for prefix, state in states.items():
            if prefix:
                self.steps[256 * states[prefix[:-1]] + prefix[-1]] = state
            if len(prefix) > 1:
                self.adjoining[256 * prefix[-2] + prefix[-1]] = True
        self.endings = np.full(len(states), -1, np.int32)
        self.endings[[states[text] for text in texts.values()]] = list(texts)


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """Return the piece table for a serialized model, cached per process."""
    return PieceTable(model)


class Lattice:
    """All segmentations of a batch of texts, weighted by their probability raised to `alpha`.

    Texts are split into independent spans wherever a byte bigram occurs in no piece, which is
    roughly at word boundaries. Identical spans share nodes. A node is a span and its number of
    remaining bytes; its outgoing edges are `first[node]` up to `first[node + 1]`. Each edge stores
    its piece, size, target node (-1 at the end of the span) and log probability conditional on the
    source node. That probability is marginalized over all continuations, so it is an exact search
    heuristic.
    """

    def __init__(
        self, table: PieceTable, data: np.ndarray, offsets: np.ndarray, alpha: float
    ):
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~table.adjoining.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        self._offsets = offsets
        self._starts = bounds[:-1]
        lengths = np.diff(bounds)

        # Order nodes by remaining bytes and then by span, longest first, so that each step of
        # the backward pass operates on one contiguous slice.
        span_codes, unique_hashes = pd.factorize(
            hash_spans(data, self._starts, lengths)
        )
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[span_codes] = np.arange(len(span_codes))
        order = np.argsort(-lengths[representatives])
        layer_sizes = np.cumsum(np.bincount(lengths[representatives])[:0:-1])[::-1]
        layer_offsets = lengths_to_offsets(layer_sizes)
        spans = concat_ranges(0, layer_sizes)
        remaining = offsets_to_segment_ids(layer_offsets) + 1
        self._entries = layer_offsets[lengths - 1] + np.argsort(order)[span_codes]

        self._match_pieces(
            table,
            data,
            bounds[representatives[order] + 1][spans] - remaining,
            remaining,
        )
        self.sizes = table.sizes.take(self.pieces)
        self._weigh((alpha * table.log_probs).take(self.pieces), layer_offsets)

    def roll_out(self, seeds: np.ndarray) -> list[np.ndarray]:
        """Sample the edges of one segmentation per text, vectorized over all spans.

        Each sample depends only on its text and seed, not on the rest of the batch.
        """
        spans_per_text = np.diff(np.searchsorted(self._starts, self._offsets))
        base_seeds = np.repeat(
            seeds - self._offsets[:-1].view(np.uint64), spans_per_text
        )
        nodes = self._entries
        positions = self._starts
        rng_states = base_seeds + self._starts.view(np.uint64)
        sampled_edges = np.full(self._offsets[-1], -1, np.int32)
        while len(nodes):
            rng_states = mix64(rng_states + GOLDEN_GAMMA)
            draws, edges = uniform(rng_states), self.first.take(nodes)
            pending = np.flatnonzero(draws >= self._cumulative.take(edges))
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                pending = pending.compress(
                    draws.take(pending) >= self._cumulative.take(next_edges)
                )
            sampled_edges[positions] = edges
            nodes = self.targets.take(edges)
            active = np.flatnonzero(nodes >= 0)
            positions = positions.take(active) + self.sizes.take(edges.take(active))
            nodes = nodes.take(active)
            rng_states = rng_states.take(active)
        positions = np.flatnonzero(sampled_edges >= 0)
        edges, bounds = sampled_edges.take(positions).astype(
            np.int64
        ), positions.searchsorted(self._offsets)
        return [edges[start:end] for start, end in pairwise(bounds.tolist())]

    def draw_edge(self, node: int, draw: float) -> int:
        """Sample an outgoing edge of `node` by inverse CDF, given a uniform random `draw`."""
        edge = self.first[node]
        while draw >= self._cumulative[edge]:
            edge += 1
        return edge

    def siblings(self, edge: int) -> list[int]:
        """Return the other edges with the same source node."""
        node = self.first.searchsorted(edge, "right") - 1
        return [
            other
            for other in range(self.first[node], self.first[node + 1])
            if other != edge
        ]

    def _match_pieces(
        self,
        table: PieceTable,
        data: np.ndarray,
        positions: np.ndarray,
        remaining: np.ndarray,
    ) -> None:
        """Traverse the trie from all nodes at once, using byte fallback where no piece matches."""
        out_degrees = np.zeros(len(positions), np.int64)
        matches = []
        nodes, states, cursors, ends = (
            np.arange(len(positions)),
            0,
            positions,
            positions + remaining,
        )
        while len(nodes):
            states = table.steps.take(256 * states + data.take(cursors)).astype(
                np.int64
            )
            pieces = table.endings.take(states)
            matched = np.flatnonzero(pieces >= 0)
            matches.append((nodes.take(matched), pieces.take(matched)))
            out_degrees[matches[-1][0]] += 1
            cursors = cursors + 1
            active = np.flatnonzero((states > 0) & (cursors < ends))
            nodes, states, cursors, ends = (
                column.take(active) for column in (nodes, states, cursors, ends)
            )
        unmatched = np.flatnonzero(out_degrees == 0)
        matches.append((unmatched, table.byte_pieces[data[positions[unmatched]]]))
        self.first = lengths_to_offsets(np.maximum(out_degrees, 1))
        self.pieces, next_slots = np.empty(self.first[-1], np.int32), self.first.copy()
        for nodes, pieces in reversed(matches):
            slots = next_slots[nodes]
            self.pieces[slots], next_slots[nodes] = pieces, slots + 1

    def _weigh(self, log_weights: np.ndarray, layer_offsets: np.ndarray) -> None:
        """Run the backward pass and normalize edge weights into conditional probabilities."""
        log_beta = np.zeros(len(self.first))
        target_offsets = np.append(-len(self.first), layer_offsets)
        self.targets, self.log_probs = np.empty(len(log_weights), np.int64), log_weights
        self._cumulative = np.empty(len(log_weights))
        for remaining, (start, end) in enumerate(
            pairwise(layer_offsets.tolist()), start=1
        ):
            edge_offsets = self.first[start : end + 1]
            edges = slice(edge_offsets[0], edge_offsets[-1])
            spans = offsets_to_segment_ids(edge_offsets)
            self.targets[edges] = np.maximum(
                target_offsets[remaining::-1][self.sizes[edges]] + spans, -1
            )
            log_weights[edges] += log_beta.take(self.targets[edges])
            log_shifts = log_weights.take(edge_offsets[:-1])
            scaled_weights = np.exp(log_weights[edges] - log_shifts.take(spans))
            totals = np.bincount(spans, scaled_weights)
            log_beta[start:end] = log_shifts + np.log(totals)
            log_weights[edges] -= log_beta[start:end].take(spans)
            self._cumulative[edges] = scaled_weights / totals.take(spans)
        np.minimum(log_weights, 0, out=log_weights)
        edges = self.first[:-1] + 1
        last_edges = self.first[1:] - 1
        while len(active := np.flatnonzero(edges < last_edges)):
            edges = edges[active]
            last_edges = last_edges[active]
            self._cumulative[edges] += self._cumulative[edges - 1]
            edges += 1
        self._cumulative[self.first[1:] - 1] = np.inf
