"""Compute similarity digests from the statistically improbable features of a text.

See Roussev, "Data fingerprinting with similarity digests" (2010). Each 32-byte window is assigned
an entropy class, and classes are ranked by corpus frequency. A window is selected as a feature if
it is the rarest in enough of the sliding ranges that contain it. Selection is local, so shared
passages produce the same features regardless of position. Features are inserted into a chain of
small Bloom filters in text order, and the similarity of two chains measures how far their filters
overlap beyond chance.

A single edit can change every window of a short text. Short texts therefore get a second filter
that holds all their 6-byte windows, and this filter is used when both texts are short.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    hash_spans,
)
from tripmill.llm.counting import count_buckets
from tripmill.llm.tasks import Columns, id_and_text, map_texts, valid_text
from tripmill.llm.texts import text_bytes

WINDOW = 32
FINE_WINDOW = 6
MIN_VOTES = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# This byte never occurs in UTF-8. It separates the texts in a block and pads a short text's window.
_PAD = 0xFF
_MARGIN = 2 * WINDOW
_SEGMENT_BYTES = 2**16
_POSITION_BITS = 17
_CHANCE_DEVIATIONS = 3.0

# A window's entropy decreases as the sum of c * log2(c) over its byte counts c increases. That sum,
# quantized in steps of 1/4, is its entropy class.
_COUNTS = np.arange(WINDOW + 1)
_ENTROPY_TERMS = np.rint(4 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int16)
_ENTROPY_TERM_DELTAS = np.diff(_ENTROPY_TERMS)
_NUM_ENTROPY_CLASSES = int(_ENTROPY_TERMS[-1]) + 1
_LOW_ENTROPY_CLASS = _NUM_ENTROPY_CLASSES * 4 // 5


class Digest(NamedTuple):
    """A text's Bloom filter chains, one filter per row. `fine` is empty except for short texts."""

    coarse: np.ndarray
    fine: np.ndarray

    @classmethod
    def parse(cls, fingerprint: str) -> Digest:
        """Parse a digest from its string representation."""
        coarse, _, fine = fingerprint.partition(":")
        return cls(
            *(_decode_filter_chain(base64.b64decode(chain)) for chain in (coarse, fine))
        )

    def __str__(self) -> str:
        return ":".join(
            base64.b64encode(chain).decode() for chain in self if len(chain)
        )

    def likeness(self, other: Digest) -> float:
        """Return the similarity of the fine chains if both exist, otherwise of the coarse ones."""
        if len(self.fine) and len(other.fine):
            return _chain_similarity(self.fine, other.fine)
        return _chain_similarity(self.coarse, other.coarse)


def fit_rarity(documents: DataFrame) -> np.ndarray:
    """Rank the entropy classes by frequency over all windows in the corpus, rarest first.

    Windows with under one bit of entropy per byte are uninformative and rank last. Ties go to the
    higher entropy. Save the ranks: fingerprints are only comparable if built with the same ones.
    """

    def classify_windows(block: pa.RecordBatch) -> np.ndarray:
        data, _ = _to_padded_bytes(block["text"])
        return np.concatenate(
            [
                classes[_MARGIN:][:_SEGMENT_BYTES]
                for _, classes in _iter_entropy_segments(data)
            ]
        )

    texts_df = documents.select(valid_text().alias("text"))
    counts = count_buckets(texts_df, classify_windows, _NUM_ENTROPY_CLASSES + 1)[
        :_NUM_ENTROPY_CLASSES
    ]
    return np.argsort(
        np.lexsort([counts, np.arange(_NUM_ENTROPY_CLASSES) >= _LOW_ENTROPY_CLASS])
    )


def fingerprint_texts(
    documents: DataFrame,
    rarity: np.ndarray,
    versus: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return `doc_id`, the pass-through columns in `carry` and a `fingerprint` for each input row.

    Each text column `x` in `versus` adds `x_fingerprint` and `near_x`, its similarity to `text`.
    Null text is treated as empty. Identical texts have identical fingerprints and similarity 1,
    however short they are. Null ids are preserved.
    """

    def fingerprint_block(block: pa.RecordBatch) -> Columns:
        texts = pa.concat_arrays(block.select(["text", *versus]).columns)
        texts = texts.fill_null("").dictionary_encode()
        digests = compute_digests(texts.dictionary, rarity)
        fingerprints = pa.array([str(digest) for digest in digests])
        text_indices, *versus_indices = texts.indices.to_numpy().reshape(-1, len(block))
        columns = [
            *block.select(["doc_id", *carry]).columns,
            fingerprints.take(text_indices),
        ]
        for indices in versus_indices:
            similarities = [
                digests[a].likeness(digests[b]) for a, b in zip(text_indices, indices)
            ]
            columns += [fingerprints.take(indices), similarities]
        return columns

    df = id_and_text(
        documents, *carry, *(valid_text(name).alias(name) for name in versus)
    )
    versus_ddl = "".join(
        f", {name}_fingerprint string, near_{name} double" for name in versus
    )
    schema = (
        f"{df.select('doc_id', *carry).schema.toNullable().toDDL()}, fingerprint string"
    )
    return map_texts(df, fingerprint_block, schema + versus_ddl)


def likeness(first: str, second: str) -> float:
    """Return the similarity of two fingerprints, from 0 to 1."""
    return Digest.parse(first).likeness(Digest.parse(second))


def compute_digests(texts: pa.Array, rarity: np.ndarray) -> list[Digest]:
    """Compute the similarity digest of each text."""
    data, offsets = _to_padded_bytes(texts)
    coarse = _build_filter_chains(data, offsets, _select_features(data, rarity), WINDOW)
    sizes = np.diff(offsets) - 2 * _MARGIN
    fine_counts = np.where(sizes <= FEATURES_PER_FILTER, sizes, 0)
    fine_starts = concat_ranges(offsets[:-1] + _MARGIN - FINE_WINDOW // 2, fine_counts)
    return list(
        map(
            Digest,
            coarse,
            _build_filter_chains(data, offsets, fine_starts, FINE_WINDOW),
        )
    )


def _build_filter_chains(
    data: np.ndarray, offsets: np.ndarray, window_starts: np.ndarray, window_size: int
) -> list[np.ndarray]:
    """Build a Bloom filter chain per text from its distinct windows at `window_starts`."""
    hashes = hash_spans(data, window_starts, np.full(len(window_starts), window_size))
    text_ids = np.searchsorted(offsets, window_starts, "right") - 1
    is_first = ~pd.Index(hashes + text_ids.view(np.uint64)).duplicated()
    hashes = hashes[is_first]
    text_ids = text_ids[is_first]

    counts = np.bincount(text_ids, minlength=len(offsets) - 1)
    filter_offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
    feature_indices = np.arange(len(text_ids)) - lengths_to_offsets(counts)[text_ids]
    bit_offsets = (
        filter_offsets[text_ids] + feature_indices // FEATURES_PER_FILTER
    ) * FILTER_BITS
    bits = np.zeros(filter_offsets[-1] * FILTER_BITS, bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit = np.divmod(hashes, FILTER_BITS)
        bits[bit_offsets + bit.view(np.int64)] = True
    return np.split(_decode_filter_chain(np.packbits(bits)), filter_offsets[1:-1])


def _decode_filter_chain(buffer: bytes | np.ndarray) -> np.ndarray:
    return np.frombuffer(buffer, np.uint64).reshape(-1, FILTER_BITS // 64)


def _chain_similarity(first: np.ndarray, second: np.ndarray) -> float:
    """Return the fraction of set bits in both chains explained by each filter's best match.

    Two m-bit filters with a and b bits set, of which s come from shared features, have about
    s + (a - s) * (b - s) / (m - s) set bits in common; this is solved for s. An overlap that is
    not statistically significant counts as zero.
    """
    popcounts_a = np.bitwise_count(first).sum(axis=1, dtype=float)
    popcounts_b = np.bitwise_count(second).sum(axis=1, dtype=float)
    best_a = np.zeros(len(first))
    best_b = np.zeros(len(second))
    chunk_size = max(1, 2**15 // len(second))
    for start in range(0, len(first), chunk_size):
        rows = slice(start, start + chunk_size)
        a, b = popcounts_a[rows, None], popcounts_b
        overlap = np.bitwise_count(first[rows, None] & second).sum(axis=2)
        expected_overlap = a * b / FILTER_BITS
        stddev = (
            np.sqrt(expected_overlap * (FILTER_BITS - a) * (FILTER_BITS - b))
            / FILTER_BITS
        )
        shared_bits = (overlap * FILTER_BITS - a * b) / (FILTER_BITS - a - b + overlap)
        shared_bits[
            (overlap < expected_overlap + _CHANCE_DEVIATIONS * stddev) | (overlap < 3)
        ] = 0
        best_a[rows] = shared_bits.max(axis=1)
        np.maximum(best_b, shared_bits.max(axis=0), out=best_b)
    return float(
        (best_a.sum() + best_b.sum()) / (popcounts_a.sum() + popcounts_b.sum())
    )


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    padding = bytes([_PAD]) * _MARGIN
    return text_bytes(texts, before=padding, after=b"\n" + padding)


def _iter_entropy_segments(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and window entropy classes of each overlapping, cache-sized segment.

    A window that extends outside its text gets the sentinel class `_NUM_ENTROPY_CLASSES`, unless
    it is the text's first window.
    """
    for start in range(0, len(data) - 2 * _MARGIN, _SEGMENT_BYTES):
        segment = data[start : start + _SEGMENT_BYTES + 2 * _MARGIN]
        prev_matches, next_matches = np.zeros((2, len(segment)), np.uint8)
        for lag in range(1, WINDOW):
            matches = (segment[lag:] == segment[:-lag]).view(np.uint8)
            prev_matches[lag:] += matches
            next_matches[:-lag] += matches
        deltas = _ENTROPY_TERM_DELTAS.take(
            prev_matches[WINDOW:]
        ) - _ENTROPY_TERM_DELTAS.take(next_matches[:-WINDOW])
        initial_class = _ENTROPY_TERMS[np.bincount(segment[:WINDOW])].sum(
            dtype=np.int16
        )
        classes = np.cumsum(np.append(initial_class, deltas), dtype=np.int16)
        is_pad = segment == _PAD
        out_of_bounds = is_pad[: len(classes)].copy()
        out_of_bounds[1:] |= is_pad[WINDOW:] & ~is_pad[: len(classes) - 1]
        classes[out_of_bounds] = _NUM_ENTROPY_CLASSES
        yield start, classes


def _select_features(data: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Return the offsets of windows that are the rarest in at least `MIN_VOTES` sliding ranges.

    Ties go to the leftmost window.
    """
    keys_by_class = (
        np.append(rarity, _NUM_ENTROPY_CLASSES).astype(np.int32) << _POSITION_BITS
    )
    selected = []
    for start, classes in _iter_entropy_segments(data):
        min_keys = keys_by_class.take(classes) | np.arange(len(classes), dtype=np.int32)
        for level in range(WINDOW.bit_length() - 1):
            min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
        runs = run_offsets(min_keys)
        positions = min_keys[runs[:-1][np.diff(runs) >= MIN_VOTES]] & (
            (1 << _POSITION_BITS) - 1
        )
        in_segment = (positions >= _MARGIN) & (positions < _MARGIN + _SEGMENT_BYTES)
        selected.append(
            positions[in_segment & (classes[positions] < _NUM_ENTROPY_CLASSES)].astype(
                np.int64
            )
            + start
        )
    return np.concatenate(selected)
