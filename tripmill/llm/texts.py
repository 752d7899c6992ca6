"""Tokenize Arrow string arrays without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.arrays import GOLDEN_GAMMA, mix64, hash_spans


def text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets.

    Each text is wrapped in `before` and `after`. Nulls are treated as empty strings.
    """
    dtype = pa.large_binary()
    before, after, separator = (
        pa.scalar(marker, dtype) for marker in (before, after, b"")
    )
    joined = pc.binary_join_element_wise(
        before, texts.cast(dtype), after, separator, null_handling="replace"
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(joined) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of `data` and grouped by text `offsets`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def marked(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        """Build words from the runs in `word_mask`, which must be false at each text's last byte."""
        bounds = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = bounds[0::2].copy()
        return cls(
            data, starts, bounds[1::2] - starts, np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def split(cls, texts: pa.Array, lower: bool = True) -> Words:
        """Split texts on ASCII whitespace, lowercasing A-Z by default."""
        data, offsets = text_bytes(
            pc.ascii_lower(texts) if lower else texts, after=b"\n"
        )
        return cls.marked(
            data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine every `n` consecutive hashes into an n-gram hash, indexed by start position."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count] + np.uint64(n)
    for offset in range(1, n):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)
