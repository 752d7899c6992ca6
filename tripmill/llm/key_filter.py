"""Bloom filter that lets a task rule out 64-bit hashes that are absent from a distributed table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 2**21

_KEYS_PER_WORD = 4
_BIT_SHIFTS = 0, 6, 12
_WORD_SHIFT = 18


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter that sets three bits in one 64-bit word per key.

    Its size is capped. Exceeding its capacity raises the false positive rate but never causes
    false negatives.
    """

    words: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, n_keys: int) -> KeyBloomFilter:
        """Build a filter from the `key` column, sized for `n_keys` keys."""
        words = np.zeros(min(n_keys // _KEYS_PER_WORD + 1, MAX_WORDS), np.int64)
        word_index = F.pmod(F.shiftright("key", _WORD_SHIFT), F.lit(len(words)))
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        indices, values = (
            table.groupBy(word_index).agg(F.bit_or(F.expr(mask))).toArrow().columns
        )
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be in the table. False positives are possible."""
        words = self.words[(keys >> _WORD_SHIFT) % len(self.words)]
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= words >> (keys >> shift & 63)
        return all_bits_set.astype(bool)
