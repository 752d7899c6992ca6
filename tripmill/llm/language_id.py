"""Identify languages using rank-order n-gram profiles.

See Cavnar and Trenkle, "N-gram-based text categorization" (1994). A profile ranks the most
frequent character n-grams of length one to three. A document's distance to a language is the
out-of-place measure: the sum of its n-grams' rank differences from that language's profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.errors import SchemaError
from tripmill.llm.arrays import run_offsets, count_unique
from tripmill.llm.tasks import (
    Columns,
    id_and_text,
    map_batches,
    map_texts,
    text_blocks,
    valid_text,
)

UNDETERMINED = "und"

MAX_LANGUAGES = 500

_CHARACTER_BITS = 21
_CHARACTER_MASK = (1 << _CHARACTER_BITS) - 1
_BLANK = ord(" ")
_TRAINING_BLOCK_BYTES = 2**21


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks per language: `ranks[g, l]` is the rank of `grams[g]` in `languages[l]`, or -1.

    Each n-gram is encoded by packing its code points into one integer. The last entry of `grams`
    is a sentinel for out-of-vocabulary n-grams.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    profile_size: int

    def nearest(self, text: str | None, doc_profile_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        ngrams, counts = count_ngrams(text or "")
        if not (len(ngrams) and self.languages):
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:doc_profile_size]]
        indices = np.searchsorted(self.grams, profile)
        ranks = self.ranks[np.where(self.grams[indices] == profile, indices, -1)]
        rank_diffs = np.minimum(
            np.abs(ranks - np.arange(len(profile))[:, None]), self.profile_size
        )
        distances = np.where(ranks < 0, self.profile_size, rank_diffs).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (
            self.profile_size * len(profile)
        )


def fit_profiles(documents: DataFrame, profile_size: int = 1000) -> LanguageProfiles:
    """Rank the n-grams of each `lang` by frequency over all its texts. Null languages are ignored.

    Ties go to shorter n-grams, then to lower code points. The profiles are broadcast to every
    task, so more than `MAX_LANGUAGES` languages raises `SchemaError`.
    """
    train_df = documents.select(
        F.col("lang").cast("string"), valid_text().alias("text")
    ).dropna()
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    table = (
        map_batches(
            train_df, _count_by_language, "lang string, gram bigint, count bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", F.row_number().over(rank_window).alias("place"))
        .filter(F.col("place") <= profile_size)
        .limit(MAX_LANGUAGES * profile_size + 1)
        .toArrow()
    )
    languages, columns = np.unique(table["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise SchemaError(f"the column lang has more than {MAX_LANGUAGES} values")
    ngrams, rows = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(ngrams) + 1, len(languages)), -1, np.min_scalar_type(-profile_size)
    )
    ranks[rows, columns] = table["place"].to_numpy() - 1
    ngrams = np.append(ngrams, np.iinfo(np.int64).max)
    return LanguageProfiles(languages.tolist(), ngrams, ranks, profile_size)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, doc_profile_size: int = 300
) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred` and a `score` from 0 to 1.

    A document's profile is the `doc_profile_size` most frequent n-grams of its full text. Text
    that is null or has no letters gets `und` with score 0, as does all text if `profiles` has no
    languages. Ties are broken alphabetically by language. Duplicate rows get identical results,
    and null ids are preserved.
    """
    profiles_bc = documents.sparkSession.sparkContext.broadcast(profiles)

    def predict_languages(block: pa.RecordBatch) -> Columns:
        predictions = [
            profiles_bc.value.nearest(text, doc_profile_size)
            for text in block["text"].to_pylist()
        ]
        return [block["doc_id"], *zip(*predictions)]

    schema = "doc_id bigint, lang_pred string, score double"
    return map_texts(id_and_text(documents), predict_languages, schema)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of the lowercased, space-padded words in `text`, and their counts.

    Only trigrams are sorted. Bigram and unigram counts are aggregated from their prefixes.
    """
    code_points = np.frombuffer(f" {text}  ".encode("utf-32-le"), np.uint32)
    letters = _build_case_fold_table().take(code_points)
    trigrams = (
        letters[:-2] << _CHARACTER_BITS | letters[1:-1]
    ) << _CHARACTER_BITS | letters[2:]
    trigrams, trigram_counts = count_unique(trigrams)
    bigrams, bigram_counts = _count_prefixes(trigrams, trigram_counts)
    unigrams, unigram_counts = _count_prefixes(bigrams, bigram_counts)
    is_within_word = np.concatenate(
        [
            unigrams != _BLANK,
            bigrams != _BLANK << _CHARACTER_BITS | _BLANK,
            trigrams >> _CHARACTER_BITS & _CHARACTER_MASK != _BLANK,
        ]
    )
    counts = np.concatenate([unigram_counts, bigram_counts, trigram_counts])
    return (
        np.concatenate([unigrams, bigrams, trigrams])[is_within_word],
        counts[is_within_word],
    )


def _count_prefixes(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-1)-gram prefixes of sorted n-grams and their summed counts."""
    prefixes = ngrams >> _CHARACTER_BITS
    starts = run_offsets(prefixes)[:-1]
    return prefixes[starts], np.add.reduceat(counts, starts)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for block in text_blocks([language_batch], _TRAINING_BLOCK_BYTES):
                ngrams, counts = count_ngrams(" ".join(block["text"].to_pylist()))
                yield [pa.repeat(language, len(ngrams)), ngrams, counts]


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and non-letters to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    letters = np.flatnonzero(np.strings.isalpha(code_points.view("U1")))
    table = np.full(len(code_points), _BLANK, np.int64)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table
