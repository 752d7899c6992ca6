"""Score documents for toxicity by matching their clauses against a weighted grammar.

Labelled examples are used to learn additional insult words and stems, in any language, and to
calibrate a document's total clause weight to a probability.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    distinct,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    hash_spans,
)
from tripmill.llm.clause_grammar import (
    ENGLISH_WORDS,
    MATCH_SYMBOLS,
    Grammar,
    Symbol,
    Transducer,
)
from tripmill.llm.counting import count_keys
from tripmill.llm.labelled import MAX_EXAMPLES, sample_examples, fit_logistic, sigmoid
from tripmill.llm.tasks import Columns, id_and_text, map_texts
from tripmill.llm.texts import Words, text_bytes
from tripmill.scratch import Scratch

FLAG_SCORE = 0.3

_STEM_BYTES = (4, 5, 6, 7, 8, 10)
_PREFIX_BUCKETS = 2**16

# Abusive texts tend to contain several insults, so one match is not enough to cover an example.
_USES_TO_COVER = 3

# A learned term's weight is its precision raised to this power, so a low-precision term must
# occur repeatedly to flag a text.
_UNCERTAINTY_EXPONENT = 3

# Prior logistic regression coefficients: intercept, total clause weight and weight density. With
# these values, a single plain insult is just enough to flag a document.
_CALIBRATION_PRIOR = np.array([-4.0, 5.0, 0.0])


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed words and stems with their classes and weights, the grammar, and the calibration."""

    terms: pd.Index
    symbols: np.ndarray
    weights: np.ndarray
    machine: Transducer
    calibration: np.ndarray

    @classmethod
    def of(
        cls,
        word_lists: Mapping[Symbol, str] = ENGLISH_WORDS,
        grammar: Grammar = Grammar(),
        insults: Mapping[int, float] | None = None,
    ) -> ToxicityModel:
        """Build a model from per-class word lists and optional learned term weights."""
        lexicon = {
            term: (Symbol.INSULT, weight) for term, weight in (insults or {}).items()
        }
        for symbol, word_list in word_lists.items():
            *_, (_, terms) = _iter_term_hashes(_tokenize(pa.array([word_list])))
            lexicon |= dict.fromkeys(terms.tolist(), (symbol, 1.0))
        symbols, weights = map(np.array, zip(*lexicon.values()))
        return cls(
            pd.Index(list(lexicon)),
            symbols,
            weights,
            grammar.compile(),
            _CALIBRATION_PRIOR,
        )

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
        """Return each text's calibration features, matched clause count and top-weighted clause."""
        words = _tokenize(texts)
        total_weight, max_weight = np.zeros((2, len(texts)))
        n_clauses = np.zeros(len(texts), np.int64)
        worst_clauses = [None] * len(texts)
        for row, weight, clause in self._clauses(words):
            total_weight[row] += weight
            n_clauses[row] += weight > 0
            if weight > max_weight[row]:
                max_weight[row], worst_clauses[row] = (
                    weight,
                    clause.tobytes().decode().strip(),
                )
        density = 100 * total_weight / np.maximum(words.counts, 1)
        features = np.column_stack(
            [np.ones(len(texts)), np.log1p(total_weight), np.log1p(density)]
        )
        return features, n_clauses, worst_clauses

    def _classify(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's class and weight, preferring whole words, then longer stems."""
        symbols = np.zeros(len(words.starts), np.int8)
        weights = np.ones(len(words.starts))
        for word_indices, terms in _iter_term_hashes(words, like=self.terms.to_numpy()):
            term_indices = self.terms.get_indexer(terms)
            hits = np.flatnonzero(term_indices >= 0)
            symbols[word_indices[hits]] = self.symbols[term_indices[hits]]
            weights[word_indices[hits]] = self.weights[term_indices[hits]]
        return symbols, weights

    def _clauses(self, words: Words) -> Iterator[tuple[int, float, np.ndarray]]:
        """Yield (text index, weight, bytes) for each clause that contains a trigger word."""
        symbols, weights = self._classify(words)
        triggers = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        delimiters, newlines, quotes = (
            _find_byte_positions(words.data, chars)
            for chars in (b".!?;\n", b"\n", b'"')
        )
        for clause in distinct(
            np.searchsorted(delimiters, words.starts[triggers])
        ).tolist():
            start = delimiters[clause - 1] + 1
            end = delimiters[clause]
            first, last = words.starts.searchsorted([start, end])
            line_start = newlines[newlines.searchsorted(start) - 1] + 1
            n_quotes = quotes.searchsorted(
                words.starts[first:last]
            ) - quotes.searchsorted(line_start)
            quote_bounds = np.flatnonzero(np.diff(n_quotes % 2, prepend=0))
            inputs = np.insert(symbols[first:last], quote_bounds, Symbol.QUOTE).tolist()
            steps = zip(
                self.machine.run(inputs),
                np.insert(weights[first:last], quote_bounds, 1).tolist(),
            )
            weight = sum(
                factor * w for (output, factor), w in steps if output in MATCH_SYMBOLS
            )
            yield words.offsets.searchsorted(first, "right") - 1, weight, words.data[
                start:end
            ]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    word_lists: Mapping[Symbol, str] = ENGLISH_WORDS,
    grammar: Grammar = Grammar(),
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = 0.6,
    min_llr: float = 6.0,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents whose `label` is 1 (toxic) or 0.

    A word or stem is a candidate insult if at least `min_precision` of its occurrences are in
    toxic examples and its log-likelihood ratio against the base rate is at least `min_llr`. Each
    distinct word counts once per text. With no examples, the model uses only the word lists.
    """
    spark = documents.sparkSession
    labels = labels.select(
        "doc_id", (F.col("label").cast("int") > 0).cast("int").alias("label")
    )
    with Scratch(spark, "toxicity") as scratch:
        examples = sample_examples(documents, labels, max_examples, scratch)
        candidates = _find_candidate_terms(examples, min_precision, min_llr, scratch)
        model = ToxicityModel.of(
            word_lists, grammar, _select_terms(examples, candidates)
        )
        model_bc = spark.sparkContext.broadcast(model)

        def extract_features(batch: pa.RecordBatch) -> Columns:
            return [*model_bc.value.read(batch["text"])[0].T, batch["label"]]

        schema = "one double, weight double, density double, label double"
        data = np.column_stack(
            map_texts(examples, extract_features, schema).toArrow().columns
        )
    data = data[np.lexsort(data.T)]
    calibration = fit_logistic(
        data[:, :-1], data[:, -1], _CALIBRATION_PRIOR, strength=1.0
    )
    return replace(model, calibration=calibration)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = FLAG_SCORE
) -> DataFrame:
    """Return `doc_id`, `score`, `predicted`, `n_clauses` and `worst_clause` for each input row.

    `score` is the probability that the text is toxic, and `predicted` is 1 if it is at least
    `threshold`. `n_clauses` counts the matched clauses, and `worst_clause` is the highest-weighted
    one, lowercased. A null or empty text scores the same as a text with no matches. Duplicate rows
    get identical results, and null ids are passed through.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def toxicity_scores(batch: pa.RecordBatch) -> Columns:
        features, n_clauses, worst = model_bc.value.read(batch["text"])
        scores = sigmoid(features @ model_bc.value.calibration)
        return [
            batch["doc_id"],
            scores,
            (scores >= threshold).astype(np.int32),
            n_clauses,
            worst,
        ]

    schema = "doc_id bigint, score double, predicted int, n_clauses bigint, worst_clause string"
    return map_texts(id_and_text(documents), toxicity_scores, schema)


def _find_candidate_terms(
    examples: DataFrame, min_precision: float, min_llr: float, scratch: Scratch
) -> pd.DataFrame:
    """Return `toxic` and `clean` counts for the terms significantly associated with toxicity."""

    def extract_labelled_terms(batch: pa.RecordBatch) -> np.ndarray:
        pairs = zip(_extract_document_terms(batch["text"]), batch["label"].to_pylist())
        return np.concatenate([terms << 1 | label for terms, label in pairs])

    toxic, clean = F.col("toxic"), F.col("clean")
    label = F.col("key").bitwiseAND(1)
    counts, metrics = scratch.keep_measured(
        count_keys(examples, extract_labelled_terms)
        .groupBy(F.shiftright("key", 1).alias("term"))
        .agg(
            F.sum(F.col("count") * label).alias("toxic"),
            F.sum(F.col("count") * (1 - label)).alias("clean"),
        ),
        toxic_share=(F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2),
    )
    base_rate = metrics["toxic_share"] or 0.5
    precision = (toxic + 0.01) / (toxic + clean + 0.02)
    llr = toxic * F.log(precision / base_rate) + clean * F.log(
        (1 - precision) / (1 - base_rate)
    )
    candidates = counts.where(
        (toxic > 1) & (precision >= min_precision) & (llr >= min_llr)
    )
    return candidates.toArrow().sort_by("term").to_pandas().set_index("term")


def _select_terms(examples: DataFrame, candidates: pd.DataFrame) -> dict[int, float]:
    """Select a small set of terms that covers the toxic examples, and return their weights.

    Benign words that happen to occur in toxic texts also become candidates. Greedy set cover
    excludes them, since real insults already cover those texts by the time they are considered.
    """
    candidates_bc = examples.sparkSession.sparkContext.broadcast(candidates.index)

    def match_candidates(batch: pa.RecordBatch) -> Columns:
        lookups = map(
            candidates_bc.value.get_indexer, _extract_document_terms(batch["text"])
        )
        return [[indices[indices >= 0] for indices in lookups]]

    matches_df = map_texts(
        examples.where("label = 1"), match_candidates, "entries array<bigint>"
    )
    doc_terms = matches_df.toArrow()["entries"].to_pylist()
    inverted_index = defaultdict(Counter)
    for row, term_indices in enumerate(doc_terms):
        for term_idx in term_indices:
            inverted_index[term_idx][row] += 1

    toxic = candidates["toxic"].tolist()
    clean = candidates["clean"].tolist()
    heap = sorted(
        (clean[term_idx] - toxic[term_idx], term_idx) for term_idx in inverted_index
    )
    uncovered = Counter(dict.fromkeys(range(len(doc_terms)), _USES_TO_COVER))
    insults = {}
    while heap:
        priority, term_idx = heapq.heappop(heap)
        newly_covered = inverted_index[term_idx] & uncovered
        gain = newly_covered.total() - clean[term_idx]
        if gain < -priority:
            heapq.heappush(heap, (-gain, term_idx))
        elif gain > 1:
            precision = toxic[term_idx] / (toxic[term_idx] + clean[term_idx] + 1)
            insults[int(candidates.index[term_idx])] = precision**_UNCERTAINTY_EXPONENT
            uncovered.subtract(newly_covered)
    return insults


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words, normalizing typographic quotation marks to ASCII."""
    data, offsets = text_bytes(pc.utf8_lower(texts), after=b"\n")
    data = data.copy()
    # In UTF-8, Latin-1 symbols start with C2 and general punctuation with E2 80. The trailing
    # bytes listed below identify guillemets and curly double quotes.
    latin = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero(data == 0xE2)
    punct = punct[data[punct + 1] == 0x80]
    for starts, size, quote_bytes in (latin, 2, [0xAB, 0xBB]), (
        punct,
        3,
        [0x9C, 0x9D, 0x9E],
    ):
        is_quote = np.isin(data[starts + size - 1], quote_bytes)
        data[concat_ranges(starts, np.full(len(starts), size))] = ord(" ")
        data[starts[is_quote]] = ord('"')
    return Words.marked(
        data, offsets, ((data >= ord("a")) & (data <= ord("z"))) | (data > 0x7F)
    )


def _find_byte_positions(data: np.ndarray, chars: bytes) -> np.ndarray:
    """Return the positions of all bytes that are in `chars`, preceded by a -1 sentinel."""
    return np.append(
        -1, np.flatnonzero(np.logical_or.reduce([data == char for char in chars]))
    )


def _iter_term_hashes(
    words: Words, like: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, term hashes) for each stem length, and finally for whole words.

    Each hash leaves room for a label bit. Its low bits depend only on the word's prefix, so words
    that share no prefix bucket with a term in `like` can be filtered out up front.
    """
    prefix_len = np.minimum(words.lengths, _STEM_BYTES[0])
    buckets = hash_spans(words.data, words.starts, prefix_len).view(np.int64) & (
        _PREFIX_BUCKETS - 1
    )
    selected = np.arange(len(buckets))
    if like is not None:
        selected = np.flatnonzero(
            np.bincount(like % _PREFIX_BUCKETS, minlength=_PREFIX_BUCKETS)[buckets] > 0
        )

    def pack_terms(
        indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            indices,
            (hashes // (4 * _PREFIX_BUCKETS)).view(np.int64) * _PREFIX_BUCKETS
            + buckets[indices],
        )

    for size in _STEM_BYTES:
        indices = selected[words.lengths[selected] >= size]
        stem_hashes = hash_spans(
            words.data, words.starts[indices], np.full(len(indices), size)
        )
        yield pack_terms(indices, mix64(stem_hashes))
    yield pack_terms(
        selected,
        hash_spans(words.data, words.starts[selected], words.lengths[selected]),
    )


def _extract_document_terms(texts: pa.Array) -> list[np.ndarray]:
    """Return the term hashes of each text, once for each distinct word that produces them."""
    words = _tokenize(texts)
    is_first = ~pd.Index(
        words.hashes() + offsets_to_segment_ids(words.offsets).view(np.uint64)
    ).duplicated()
    offsets = lengths_to_offsets(is_first)[words.offsets]
    distinct_words = Words(
        words.data, words.starts[is_first], words.lengths[is_first], offsets
    )
    word_indices, terms = map(np.concatenate, zip(*_iter_term_hashes(distinct_words)))
    order = np.argsort(word_indices, kind="stable")
    return np.split(terms[order], word_indices[order].searchsorted(offsets[1:-1]))
