"""Named queries that apply the corpus operators to the tables of a data folder.

Models are fitted on a training split and score all documents. `held_out` flags the documents
excluded from training, which can be used to evaluate model accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.embedding_dedup import embedding_groups
from tripmill.llm.language_id import fit_profiles, identify_languages
from tripmill.llm.mixing import fit_domains, plan_mixture
from tripmill.llm.near_dedup import near_duplicate_groups
from tripmill.llm.quality import fit_quality, score_quality
from tripmill.llm.secret_scan import DETECTORS, scan_secrets
from tripmill.llm.sentence_pieces import read_model, sample_segmentations
from tripmill.llm.suffix_tree import fit_suffix_tree, score_texts
from tripmill.llm.toxicity import fit_toxicity, score_toxicity
from tripmill.sources.tables import DataFolder

# Target share of the mixture's tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard threshold of 0.8."""
    documents = DataFolder(spark, data_dir).table("documents")
    return near_duplicate_groups(documents, shingle_words=2).drop("n_rows")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, training on 75% of the labels."""
    folder = DataFolder(spark, data_dir)
    documents = folder.table("documents")
    held_out = _in_fold(2, folds=4)
    labels = (
        folder.table("labels").filter(~held_out).selectExpr("doc_id", "toxic AS label")
    )
    return _with_held_out_flag(
        score_toxicity(documents, fit_toxicity(documents, labels)), held_out
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document, with a round-trip check."""
    return sample_segmentations(
        DataFolder(spark, data_dir).table("documents"), read_model()
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles fitted on 80% of the documents."""
    documents = DataFolder(spark, data_dir).table("documents")
    held_out = _in_fold(0, folds=5)
    predictions = identify_languages(
        documents, fit_profiles(documents.filter(~held_out))
    )
    return _with_held_out_flag(predictions, held_out)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document sampling rates that give the target language mix at the same corpus size."""
    documents = DataFolder(spark, data_dir).table("documents")
    classifier = fit_domains(documents, documents.selectExpr("doc_id", "lang AS label"))
    return plan_mixture(documents, classifier, LANGUAGE_WEIGHTS).rows


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and group at a cosine similarity threshold of 0.95."""
    return embedding_groups(DataFolder(spark, data_dir).table("embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fitted on 80% of the corpus."""
    documents = DataFolder(spark, data_dir).table("documents")
    held_out = _in_fold(1, folds=5)
    tree = fit_suffix_tree(documents.filter(~held_out))
    train_tokens = F.lit(tree.train_tokens).cast("bigint").alias("train_tokens")
    scores = score_texts(documents, tree)
    columns = "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    return _with_held_out_flag(scores.select(*columns), held_out)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and checksum, and the spans of all secrets.

    A span covers the full match, so an assignment's span starts at the key name.
    """
    scanned = scan_secrets(DataFolder(spark, data_dir).table("documents"))
    plaintext_findings = F.filter("findings", lambda finding: finding["layers"] == "")
    kinds = F.lit([detector.kind for detector in DETECTORS])

    def count_findings(kind: str) -> Column:
        matching = F.filter(plaintext_findings, lambda finding: finding["kind"] == kind)
        return F.size(matching).cast("bigint").alias(f"n_{kind}")

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        end = finding["match_end"]
        span = F.concat_ws(":", kind, start, end).alias("span")
        return F.struct(start, F.array_position(kinds, kind), end, span)

    def format_spans(findings: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(findings, to_sortable_span))
        return F.array_join(F.array_distinct(sorted_spans["span"]), ",")

    return scanned.select(
        "doc_id",
        *(count_findings(detector.kind) for detector in DETECTORS),
        F.sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        "complete",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, training on 75% of the labels."""
    folder = DataFolder(spark, data_dir)
    documents = folder.table("documents")
    held_out = _in_fold(2, folds=4)
    labels = (
        folder.table("labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return _with_held_out_flag(
        score_quality(documents, fit_quality(documents, labels)), held_out
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _with_held_out_flag(df: DataFrame, held_out: Column) -> DataFrame:
    return df.select("doc_id", held_out.alias("held_out"), *df.columns[1:])
