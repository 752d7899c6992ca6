"""Five-stage pipeline that turns raw documents into tokenized training data.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Its output
is written as Parquet to the shared checkpoint directory and read back as the next stage's `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.mixing import apply_mixture, fit_domains, plan_mixture
from tripmill.llm.near_dedup import drop_near_duplicates
from tripmill.llm.quality import fit_quality, filter_by_quality
from tripmill.llm.queries import LANGUAGE_WEIGHTS
from tripmill.llm.secret_scan import redact_secrets
from tripmill.llm.sentence_pieces import read_model, sample_segmentations
from tripmill.scratch import Scratch
from tripmill.sources.tables import DataFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on `labels.quality`; keep all if no labels exist."""
    labels = (
        DataFolder(spark, sf_dir)
        .table("labels")
        .selectExpr("doc_id", "quality AS label")
    )
    return filter_by_quality(docs, fit_quality(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, based on 80% overlap of five-word shingles.

    Null and blank texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus to the target language proportions, without replacement.

    Each document's language is predicted from its text, so `lang` may be null.
    """
    classifier = fit_domains(docs, docs.selectExpr("doc_id", "lang AS label"))
    return apply_mixture(
        docs, plan_mixture(docs, classifier, LANGUAGE_WEIGHTS, max_rate=1.0)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct segmentations of each text. Null or empty text yields no tokens."""
    return sample_segmentations(docs, read_model())


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output."""
    scratch = Scratch(spark, "corpus")
    docs = DataFolder(spark, sf_dir).table("documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
