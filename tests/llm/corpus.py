"""Builders for small corpora. All texts are synthetic test data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import collect_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "en": "th er on an re he in ed ing ly wh st".split(),
    "de": "en ch ein ge sch ung ü ver be tz ß keit".split(),
    "es": "ción ñ os ado ll rr que ía mente ja do ez".split(),
}

# Output and intermediate column names that input columns could collide with.
CONFLICTING_COLUMNS = (
    "id label score predicted kept component component_id n_shingles tokens digest count key row"
    " seed sample rate copies domain findings fingerprint lang_pred vector band"
).split()


def generate_text(seed, num_words=80, lang="en"):
    """Generate sentences of random words in a synthetic language."""
    rng = random.Random(f"{seed}{lang}")
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(tokens[start : start + 9]) for start in range(0, num_words, 9)
    )
    return " ".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


LONG_TEXT = generate_text("long", 120_000)

# Null, empty, blank, unusual Unicode and very long texts, a duplicate row, and a null ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "\x00 ▁ 漢字 🙂 İß "),
    (905, LONG_TEXT),
    (906, "x" * 3000),
    (907, generate_text(907)),
    (907, generate_text(907)),
    (None, generate_text("no id")),
]


def make_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Build a DataFrame from tuples, or from bare texts using their index as the ID."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    names = [column.split()[0] for column in schema.split(", ")]
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)})
    return spark.createDataFrame(table if rows else [], schema)


def make_labels_df(spark, labels):
    """Build a labels DataFrame with sequential document IDs starting at 0."""
    return make_documents_df(spark, labels, "doc_id bigint, label int")


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_id(df, key="doc_id"):
    """Collect a DataFrame's rows into a dictionary keyed by ID."""
    return {row[key]: row for row in collect_rows(df)}


def write_corpus(data_dir, documents, labels=()):
    """Write (id, text, lang) documents and (id, quality, toxic) labels as tables in `data_dir`."""
    tables = {
        "documents": (
            [
                (*row, row[2] and "web", row[1] and len(row[1]) or None)
                for row in documents
            ],
            dict(
                doc_id="int64",
                text="string",
                lang="string",
                source="string",
                n_chars="int64",
            ),
        ),
        "labels": (labels, dict(doc_id="int64", quality="int32", toxic="int32")),
    }
    for name, (rows, column_types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, r)) for r in rows], pa.schema(column_types.items())
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
