"""Per-stage and end-to-end pipeline tests. The low-quality texts and the password are synthetic."""

import pytest

import corpus_pipeline
from tests.compare import collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tripmill.llm.sentence_pieces import decode_pieces, read_model
from tripmill.scratch import materialize

LANGUAGES = ["en"] * 80 + ["de"] * 20 + ["es"] * 20
HIGH_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, lang=lang), lang)
    for doc_id, lang in enumerate(LANGUAGES)
]
LOW_QUALITY_DOCS = [
    (doc_id, "!! ".join(generate_text(doc_id).upper().split()), "en")
    for doc_id in range(200, 230)
]
DUPLICATE_DOCS = [
    (300, HIGH_QUALITY_DOCS[0][1], "en"),
    (301, HIGH_QUALITY_DOCS[1][1] + " Extra.", None),
]
DOC_WITH_SECRET = (
    400,
    f"{generate_text(400, lang='de')} password=madeup123 end.",
    "de",
)
LABELS = [
    (row[0], int(row in HIGH_QUALITY_DOCS), None)
    for row in (HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)[::2]
]


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    edge_case_docs = [(*row, None) for row in EDGE_CASE_ROWS]
    data_dir = write_corpus(
        tmp_path,
        [
            *HIGH_QUALITY_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            DOC_WITH_SECRET,
            *edge_case_docs,
        ],
        LABELS,
    )
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        outputs[name] = collect_by_id(docs)

    assert outputs["quality"].keys() & range(900) == {*range(120), 300, 301, 400}
    assert outputs["quality"].keys() - outputs["near_dedup"].keys() == {300, 301}
    redacted_text = DOC_WITH_SECRET[1].replace("madeup123", "[SECRET]")
    expected_row = {
        **outputs["near_dedup"][400],
        "text": redacted_text,
        "n_chars": len(redacted_text),
    }
    assert outputs["secrets"][400] == expected_row
    assert all(
        outputs["secrets"][doc_id] == outputs["near_dedup"][doc_id]
        for doc_id in range(120)
    )
    assert len(outputs["mixing"].keys() & range(80)) < 40
    assert len(outputs["mixing"].keys() & range(80, 100)) > 15
    decoded = set(
        collect_sorted_values(decode_pieces(docs, read_model()), "doc_id", "text")
    )
    assert decoded == {
        (doc_id, row["text"] or "") for doc_id, row in outputs["mixing"].items()
    }


@pytest.mark.parametrize("documents", [[], [(1, None, None), (2, "", None)]])
def test_pipeline_handles_corpus_without_text(spark, tmp_path, documents):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, documents))
    assert collect_sorted_values(result, "doc_id", "n_pieces") == [
        (row[0], 0) for row in documents
    ]
