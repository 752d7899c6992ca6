"""Tests for detecting and redacting plaintext and encoded secrets. All credentials are fake."""

import base64
import bz2
import gzip
import lzma
import zlib
from itertools import product

import pytest
import zstandard

from tests.compare import collect_sorted_values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tripmill.llm.secret_scan import redact_secrets, scan_secrets, scan_text

FAKE_AWS_KEY = "AKIA" + "MADEUP0123456789"


def b64(data):
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entity": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": lambda text: b64(text.encode()),
    "base64>utf16": lambda text: b64(text.encode("utf-16-le")),
    "base64>gzip": lambda text: b64(gzip.compress(text.encode(), mtime=0)),
    "base64>zlib": lambda text: b64(zlib.compress(text.encode())),
    "base64>bzip2": lambda text: b64(bz2.compress(text.encode())),
    "base64>xz": lambda text: b64(lzma.compress(text.encode(), preset=0)),
    "base64>zstd": lambda text: b64(zstandard.compress(text.encode())),
}


def found_in(text):
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in scan_text(text)[0]
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂 API_Key" : "made/up+1" x', [("assign", "made/up+1")]),
        ("token=short secret: 7letter", []),
        ("paſſword=madeup123", []),
        (f"x{FAKE_AWS_KEY}y AKIA01234567890", [("access", FAKE_AWS_KEY)]),
        (
            f"{'ab' * 15}c token={'0f' * 16}",
            [("assign", "0f" * 16), ("hex", "0f" * 16)],
        ),
        ("é%C3%A9?password%3Dmade%2Fup12&x=1", [("assign", "made%2Fup12")]),
        ("ｔｏ\u200bken=madeup12 ", [("assign", "madeup12")]),
        (r"{\"token\": \"madeup12\"}", [("assign", "madeup12")]),
        (
            f"a/{b64(f'é {FAKE_AWS_KEY} and more'.encode())}",
            [("access", b64(f"{FAKE_AWS_KEY} ".encode())[:-1])],
        ),
        (
            "100% sure &amp; &unknown; \\ud800 \\u{ffffff} Donaudampfschifffahrtsgesellschaft",
            [],
        ),
    ],
)
def test_spans_cover_only_the_secret(text, expected):
    assert found_in(text) == expected


def test_nested_encodings_are_decoded_and_mapped_to_source_offsets():
    for encodings in product(ENCODERS, repeat=3):
        encoded = FAKE_AWS_KEY
        for encoding in reversed(encodings):
            encoded = ENCODERS[encoding](encoded)
        findings, unscanned = scan_text(f"é🙂 {encoded} end")
        assert not unscanned
        end_offsets = [
            f.end for f in findings if (f.start, f.layers) == (3, ">".join(encodings))
        ]
        assert any(len(encoded) / 2 < end <= 3 + len(encoded) for end in end_offsets)


def test_detects_secrets_in_multiline_base64_and_percent_encoded_gzip():
    multiline_base64 = base64.encodebytes(
        f"{'filler ' * 7}{FAKE_AWS_KEY} tail".encode()
    ).decode()
    [(kind, span)] = found_in(multiline_base64)
    assert (kind, span.count("\n"), len(span)) == ("access", 1, 28)
    escaped = "".join(f"%{byte:02X}" for byte in gzip.compress(FAKE_AWS_KEY.encode()))
    assert ("access", escaped) in found_in(escaped)


COMPRESSORS = [
    gzip.compress,
    zlib.compress,
    bz2.compress,
    lzma.compress,
    zstandard.compress,
]


def percent_encode(data):
    return "".join(f"%{byte:02X}" for byte in data)


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_scans_trailing_data_after_compressed_stream(compress):
    first_stream = compress(b"nothing here ")
    key = FAKE_AWS_KEY.encode()
    split_key_streams = compress(key[:9]) + compress(key[9:])
    for trailing_data in (
        compress(key),
        bytes(4) + compress(key),
        key,
        split_key_streams,
    ):
        findings, unscanned = scan_text(b64(first_stream + trailing_data))
        assert not unscanned
        assert any(
            f.kind == "access" and f.start >= 4 * len(first_stream) // 3
            for f in findings
        )


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_each_compressed_payload_has_its_own_span(compress):
    benign = percent_encode(compress(b"nothing"))
    secret = percent_encode(compress(f"{FAKE_AWS_KEY} ".encode() * 9))
    assert ("access", secret) in found_in(f"é🙂 a={benign} b={secret} end")


def test_scans_thousands_of_concatenated_gzip_members():
    members = [gzip.compress(f"line {number} ".encode()) for number in range(3000)]
    findings, unscanned = scan_text(
        b64(b"".join(members) + gzip.compress(FAKE_AWS_KEY.encode()))
    )
    assert not unscanned
    assert [finding.kind for finding in findings] == ["access"]


def test_decodes_deep_nesting_to_fixpoint_and_detects_repeated_payloads():
    deeply_encoded = f"token%{'25' * 300}3Dmadeup12"
    assert ("assign", "madeup12") in found_in(deeply_encoded)
    assert len(found_in(f"{b64(FAKE_AWS_KEY.encode())} " * 3)) == 3


def test_decompression_bomb_is_reported_and_redacted_without_missing_other_secrets(
    spark,
):
    gzip_bomb = b64(gzip.compress(b" " * 50_000_000)).rstrip("=")
    documents = make_documents_df(
        spark,
        [f"a {gzip_bomb} b {ENCODERS['base64>gzip'](FAKE_AWS_KEY).rstrip('=')} c"],
    )
    assert collect_sorted_values(scan_secrets(documents), "complete") == [False]
    assert collect_sorted_values(redact_secrets(documents), "text") == [
        "a [SECRET] b [SECRET] c"
    ]


def test_preserves_edge_case_rows_and_fully_scans_long_texts(spark):
    rows = [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} token={'0f' * 16}!")]
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    scanned_df = scan_secrets(documents)
    assert collect_sorted_values(scanned_df, "complete") == [True] * len(rows)
    assert [
        doc_id for doc_id, row in collect_by_id(scanned_df).items() if row["findings"]
    ] == [1]
    redacted_df = redact_secrets(documents)
    assert redacted_df.columns == documents.columns
    expected_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} token=[SECRET]!")]
    )
    assert collect_sorted_values(
        redacted_df, "doc_id", "text"
    ) == collect_sorted_values(expected_df, "doc_id", "text")


def test_empty_input_returns_no_findings(spark):
    assert scan_secrets(redact_secrets(make_documents_df(spark, []))).isEmpty()
