"""Detect and redact credentials, including those inside arbitrarily nested encodings.

Layers are scanned breadth-first, starting with the original text. The output of the URL, Unicode,
base64 and compression decoders is queued until no new content is produced. Each layer maps its
offsets back to its source, so nested secrets are reported as spans of the original text.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.tasks import (
    Columns,
    id_and_text,
    map_texts,
    prepare_tasks,
    valid_text,
)
from tripmill.llm.wrappings import ENCODING_PATTERN, Span, DecodedPayload, decode_layer

MASK = "[SECRET]"

# Size budget for a text's decoded layers: a base number of bytes plus bytes per input character.
UNWRAPPED_BYTES = 2**24
UNWRAPPED_BYTES_PER_CHARACTER = 32

_FINDINGS = (
    "array<struct<kind: string, start: bigint, end: bigint, layers: string,"
    " match_start: bigint, match_end: bigint>>"
)


@dataclass(frozen=True)
class Detector:
    """A rule that flags capture `group` of `pattern` if it has at least `min_length` characters.

    The pattern must behave identically in Python and in RE2, which is used to prefilter texts.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[Span, Span]]:
        """Yield each secret's span and full match span, using leftmost non-overlapping matches."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield (start, end), match.span()


# Values assigned to credential keywords, cloud access key ids, and long hexadecimal strings.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=1,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
)


class Finding(NamedTuple):
    """A secret at code point offsets [`start`, `end`), with encoding `layers` like `base64>gzip`.

    `match_start` and `match_end` delimit the full match, including context such as the key name.
    """

    kind: str
    start: int
    end: int
    layers: str
    match_start: int
    match_end: int


def scan_secrets(
    documents: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return `doc_id`, `findings` and whether the scan is `complete` for each input row.

    Findings are sorted by start offset, detector order and end offset. Plaintext findings have
    empty `layers`. A scan is incomplete only if the decoded content exceeds the size budget, as
    with a decompression bomb. Null or empty texts have no findings. Duplicate rows get identical
    results, and null ids are passed through.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        findings = [[]] * len(batch)
        complete = [True] * len(batch)
        for row, text in _prefilter_texts(batch["text"], detectors):
            findings[row], skipped_spans = scan_text(text, detectors)
            complete[row] = not skipped_spans
        return [batch["doc_id"], findings, complete]

    schema = f"doc_id bigint, findings {_FINDINGS}, complete boolean"
    return map_texts(id_and_text(documents), scan_batch, schema)


def redact_secrets(
    documents: DataFrame, detectors: Sequence[Detector] = DETECTORS, mask: str = MASK
) -> DataFrame:
    """Replace each secret in `text` with `mask`, preserving all rows and columns.

    Overlapping secrets are merged into one mask. Payloads too large to decode are also masked.
    Null texts and texts without secrets are unchanged.
    """
    prepare_tasks(documents.sparkSession)

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, text in _prefilter_texts(texts, detectors):
            findings, skipped_spans = scan_text(text, detectors)
            if (
                spans := [(finding.start, finding.end) for finding in findings]
                + skipped_spans
            ):
                redacted[row] = _mask_spans(text, spans, mask)
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", F.coalesce(redact_texts(valid_text()), F.col("text"))
    )


def scan_text(
    text: str, detectors: Sequence[Detector] = DETECTORS
) -> tuple[list[Finding], list[Span]]:
    """Return the findings from all layers of a text and the spans that were too large to decode."""
    budget = UNWRAPPED_BYTES + UNWRAPPED_BYTES_PER_CHARACTER * len(text)
    queue = deque([_Layer(text, ())])
    seen = {(text, (0, len(text)))}
    findings, skipped_spans = {}, []

    def get_remaining_budget() -> int:
        return budget

    while queue:
        layer = queue.popleft()
        for detector_index, detector in enumerate(
            detectors if isinstance(layer.content, str) else ()
        ):
            for secret_span, match_span in detector.spans(layer.content):
                start, end = layer.origin(secret_span)
                finding = Finding(
                    detector.kind, start, end, layer.name, *layer.origin(match_span)
                )
                findings.setdefault((start, detector_index, end), finding)
        for payload in decode_layer(layer.content, get_remaining_budget):
            child = _Layer(payload.content, (*layer.steps, payload))
            source_span = (
                child.origin((0, len(payload.content))) if payload.content else None
            )
            if not source_span or (payload.content, source_span) in seen:
                continue
            if len(payload.content) > budget:
                skipped_spans.append(source_span)
                budget //= 2
                continue
            budget -= len(payload.content)
            seen.add((payload.content, source_span))
            queue.append(child)
    return [findings[key] for key in sorted(findings)], skipped_spans


class _Layer(NamedTuple):
    """Content to scan and the decoding steps that produced it from the original text."""

    content: str | bytes
    steps: tuple[DecodedPayload, ...]

    @property
    def name(self) -> str:
        return ">".join(step.wrapping for step in self.steps if step.wrapping)

    def origin(self, span: Span) -> Span:
        for step in reversed(self.steps):
            span = step.locate(*span)
        return span


def _prefilter_texts(
    texts: pa.Array, detectors: Sequence[Detector]
) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for texts matching a secret or encoding pattern, in one RE2 pass."""
    pattern = "|".join(
        [ENCODING_PATTERN, *(detector.pattern for detector in detectors)]
    )
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
