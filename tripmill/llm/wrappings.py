"""Decode one encoding layer of a text and map decoded spans back to their source offsets."""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import sys
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Generator, Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import zstandard

Span = tuple[int, int]

# The shortest secret, including its keyword, is 14 bytes, which encodes to 19 base64 characters.
_BASE64_RUN = "[A-Za-z0-9+/_-]{19,}"

# Invisible characters and ASCII lookalikes: the soft hyphen, the zero-width
# characters and the full-width forms.
_OBFUSCATION_CHARS = "[\xad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"

_ESCAPE_PATTERNS = {
    "url": "(?:%[0-9A-Fa-f]{2})+",
    "unicode": (
        r"[\\%]u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}"
        rf"""|\\["'/\\]|{_OBFUSCATION_CHARS}"""
    ),
    "entity": "&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});",
}

# Matches any text that contains encoded content. Uses only syntax common to Python and RE2.
ENCODING_PATTERN = "|".join([_BASE64_RUN, *_ESCAPE_PATTERNS.values()])

_ESCAPE = re.compile(
    "|".join(f"(?P<{name}>{regex})" for name, regex in _ESCAPE_PATTERNS.items())
)
_ESCAPE_OPENER = re.compile(rf"[%\\&{_OBFUSCATION_CHARS[1:]}")
_BASE64 = re.compile(rf"{_BASE64_RUN}(?:(?<=[A-Za-z0-9+/]{{60}})\r?\n[A-Za-z0-9+/]+)*")
_URL_SAFE_DIGITS = str.maketrans("-_", "+/")

# Preserve invalid UTF-8 bytes in decoded text as lone surrogates.
_DECODE_ERROR_HANDLER = "surrogateescape"

# Magic bytes for each compression format.
_HEADERS = {
    "gzip": (b"\x1f\x8b",),
    "zlib": (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"),
    "bzip2": (b"BZh",),
    "xz": (b"\xfd7zXZ",),
    "zstd": (b"\x28\xb5\x2f\xfd",),
}
_HEADER = re.compile(
    b"|".join(re.escape(magic) for magics in _HEADERS.values() for magic in magics)
)

# The zstd decompressor has no output limit, but a chunk of this size expands to at most 8 MB.
_READ_CHUNK_BYTES = 256


class DecodedPayload(NamedTuple):
    """Content decoded from the `wrapping` encoding. `locate` maps its spans to source spans."""

    wrapping: str
    content: str | bytes
    locate: Callable[[int, int], Span]


def decode_layer(
    content: str | bytes, byte_budget: Callable[[], int]
) -> Iterator[DecodedPayload]:
    """Yield every payload found by decoding one layer of `content`.

    `byte_budget` is called before each compressed stream; decompression stops once it is exceeded.
    """
    if isinstance(content, bytes):
        offset = yield from _decompress_streams(
            content, 0, byte_budget, lambda start, end: (start, end)
        )
        yield _decode_text(content[offset:], offset)
        return
    if _ESCAPE_OPENER.search(content):
        yield from _decode_escapes(content)
    for match in _BASE64.finditer(content):
        yield from _decode_base64(match)
    yield from _decompress_embedded_streams(content, byte_budget)


def _decode_escapes(text: str) -> Iterator[DecodedPayload]:
    """Yield the text with all escape sequences decoded in one pass, if it contains any."""
    parts = []
    encodings = {}
    decoded_starts = [0]
    mappings = [(0, 0, 0)]
    read_pos = write_pos = 0
    for match in _ESCAPE.finditer(text):
        encodings[match.lastgroup] = None
        parts.append(text[read_pos : match.start()])
        write_pos += match.start() - read_pos
        read_pos = match.start()
        for decoded, source_len in _replacements(match):
            parts.append(decoded)
            decoded_starts.append(write_pos)
            mappings.append((len(decoded), read_pos, read_pos + source_len))
            write_pos = write_pos + len(decoded)
            read_pos = read_pos + source_len

    def get_source_span(pos: int) -> Span:
        escape_index = bisect_right(decoded_starts, pos) - 1
        decoded_len, start, end = mappings[escape_index]
        offset = pos - decoded_starts[escape_index] - decoded_len
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)

    if encodings:
        yield DecodedPayload(
            "+".join(encodings),
            "".join([*parts, text[read_pos:]]),
            lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        )


def _replacements(match: re.Match) -> list[tuple[str, int]]:
    """Decode an escape sequence into (decoded text, source length in characters) pairs."""
    escape = match[0]
    if match.lastgroup == "url":
        decoded = bytes.fromhex(escape.replace("%", "")).decode(
            errors=_DECODE_ERROR_HANDLER
        )
        return [
            (char, 3 * len(char.encode(errors=_DECODE_ERROR_HANDLER)))
            for char in decoded
        ]
    if match.lastgroup == "entity":
        return [(html.unescape(escape), len(escape))]
    if len(escape) == 1:
        return [
            (
                unicodedata.normalize("NFKC", escape)
                .encode("ascii", "ignore")
                .decode(),
                1,
            )
        ]
    if len(escape) == 2:
        return [(escape[1], 2)]
    code_point = int(escape[2:].strip("{}"), 16)
    is_valid_char = code_point <= sys.maxunicode and not 0xD800 <= code_point <= 0xDFFF
    return [(chr(code_point) if is_valid_char else "\ufffd", len(escape))]


def _decode_base64(match: re.Match) -> Iterator[DecodedPayload]:
    """Decode a base64 match at all four alignments, since it may start with unrelated text."""
    lines = match[0].splitlines(keepends=True)
    encoded = "".join(line.rstrip() for line in lines).translate(_URL_SAFE_DIGITS)
    if encoded.isalpha() and encoded[1:].islower():
        return
    line_starts, source_starts = [0], [match.start()]
    for line in lines[:-1]:
        line_starts.append(line_starts[-1] + len(line.rstrip()))
        source_starts.append(source_starts[-1] + len(line))

    def to_source_pos(pos: int) -> int:
        line_index = bisect_right(line_starts, pos) - 1
        return source_starts[line_index] + pos - line_starts[line_index]

    def decode_aligned(skip: int) -> DecodedPayload:
        def locate(start: int, end: int) -> Span:
            return (
                to_source_pos(skip + 4 * start // 3),
                to_source_pos(skip + (4 * end - 1) // 3) + 1,
            )

        trimmed = encoded[skip:-1] if (len(encoded) - skip) % 4 == 1 else encoded[skip:]
        return DecodedPayload("base64", binascii.a2b_base64(trimmed + "=="), locate)

    yield from map(decode_aligned, range(4))


def _decompress_embedded_streams(
    text: str, byte_budget: Callable[[], int]
) -> Iterator[DecodedPayload]:
    """Find and decompress every compressed stream in the text, at any offset."""
    data = text.encode(errors=_DECODE_ERROR_HANDLER)
    offset = 0

    @cache
    def get_byte_ends() -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        return np.cumsum(1 + np.searchsorted([0x7F, 0x7FF, 0xFFFF], code_points))

    def locate(start: int, end: int) -> Span:
        return (
            bisect_right(get_byte_ends(), start),
            bisect_right(get_byte_ends(), end - 1) + 1,
        )

    while header := _HEADER.search(data, offset):
        # The zlib header "x^" also appears in formulas, so accept it only for a complete stream.
        require_complete = header[0] == b"x^"
        end = yield from _decompress_streams(
            data, header.start(), byte_budget, locate, require_complete
        )
        offset = max(end, header.start() + 1)


def _decompress_streams(
    data: bytes,
    offset: int,
    byte_budget: Callable[[], int],
    locate: Callable[[int, int], Span],
    require_complete: bool = False,
) -> Generator[DecodedPayload, None, int]:
    """Decompress consecutive streams from `offset` and return the offset of the remaining bytes.

    Any span of a stream's content maps to the entire compressed stream. The concatenated
    contents are also yielded, since a secret may cross a stream boundary.
    """
    codecs, contents, spans = {}, [], []
    while stream := _read_stream(data, offset, byte_budget()):
        codec, content, end = stream
        if end is None and require_complete and not spans:
            break
        codecs[codec] = None
        span, exceeds_budget = (offset, end or len(data)), len(content) > byte_budget()
        yield DecodedPayload(
            codec, content, lambda start, end, span=span: locate(*span)
        )
        if content and not exceeds_budget:
            contents.append(content)
            spans.append(span)
        if end is None:
            break
        offset = end
    ends = list(accumulate(map(len, contents)))

    def locate_joined(start: int, end: int) -> Span:
        return locate(
            spans[bisect_right(ends, start)][0], spans[bisect_right(ends, end - 1)][1]
        )

    if len(contents) > 1:
        yield DecodedPayload("+".join(codecs), b"".join(contents), locate_joined)
    return offset


def _read_stream(
    data: bytes, start: int, max_bytes: int
) -> tuple[str, bytes, int | None] | None:
    """Return (codec, content, end offset) for the compressed stream at `start`, if there is one.

    The end offset is None for a truncated stream, and `len(data)` if content exceeds `max_bytes`.
    """
    codec = next(
        (name for name, magics in _HEADERS.items() if data.startswith(magics, start)),
        None,
    )
    if codec in ("gzip", "zlib"):
        decoder = zlib.decompressobj(zlib.MAX_WBITS | 32)
    elif codec == "bzip2":
        decoder = bz2.BZ2Decompressor()
    elif codec == "xz":
        decoder = lzma.LZMADecompressor(memlimit=2**27)
    elif codec == "zstd":
        decoder = zstandard.ZstdDecompressor().decompressobj()
    else:
        return None
    content = bytearray()
    for offset in range(start, len(data), _READ_CHUNK_BYTES):
        chunk = data[offset : offset + _READ_CHUNK_BYTES]
        limit_args = () if codec == "zstd" else (max_bytes + 1 - len(content),)
        try:
            content += decoder.decompress(chunk, *limit_args)
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            return None
        if len(content) > max_bytes:
            return codec, bytes(content), len(data)
        if decoder.eof:
            return codec, bytes(content), offset + len(chunk) - len(decoder.unused_data)
    return codec, bytes(content), None


def _decode_text(data: bytes, offset: int) -> DecodedPayload:
    """Decode bytes found at source `offset` as UTF-8, or as UTF-16 if every second byte is zero."""
    if len(data) > 1 and not any(data[1::2]):
        text = data[0:-1:2].decode("latin-1")
        return DecodedPayload(
            "utf16", text, lambda start, end: (offset + 2 * start, offset + 2 * end)
        )
    text = data.decode(errors=_DECODE_ERROR_HANDLER)

    def to_byte_offset(pos: int) -> int:
        return offset + (
            pos
            if len(text) == len(data)
            else len(text[:pos].encode(errors=_DECODE_ERROR_HANDLER))
        )

    return DecodedPayload(
        "", text, lambda start, end: (to_byte_offset(start), to_byte_offset(end))
    )
