"""Detect and mask secrets in text.

Three kinds are detected by regex: ``assign`` (a password, secret, token or API key set to a value of eight or
more characters), ``access`` (a cloud access key ID) and ``hex`` (32 or more lowercase hex digits). Most long
base64 or hex strings are harmless, so other candidates are reported only if their decoded content is validated as
a private key, a signed token, or text containing a secret.

A native Spark regex prefilters the input, so only the few texts that may contain a secret are sent to Python.
No shuffle is required.
"""

from __future__ import annotations

import base64
import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import objects
from strata.llm.execution import map_texts
from strata.llm.key_formats import is_signed_token, private_keys

PATTERN_KINDS = ("assign", "access", "hex")
KEY_KINDS = (
    "rsa_key",
    "dsa_key",
    "ec_key",
    "pkcs8_key",
    "encrypted_key",
    "openssh_key",
)
CONFIRMED_KINDS = (*KEY_KINDS, "signed_token", "encoded")
KINDS = PATTERN_KINDS + CONFIRMED_KINDS

# Encoded data may be line-wrapped at any width. Inside a string literal, line breaks and sometimes slashes are
# escaped, and the data may continue in another literal on the next line.
_ESCAPED_BREAK = r"(?<!\\)\\+(?:r\\+)?n"
_NEXT_LITERAL = rf"""(?:{_ESCAPED_BREAK})?["'][ +\\]*\r?\n[ \t+]*["']"""
_SLASH_ESCAPE = r"(?:(?<!\\)\\+(?=/))"
_GAP = rf"(?:(?:\r?\n|{_NEXT_LITERAL}|{_ESCAPED_BREAK})[ \t]*{_SLASH_ESCAPE}?|{_SLASH_ESCAPE})"

_PREFILTER_PATTERN = (
    rf"(?i:passw|secret|token|api_?key)|AKIA|(?<![\w+/-])(?:[\w+/-]{_GAP}?){{32}}"
)
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_BASE64_CANDIDATE, _HEX_CANDIDATE = (
    re.compile(
        rf"(?:{_ESCAPED_BREAK}|(?<!{digit}))(?=(?:{digit}{_GAP}?){{40}}){digit}+(?:{_GAP}{digit}+)*{padding}"
    )
    for digit, padding in (("[A-Za-z0-9+/]", "={0,2}"), ("[0-9A-Fa-f]", ""))
)
_ENCODED_LINE = re.compile(rf"{_GAP}?([A-Za-z0-9+/=]+)")
_TOKEN_CANDIDATE = re.compile(
    r"(?:(?<![\w-])|(?<=\\n))(?=([\w-]{16,})\.[\w-]*\.([\w-]{40,}))", re.ASCII
)
_UTF16_TEXT = re.compile(rb"(?:[^\0]\0){7}")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def secret_spans(text: Column) -> Column:
    """Return all secrets in ``text`` as structs of ``kind``, ``start`` and ``end``, or an empty array for null.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by start, then by
    ``KINDS`` order. Spans of different kinds may overlap. An ``assign`` span covers both the name and the value.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_spans(text) if text else [] for text in objects(texts)], _SPANS_TYPE
        )

    return map_texts(
        _prefilter_text(text),
        scan_batch,
        "array<struct<kind string, start long, end long>>",
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (see ``secret_spans``) for each row of ``docs``, including duplicates."""
    return docs.select("doc_id", secret_spans(F.col("text")).alias("secrets"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping spans. Nulls and other data are unchanged."""

    def mask_text(text: str) -> str:
        unmasked_parts, cursor = [], 0
        for _, start, end in _find_spans(text):
            if start >= cursor:
                unmasked_parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*unmasked_parts, text[cursor:]])

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and mask_text(text) for text in objects(texts)], texts.type
        )

    return docs.withColumn(
        "text",
        F.coalesce(
            map_texts(_prefilter_text(F.col("text")), mask_batch, "string"), "text"
        ),
    )


def _prefilter_text(text: Column) -> Column:
    return F.when(text.rlike(_PREFILTER_PATTERN), F.make_valid_utf8(text))


def _find_spans(text: str) -> list[Span]:
    return sorted(
        [*_find_pattern_spans(text), *_find_structural_spans(text)],
        key=lambda span: (span[1], KINDS.index(span[0])),
    )


def _find_pattern_spans(text: str) -> Iterator[Span]:
    yield from (
        ("assign", *match.span())
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= 8
    )
    yield from (("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX.finditer(text))


def _find_structural_spans(text: str) -> Iterator[Span]:
    for match in _TOKEN_CANDIDATE.finditer(text):
        if is_signed_token(_from_base64(match[1]), _from_base64(match[2])):
            yield "signed_token", match.start(), match.end(2)
    for pattern, decode, bits_per_digit in (
        (_BASE64_CANDIDATE, _from_base64, 6),
        (_HEX_CANDIDATE, _from_hex, 4),
    ):
        for match in pattern.finditer(text):
            yield from _decoded_spans(
                list(_ENCODED_LINE.finditer(text, *match.span())),
                decode,
                bits_per_digit,
            )


def _decoded_spans(
    lines: list[re.Match], decode: Callable[[str], bytes], bits_per_digit: int
) -> Iterator[Span]:
    """Yield secret spans in encoded lines. Tries every alignment, since preceding words can also look encoded."""
    digits = "".join(line[1] for line in lines)
    line_offsets = [0, *accumulate(len(line[1]) for line in lines)]
    decodings = [
        decode(digits[shift:])
        for shift in range(math.lcm(8, bits_per_digit) // bits_per_digit)
    ]

    def scan_decodings(detector: Callable[[bytes], Iterator[Span]]) -> Iterator[Span]:
        for shift, data in enumerate(decodings):
            for kind, start, end in detector(data):
                yield kind, shift + 8 * start // bits_per_digit, shift + math.ceil(
                    8 * end / bits_per_digit
                )

    def to_text_offset(digit_idx: int) -> int:
        line_idx = bisect_right(line_offsets, digit_idx) - 1
        return lines[line_idx].start(1) + digit_idx - line_offsets[line_idx]

    in_key = bytearray(len(digits))
    for kind, start, end in scan_decodings(private_keys):
        in_key[start:end] = b"\1" * (end - start)
        yield kind, to_text_offset(start), to_text_offset(
            end + digits[end : end + 2].count("=") - 1
        ) + 1
    if secret_starts := [
        start
        for _, start, _ in scan_decodings(_find_secrets_in_bytes)
        if not in_key[start]
    ]:
        # Shorter leading lines are surrounding text, not part of the encoded payload.
        min_width = min(
            40, len(lines[bisect_right(line_offsets, min(secret_starts)) - 1][1])
        )
        yield "encoded", next(
            line.start(1) for line in lines if len(line[1]) >= min_width
        ), lines[-1].end()


def _find_secrets_in_bytes(data: bytes) -> Iterator[Span]:
    """Yield non-hex secret spans. Secrets are ASCII even in binary data, and occupy every other byte in UTF-16."""
    for offset, stride in (
        [(0, 1), (0, 2), (1, 2)] if _UTF16_TEXT.search(data) else [(0, 1)]
    ):
        for kind, start, end in _find_spans(data[offset::stride].decode("latin-1")):
            if kind != "hex":
                yield kind, offset + stride * start, offset + stride * end


def _from_base64(digits: str) -> bytes:
    digits = digits.rstrip("=")
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def _from_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])
