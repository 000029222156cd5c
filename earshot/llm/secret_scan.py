"""Detect and redact credentials, including URL-, Unicode- or base64-encoded and compressed ones."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from earshot.llm.decoding import decode_layers
from earshot.llm.words import map_texts

# Detection rules for credential assignments, cloud access keys and long hexadecimal keys.
# The last capture group is the secret, which must meet the rule's minimum length.
SECRET_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
UNSCANNED = "unread"
FINDING_KINDS = (
    *SECRET_RULES,
    *(f"encoded_{kind}" for kind in SECRET_RULES),
    UNSCANNED,
)

PLACEHOLDER = "[SECRET]"

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, value_start: bigint, end: bigint, "
    "encodings: array<string>>>"
)


class Finding(NamedTuple):
    """A match with its code point offsets in the original text and its enclosing encodings.

    The secret itself spans ``value_start`` to ``end``. In an assignment, the key name precedes it.
    """

    kind: str
    start: int
    value_start: int
    end: int
    encodings: list[str]


def find_secrets(text: Column | str, allowance: float = math.inf) -> Column:
    """Return an array of ``scan_text`` findings for the full text, empty for null or empty text.

    Each row is scanned independently of other rows and columns.
    """
    field_types = (
        pa.string(),
        pa.int64(),
        pa.int64(),
        pa.int64(),
        pa.list_(pa.string()),
    )
    findings_type = pa.list_(pa.struct(zip(Finding._fields, field_types)))

    def scan_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text, allowance) for text in texts.to_pylist()], findings_type
        )

    return map_texts(text, scan_chunk, _FINDINGS_SCHEMA)


def redact_secrets(docs: DataFrame, allowance: float = math.inf) -> DataFrame:
    """Replace each secret in ``text`` with ``PLACEHOLDER``, merging overlapping matches.

    Key names in assignments are preserved, as are plain numbers that match the hexadecimal rule.
    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text, allowance) for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(
        "text", coalesce(map_texts("text", redact_chunk, "string"), "text")
    )


def scan_text(text: str, allowance: float = math.inf) -> list[Finding]:
    """Find secrets in a text and its decoded layers, sorted by start, then ``FINDING_KINDS`` order.

    Within a layer, matches of one kind are leftmost and non-overlapping. A secret found only after
    decoding has its kind prefixed with ``encoded_`` and spans the characters that encode it, or
    the whole stream if compressed. Decompression is unlimited by default. Set ``allowance`` to
    guard against decompression bombs: an encoded segment that expands to more than that many
    characters is reported as ``unread``, so that it is redacted rather than trusted.
    """
    findings: dict[tuple[str, int, int], Finding] = {}
    for layer in decode_layers(text, allowance):
        matches = (
            [(UNSCANNED, 0, 0, 1)]
            if layer.content is None
            else _iter_matches(layer.content)
        )
        for kind, start, value_start, end in matches:
            (source_start, _), value_span = layer.origin(start, end), layer.origin(
                value_start, end
            )
            reported_kind = (
                kind if layer.parent is None or kind == UNSCANNED else f"encoded_{kind}"
            )
            findings.setdefault(
                (kind, *value_span),
                Finding(reported_kind, source_start, *value_span, layer.encodings()),
            )
    return sorted(
        findings.values(), key=lambda f: (f.start, FINDING_KINDS.index(f.kind), f.end)
    )


def _iter_matches(content: str) -> Iterator[tuple[str, int, int, int]]:
    for kind, (pattern, min_length) in SECRET_RULES.items():
        if kind == "assign" and ":" not in content and "=" not in content:
            continue
        for match in pattern.finditer(content):
            value_start, end = match.span(pattern.groups)
            if end - value_start >= min_length:
                yield kind, match.start(), value_start, end


def _redact_text(text: str, allowance: float) -> str | None:
    """Return the redacted text, or None if there is nothing to redact."""
    findings = scan_text(text, allowance)
    segments = []
    redacted_end = None
    secrets = (
        f for f in findings if f.kind != "hex" or not text[f.start : f.end].isdigit()
    )
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if redacted_end is None or start > redacted_end:
            segments.append(text[redacted_end:start])
        redacted_end = max(redacted_end or 0, end)
    return PLACEHOLDER.join([*segments, text[redacted_end:]]) if segments else None
