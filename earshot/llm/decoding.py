"""Recursive decoding of the encoded segments of a text, with source offset tracking.

Each decoded layer is a string, with binary content stored as one character per byte. Only
decompression can make a layer larger than the input. Large layers are read in overlapping windows,
and segments that cross the end of a window are streamed, so memory is bounded without truncation.
"""

from __future__ import annotations

import base64
import html
import math
import re
import struct
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import xxhash

from earshot.llm.streams import (
    DecompressedChunk,
    TextChunks,
    after,
    inflate,
    rechunk,
    read_until,
    sliding_windows,
)

Span = tuple[int, int]

# Supported escapes: percent-encoding (with form-encoded plus signs around ":" or "="), backslash
# escapes, HTML character references, and full-width or invisible characters, also as UTF-8 bytes.
ESCAPE = re.compile(
    r"%u[0-9A-Fa-f]{4}|%(?:25)+|\+?%3[ADad]\+?|%[0-9A-Fa-f]{2}"
    r"|\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}|\\x[0-9A-Fa-f]{2}"
    r"|\\[\\/\"'nrt]"
    r"|&#[0-9]{1,7};|&#[Xx][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon);"
    r"|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff\x00]"
    r"|\xef[\xbc\xbd][\x80-\xbf]|\xe2\x80[\x8b-\x8d]"
)
# Prefilter: every escape contains one of these marker characters, which are much faster to find.
ESCAPE_SIGN = re.compile(
    r"[%\\&\uff01-\uff5e\u200b-\u200d\u2060\ufeff\x00\x80\xbc\xbd]"
)
BACKSLASH_LETTERS = {"n": "\n", "r": "\r", "t": "\t"}
# Standard or URL-safe base64, long enough to hold the shortest secret and optionally line-wrapped.
BASE64_RUN = re.compile(r"[\w+/-]{20,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*", re.ASCII)
HEX_RUN = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})+)")
# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams, and of deflated ZIP entries.
COMPRESSED = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    r"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)|(?P<zip>PK\x03\x04.{4}\x08\x00.{20})",
    re.DOTALL,
)
# Terminators for base64 runs, hex runs and lines.
RUN_ENDS = {
    "base64": re.compile(r"[^\w+/\r\n-]", re.ASCII),
    "hex": re.compile(r"[^0-9A-Fa-f\r\n]"),
}
LINE_END = re.compile("\n")
# Decode an escape with its own word and two on each side, to cover a key, separator and value.
CONTEXT_WORDS = 3
WORDS_AHEAD = re.compile(rf"(?:[^ \n]* *){{{CONTEXT_WORDS}}}")
LONGEST_ESCAPE = 12

WINDOW = 1 << 22
MARGIN = 1 << 16
# Maximum size of the cache that deduplicates layers by source span and content digest.
REMEMBERED_LAYERS = 1 << 18


class DecodeLimitExceededError(Exception):
    """Raised when an encoded segment decompresses to more than the caller's size limit."""


@dataclass(frozen=True)
class DecodedLayer:
    """A layer of decoded ``content``, or a single window of a large layer.

    Attributes:
        to_parent: maps a span of the content to its source span in the parent layer.
        own: the start offsets of matches that belong to this window rather than an adjacent one.
        rest: returns the chunks that follow this window.
        identity: distinguishes this window from identical content in another stream.
    """

    content: str | None
    encoding: str | None = None
    parent: DecodedLayer | None = None
    to_parent: Callable[[int, int], Span] | None = None
    own: range | None = None
    rest: Callable[[], TextChunks] | None = None
    identity: tuple = ()

    def owns(self, place: int) -> bool:
        return self.own is None or place in self.own

    def read_on(self, start: int) -> Iterator[str]:
        """Yield chunks from offset ``start`` in this window to the end of the layer."""
        for offset in range(start, len(self.content), MARGIN):
            yield self.content[offset : offset + MARGIN]
        yield from self.rest() if self.rest else ()

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer back to its span in the original text."""
        layer = self
        while layer.parent is not None:
            start, end = layer.to_parent(start, end)
            layer = layer.parent
        return start, end

    def encodings(self) -> list[str]:
        """Return the chain of encodings that wrap this layer, outermost first."""
        names, layer = [], self
        while layer.parent is not None:
            names.append(layer.encoding)
            layer = layer.parent
        return names[::-1]


def decode_layers(text: str, allowance: float = math.inf) -> Iterator[DecodedLayer]:
    """Yield the text and every nested decoded layer in depth-first pre-order.

    A layer identical to one of its ancestors is skipped, which breaks cycles.

    Runtime grows with the decompressed size. To guard against decompression bombs, ``allowance``
    limits the characters decompressed per encoded segment. A segment that exceeds it ends with a
    layer with no content, whose span (0, 1) maps to that segment; other segments are still decoded.
    """
    n_decompressed = 0

    def track_size(n_chars: int) -> None:
        nonlocal n_decompressed
        if (n_decompressed := n_decompressed + n_chars) > allowance:
            raise DecodeLimitExceededError

    yield (root := DecodedLayer(text))
    # The stack maps each open layer's digest to an iterator over its children, outermost first.
    stack, seen, segment_span = (
        {None: _decode_inner_layers(root, track_size)},
        set(),
        (0, 0),
    )
    while stack:
        try:
            layer = next(next(reversed(stack.values())), None)
        except DecodeLimitExceededError:
            yield DecodedLayer(
                None, "compressed", root, _constant_span_mapper(segment_span)
            )
            stack = {None: stack[None]}
            continue
        if layer is None:
            stack.popitem()
            continue
        source_span = layer.origin(0, len(layer.content))
        encoded = layer.content.encode(errors="surrogatepass")
        digest = xxhash.xxh3_128_digest(encoded), layer.identity
        if digest in stack or (source_span, digest) in seen:
            continue
        if len(seen) >= REMEMBERED_LAYERS:
            seen.clear()
        if layer.parent is root:
            segment_span, n_decompressed = source_span, 0
        seen.add((source_span, digest))
        stack[digest] = _decode_inner_layers(layer, track_size)
        yield layer


def _decode_inner_layers(
    layer: DecodedLayer, track_size: Callable[[int], None]
) -> Iterator[DecodedLayer]:
    content = layer.content
    # A match that ends this close to the end of a window may continue into the next one.
    boundary = len(content) - 2 if layer.rest else math.inf
    for start, first_marker, end in _find_escaped_spans(content):
        if layer.owns(first_marker):
            yield from (
                _unescape_span(layer, start, end)
                if end < boundary
                else _stream_unescaped_line(layer, start)
            )
    for match in BASE64_RUN.finditer(content):
        if layer.owns(match.start()):
            yield from (
                _decode_hex_or_base64(layer, match)
                if match.end() < boundary
                else _stream_hex_or_base64(layer, match)
            )
    position = 0
    while layer.parent and (header := COMPRESSED.search(content, position)):
        position = header.end()
        if layer.owns(header.start()):
            for child in _decompress_layer(
                layer, header.lastgroup, header.start(), track_size
            ):
                _, position = child.to_parent(0, 1)
                yield child
    # Raw deflate, as used in SSO redirects, has no header to detect.
    if layer.encoding in RUN_ENDS and layer.owns(0):
        yield from _decompress_layer(layer, "deflate", 0, track_size)


def _find_escaped_spans(content: str) -> Iterator[tuple[int, int, int]]:
    """Yield the context start, first marker offset and context end of each cluster of escapes."""
    end, marker = 0, ESCAPE_SIGN.search(content)
    while marker:
        first_marker = start = marker.start()
        line_start = max(content.rfind("\n", end, first_marker) + 1, end)
        for _ in range(CONTEXT_WORDS):
            while start > line_start and content[start - 1] == " ":
                start -= 1
            start = max(content.rfind(" ", line_start, start) + 1, line_start)
        # Merge the next marker into this cluster if their contexts could overlap.
        merge_limit = first_marker + 1
        while marker and marker.start() < merge_limit:
            end = WORDS_AHEAD.match(content, marker.start()).end()
            merge_limit = WORDS_AHEAD.match(content, end).end()
            next_word = content.find(" ", marker.end(), end)
            marker = ESCAPE_SIGN.search(content, end if next_word < 0 else next_word)
        yield start, first_marker, end


def _unescape_span(layer: DecodedLayer, start: int, end: int) -> Iterator[DecodedLayer]:
    """Yield the span as a new layer with one level of escapes decoded, if it has any."""
    pieces, decoded_starts, source_starts, escape_types = [], [0], [start], set()
    for escape in ESCAPE.finditer(layer.content, start, end):
        literal = layer.content[source_starts[-1] : escape.start()]
        decoded = _decode_escape(escape[0])
        pieces += [literal, decoded]
        decoded_starts += [
            decoded_starts[-1] + len(literal),
            decoded_starts[-1] + len(literal + decoded),
        ]
        source_starts += escape.span()
        escape_types.add("url" if "%" in escape[0] else "unicode")
    content = "".join(pieces) + layer.content[source_starts[-1] : end]

    def to_source_span(place: int) -> Span:
        piece_index = bisect_right(decoded_starts, place) - 1
        if piece_index % 2:
            return source_starts[piece_index], source_starts[piece_index + 1]
        offset = source_starts[piece_index] + place - decoded_starts[piece_index]
        return offset, offset + 1

    if escape_types and content:
        encoding = "+".join(sorted(escape_types))
        yield DecodedLayer(
            content,
            encoding,
            layer,
            lambda a, b: (to_source_span(a)[0], to_source_span(b - 1)[1]),
        )


def _decode_escape(escape: str) -> str:
    """Decode a single escape sequence. Literal invisible characters become an empty string."""
    if escape.startswith("%25"):
        return "%"
    if "%" in escape:
        return re.sub(
            "%u?(\\w+)", lambda match: chr(int(match[1], 16)), escape.replace("+", " ")
        )
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] == "\\":
        code = escape[2:].strip("{}")
        return (
            chr(int(code, 16)) if code else BACKSLASH_LETTERS.get(escape[1], escape[1])
        )
    character = escape.encode("latin-1").decode() if len(escape) > 1 else escape
    return unicodedata.normalize("NFKC", character) if character.isprintable() else ""


def _decode_hex_or_base64(
    layer: DecodedLayer, match: re.Match
) -> Iterator[DecodedLayer]:
    """Decode a match as hex, if valid, and as base64 at each of the four possible alignments."""
    lines = list(re.finditer(r"\S+", match[0]))
    digits = "".join(line[0] for line in lines)
    line_offsets = [0, *accumulate(len(line[0]) for line in lines)]

    def to_source_offset(digit_index: int) -> int:
        line_index = bisect_right(line_offsets, digit_index) - 1
        return (
            match.start()
            + lines[line_index].start()
            + digit_index
            - line_offsets[line_index]
        )

    def decode(encoding: str, n_skipped: int) -> DecodedLayer:
        bits = 4 if encoding == "hex" else 6

        def to_parent(start: int, end: int) -> Span:
            return (
                to_source_offset(n_skipped + 8 * start // bits),
                to_source_offset(n_skipped + (8 * end - 1) // bits) + 1,
            )

        return DecodedLayer(
            _decode_digits(encoding, digits[n_skipped:]), encoding, layer, to_parent
        )

    if hex_match := HEX_RUN.fullmatch(digits):
        yield decode("hex", hex_match.start(1))
    yield from (decode("base64", n_skipped) for n_skipped in range(4))


def _decode_digits(encoding: str, digits: str) -> str:
    """Decode hex or base64 to a Latin-1 string, ignoring a last digit that completes no byte."""
    if encoding == "hex":
        return bytes.fromhex(digits[: len(digits) // 2 * 2]).decode("latin-1")
    trimmed = digits[: len(digits) - (len(digits) % 4 == 1)]
    return base64.urlsafe_b64decode(trimmed + "==").decode("latin-1")


def _stream_hex_or_base64(
    layer: DecodedLayer, match: re.Match
) -> Iterator[DecodedLayer]:
    """Streaming version of :func:`_decode_hex_or_base64` for a match that crosses a window end."""

    def decode(encoding: str, n_skipped: int) -> Iterator[DecodedLayer]:
        def read() -> TextChunks:
            raw_chunks = read_until(
                RUN_ENDS[encoding], layer.read_on(match.start() + n_skipped)
            )
            digit_chunks = rechunk(
                ("".join(chunk.split()) for chunk in raw_chunks),
                lambda d: len(d) // 4 * 4,
            )
            return (_decode_digits(encoding, chunk) for chunk in digit_chunks)

        return _iter_layer_windows(
            read,
            encoding,
            layer,
            match.span(),
            (layer.identity, match.start(), n_skipped),
        )

    prefix_length = 2 * match[0].startswith("0x")
    if not RUN_ENDS["hex"].search(match[0], prefix_length):
        yield from decode("hex", prefix_length)
    for n_skipped in range(4):
        yield from decode("base64", n_skipped)


def _stream_unescaped_line(layer: DecodedLayer, start: int) -> Iterator[DecodedLayer]:
    """Streaming version of :func:`_unescape_span` for the rest of a line crossing a window end."""

    def find_safe_split(buffer: str) -> int:
        end = max(len(buffer) - LONGEST_ESCAPE, 0)
        return min(
            next((e.start() for e in ESCAPE.finditer(buffer) if e.end() > end), end),
            end,
        )

    def read_raw_chunks() -> TextChunks:
        return rechunk(read_until(LINE_END, layer.read_on(start)), find_safe_split)

    def read() -> TextChunks:
        return (
            ESCAPE.sub(lambda escape: _decode_escape(escape[0]), chunk)
            for chunk in read_raw_chunks()
        )

    if any(map(ESCAPE.search, read_raw_chunks())):
        span = start, len(layer.content)
        yield from _iter_layer_windows(
            read, "escapes", layer, span, (layer.identity, start)
        )


def _decompress_layer(
    layer: DecodedLayer, kind: str, start: int, track_size: Callable[[int], None]
) -> Iterator[DecodedLayer]:
    """Yield the decompressed windows of a stream, after a first pass to find where it ends.

    Raw deflate is accepted only if it consumes the entire layer, because almost any byte sequence
    looks like the start of a deflate stream.
    """
    data_start = _zip_data_offset(layer.content, start) if kind == "zip" else start
    last_chunk = DecompressedChunk("", 0, False)
    hasher = xxhash.xxh3_128()
    for last_chunk in inflate(kind, layer.read_on(data_start)):
        track_size(len(last_chunk.content))
        hasher.update(last_chunk.content.encode("latin-1"))

    def read() -> TextChunks:
        return (chunk.content for chunk in inflate(kind, layer.read_on(data_start)))

    end = data_start + last_chunk.n_used
    if kind != "deflate" or last_chunk.has_ended and end >= len(layer.content):
        yield from _iter_layer_windows(
            read, kind, layer, (start, end), (hasher.digest(),)
        )


def _iter_layer_windows(
    read: Callable[[], TextChunks],
    encoding: str,
    parent: DecodedLayer,
    span: Span,
    identity: tuple,
) -> Iterator[DecodedLayer]:
    """Split the output of ``read`` into overlapping windows that all map to ``span``."""

    def make_reader(n_skipped: int) -> Callable[[], TextChunks]:
        return lambda: after(n_skipped, read())

    for content, offset, is_last in sliding_windows(read(), WINDOW, MARGIN):
        owned_range = range(
            MARGIN if offset else 0, len(content) if is_last else WINDOW + MARGIN
        )
        read_rest = None if is_last else make_reader(offset + len(content))
        if offset or read_rest:
            yield DecodedLayer(
                content,
                encoding,
                parent,
                _constant_span_mapper(span),
                owned_range,
                read_rest,
                (*identity, offset),
            )
        elif content:
            yield DecodedLayer(content, encoding, parent, _constant_span_mapper(span))


def _zip_data_offset(content: str, header_offset: int) -> int:
    """Return a ZIP entry's data offset, past its 30-byte header, file name and extra field."""
    field_lengths = content[header_offset + 26 : header_offset + 30].encode(
        "latin-1", "replace"
    )
    return header_offset + 30 + sum(struct.unpack("<HH", field_lengths))


def _constant_span_mapper(span: Span) -> Callable[[int, int], Span]:
    return lambda start, end: span
