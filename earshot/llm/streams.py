"""Streaming decoders for content that is too large to fit in memory."""

from __future__ import annotations

import bz2
import lzma
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import zstandard

DECOMPRESSOR_MEMORY = 1 << 27
# Input chunks are small enough that deflate and Zstandard expand each to a few megabytes at most.
# The other formats can expand much further, so their output is capped per call.
INPUT_CHUNK_BYTES = 128
OUTPUT_CHUNK_BYTES = 1 << 20

TextChunks = Iterable[str]


class DecompressedChunk(NamedTuple):
    """Decompressed ``content``, with the input bytes consumed so far and an end-of-stream flag."""

    content: str
    n_used: int
    has_ended: bool


def inflate(codec: str, chunks: TextChunks) -> Iterator[DecompressedChunk]:
    """Yield decompressed chunks, stopping at end of stream or at truncated or corrupt input."""
    if codec == "zstd":
        decompressor = zstandard.ZstdDecompressor(
            max_window_size=DECOMPRESSOR_MEMORY
        ).decompressobj()
    elif codec == "xz":
        decompressor = lzma.LZMADecompressor(memlimit=DECOMPRESSOR_MEMORY)
    elif codec == "bzip2":
        decompressor = bz2.BZ2Decompressor()
    else:
        is_raw_deflate = codec in ("zip", "deflate")
        decompressor = zlib.decompressobj(
            -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
        )
    limit_args = (OUTPUT_CHUNK_BYTES,) if codec in ("xz", "bzip2") else ()
    bytes_read = 0
    input_chunks = (
        chunk[i : i + INPUT_CHUNK_BYTES]
        for chunk in chunks
        for i in range(0, len(chunk), INPUT_CHUNK_BYTES)
    )
    while not decompressor.eof:
        input_chunk = (
            ""
            if limit_args and not decompressor.needs_input
            else next(input_chunks, None)
        )
        if input_chunk is None:
            return
        try:
            content = decompressor.decompress(
                input_chunk.encode("latin-1", "replace"), *limit_args
            )
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            return
        bytes_read += len(input_chunk)
        yield DecompressedChunk(
            content.decode("latin-1"),
            bytes_read - len(decompressor.unused_data),
            decompressor.eof,
        )


def read_until(delimiter: re.Pattern, chunks: TextChunks) -> Iterator[str]:
    """Yield chunks up to, but excluding, the first character that matches ``delimiter``."""
    for chunk in chunks:
        if match := delimiter.search(chunk):
            yield chunk[: match.start()]
            return
        yield chunk


def after(n_to_skip: int, chunks: TextChunks) -> Iterator[str]:
    """Yield chunks, skipping the first ``n_to_skip`` characters of the stream."""
    for chunk in chunks:
        yield chunk[n_to_skip:]
        n_to_skip = max(n_to_skip - len(chunk), 0)


def rechunk(chunks: TextChunks, find_boundary: Callable[[str], int]) -> Iterator[str]:
    """Re-split the stream at the safe offsets that ``find_boundary`` returns for buffered text."""
    buffer = ""
    for chunk in chunks:
        buffer += chunk
        end = find_boundary(buffer)
        yield buffer[:end]
        buffer = buffer[end:]
    yield buffer


def sliding_windows(
    chunks: TextChunks, size: int, margin: int
) -> Iterator[tuple[str, int, bool]]:
    """Yield ``(text, offset, is_last)`` for windows of ``size`` plus a ``margin`` on each side."""
    buffer, n_buffered, offset = [], 0, 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        while n_buffered > size + 2 * margin:
            content = "".join(buffer)
            yield content[: size + 2 * margin], offset, False
            buffer = [content[size:]]
            n_buffered = n_buffered - size
            offset = offset + size
    yield "".join(buffer), offset, True
