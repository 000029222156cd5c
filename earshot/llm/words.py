"""Vectorized tokenization and n-gram hashing for batches of texts within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Chunks are small enough to keep their working arrays in the CPU cache. A row index and a hash of
# HASH_BITS pack into one integer, so a single sort orders by row and then by hash.
CHUNK_BYTES = 1 << 18
HASH_BITS = 54
CHUNK_ROWS = 1 << (64 - HASH_BITS)
# Limit the batch size: a task holds several off-heap copies of each batch it passes to Python.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class HashedTerms(NamedTuple):
    """Term hashes for a chunk of texts, each with its source row index."""

    rows: np.ndarray
    hashes: np.ndarray


class HashedWords(NamedTuple):
    """A chunk's words in text order, with their row indices, hashes, byte offsets and lengths."""

    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def sanitize_text(column: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings.

    Also sets ``BATCH_SETTING`` on the active session, unless already configured, so that texts
    are sent to Python in small batches.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return coalesce(make_valid_utf8(column), lit(""))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one bounded chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in chunk_rows(texts)])

    return arrow_udf(apply, return_type)(sanitize_text(text))


def chunk_rows(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[rows] for rows in chunk_rows(batch["text"]))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of up to ``CHUNK_ROWS`` items totalling at most ``max_size``.

    An oversized item gets its own slice.
    """
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_offsets(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's start offset in the sorted ``rows``, followed by the total item count."""
    return np.searchsorted(rows, np.arange(n_rows + 1))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + size - 1`` of all segments."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 < 5)


def tokenize_on_whitespace(texts: pa.Array) -> HashedWords:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters and keeping punctuation."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    return hash_byte_runs(data, ~is_whitespace(data), offsets, offsets)


def tokenize_words(texts: pa.Array) -> HashedWords:
    """Tokenize into lowercase words without punctuation.

    Each Chinese or Japanese character is a separate word.
    """
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    token_mask = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    latin_symbol_starts = np.flatnonzero(data == 0xC2)
    wide_char_starts = np.flatnonzero(data - 0xE2 < 8)
    # Match the general and CJK punctuation blocks by their first two UTF-8 bytes.
    is_punct = np.isin(
        data[wide_char_starts].astype(int) << 8 | data[wide_char_starts + 1],
        [0xE280, 0xE281, 0xE380],
    )
    token_mask[latin_symbol_starts[:, None] + np.arange(2)] = False
    token_mask[wide_char_starts[is_punct, None] + np.arange(3)] = False
    return hash_byte_runs(
        data,
        token_mask,
        offsets,
        np.concatenate([offsets, wide_char_starts, wide_char_starts + 3]),
    )


def hash_ngrams(words: HashedWords, offsets: Sequence[int]) -> HashedTerms:
    """Hash the n-gram at ``offsets`` from each word: (0, 1) is a bigram, (0, 2) a skip-gram."""
    count = max(len(words.hashes) - offsets[-1], 0)
    hashes = np.full(count, sum(1 << offset for offset in offsets) % 2**64, np.uint64)
    for offset in offsets:
        hashes = hashes * _HASH_MULTIPLIER + words.hashes[offset : offset + count]
    rows = words.rows[:count]
    within_text = rows == words.rows[offsets[-1] :]
    return HashedTerms(rows[within_text], mix(hashes[within_text]))


def count_terms(*terms: HashedTerms | HashedWords) -> tuple[HashedTerms, np.ndarray]:
    """Return each row's sorted distinct terms, truncated to ``HASH_BITS``, and their counts."""
    rows = np.concatenate([part.rows for part in terms]).view(np.uint64)
    hashes = np.concatenate([part.hashes for part in terms])
    keys, counts = count_values((rows << HASH_BITS) | (hashes >> (64 - HASH_BITS)))
    return (
        HashedTerms((keys >> HASH_BITS).view(np.int64), keys & ((1 << HASH_BITS) - 1)),
        counts,
    )


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts. Sorts ``values`` in place."""
    values.sort()
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return values[boundaries[:-1]], np.diff(boundaries)


def look_up(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``keys`` and return the query and key indices of the matches."""
    if len(keys) == 0:
        return np.zeros(0, int), np.zeros(0, int)
    key_indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    query_indices = np.flatnonzero(keys[key_indices] == queries)
    return query_indices, key_indices[query_indices]


def hash_byte_runs(
    data: np.ndarray,
    token_mask: np.ndarray,
    offsets: np.ndarray,
    boundaries: np.ndarray,
) -> HashedWords:
    """Hash each run of bytes in ``token_mask`` in 8-byte blocks, splitting at ``boundaries``."""
    continues_token = np.zeros(len(data) + 1, bool)
    np.logical_and(token_mask[1:], token_mask[:-1], out=continues_token[1:-1])
    continues_token[boundaries] = False
    starts = np.flatnonzero(token_mask & ~continues_token[:-1])
    lengths = np.flatnonzero(token_mask & ~continues_token[1:]) + 1 - starts

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = byte_windows[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix(blocks + remaining.view(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
    tail_hashes = hash_blocks(
        starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
    )
    hashes[long_words] += segment_sums(tail_hashes, sizes_to_offsets(n_tail_blocks))
    hashes[long_words] = mix(hashes[long_words])
    words_per_text = np.diff(np.searchsorted(starts, offsets))
    return HashedWords(
        np.repeat(np.arange(len(words_per_text)), words_per_text),
        hashes,
        starts,
        lengths,
    )
