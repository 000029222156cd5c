"""Language-agnostic surface and lexical features that distinguish prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column

from earshot.llm.familiarity import NGRAM_KINDS, mean_novelty
from earshot.llm.words import (
    tokenize_on_whitespace,
    count_terms,
    hash_ngrams,
    map_texts,
    utf8_bytes,
)

# Byte classes measured as a ratio of the text. Others, such as lowercase and non-ASCII, are not.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "outcries": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_ends": "\n",
}
WORD_STAT_NAMES = (
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_triples",
    "word_concentration",
    "size",
)
STAT_NAMES = (*BYTE_CLASSES, *WORD_STAT_NAMES, *NGRAM_KINDS)

# Smoothing terms added to the denominator of each ratio, so that one unusual word does not
# dominate the features of a short text.
SMOOTHING_BYTES = 24
SMOOTHING_WORDS = 4
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 24
LARGE_TEXT_WORDS = 100_000


def text_stats(text: Column | str, novelty_table: Broadcast | None = None) -> Column:
    """Compute the ``STAT_NAMES`` features of a full text, each in [0, 1]; all 0 if null or empty.

    The n-gram features require a ``novelty_table`` fitted on trusted texts and are 0 without one.
    """

    def compute_stats(texts: pa.Array) -> pa.Array:
        return compute_chunk_stats(texts, novelty_table and novelty_table.value)

    return map_texts(text, compute_stats, "array<float>")


def compute_chunk_stats(texts: pa.Array, novelty_table: np.ndarray | None) -> pa.Array:
    """Compute the features of one chunk. Ratios are square-rooted to spread out small values."""
    n_texts = len(texts)
    n_classes = len(BYTE_CLASSES) + 1
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES.values(), start=1):
        class_by_byte[list(chars.encode())] = class_id
    data, offsets = utf8_bytes(texts)
    class_ids = class_by_byte[data]
    positions = np.flatnonzero(class_ids)
    rows = np.repeat(np.arange(n_texts), np.diff(np.searchsorted(positions, offsets)))
    byte_counts = np.bincount(
        rows * n_classes + class_ids[positions], minlength=n_texts * n_classes
    )
    byte_ratios = byte_counts.reshape(-1, n_classes).T[1:] / (
        np.diff(offsets) + SMOOTHING_BYTES
    )

    def sum_by_text(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, n_texts)

    words = tokenize_on_whitespace(texts)
    n_words = sum_by_text(words.rows)
    smoothed_n_words = n_words + SMOOTHING_WORDS
    terms, term_counts = count_terms(words)
    trigrams, trigram_counts = count_terms(hash_ngrams(words, range(3)))
    repeats_previous = (np.diff(words.hashes) == 0) & (np.diff(words.rows) == 0)
    word_ratios = [
        sum_by_text(words.rows, words.lengths <= SHORT_WORD_BYTES) / smoothed_n_words,
        sum_by_text(words.rows, words.lengths >= LONG_WORD_BYTES) / smoothed_n_words,
        sum_by_text(words.rows[1:], repeats_previous) / smoothed_n_words,
        sum_by_text(trigrams.rows, trigram_counts - 1) / smoothed_n_words,
        sum_by_text(terms.rows, term_counts * (term_counts - 1.0))
        / smoothed_n_words**2,
    ]
    size = np.minimum(np.log1p(n_words) / np.log(LARGE_TEXT_WORDS), 1)
    default_novelty = np.zeros((len(NGRAM_KINDS), n_texts))
    novelty = (
        default_novelty if novelty_table is None else mean_novelty(texts, novelty_table)
    )
    stats = np.column_stack(
        [*np.sqrt(byte_ratios), *np.sqrt(word_ratios), size, *novelty]
    )
    starts = np.arange(n_texts + 1, dtype=np.int32) * len(STAT_NAMES)
    return pa.ListArray.from_arrays(starts, stats.astype(np.float32).ravel())
