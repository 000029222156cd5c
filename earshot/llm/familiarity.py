"""Novelty scores for character trigrams, words and word bigrams relative to a trusted corpus.

Surface features cannot distinguish prose from random letters with similar spacing and punctuation.
Hashed n-gram frequencies learned from high-quality text can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from earshot.llm.counting import count_slots
from earshot.llm.words import (
    HashedTerms,
    tokenize_words,
    hash_ngrams,
    row_offsets,
    segment_sums,
    utf8_bytes,
    sanitize_text,
)

NGRAM_KINDS = ("letter_triples", "words", "word_pairs")
SLOT_BITS = 17
# A slot's novelty drops to zero once its count reaches this multiple of the mean slot count.
FAMILIAR_NGRAM_COUNT = 4
# Mean novelty is smoothed as if every text had this many extra zero-novelty n-grams.
SMOOTHING_NGRAMS = 4

_COUNTS_SHAPE = (2, len(NGRAM_KINDS), 1 << SLOT_BITS)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def fit_ngram_novelty(trusted_docs: DataFrame) -> Broadcast:
    """Fit and broadcast a novelty score from 0 to 1 per hashed n-gram, using the trusted ``text``.

    Texts are split into two folds by content hash, and each is scored with the other fold's counts.
    This prevents leakage: a trusted text looks no more familiar than any other high-quality text.
    """

    def compute_slots(chunk: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([slots for _, slots in _hash_ngram_slots(chunk["text"])])

    texts = trusted_docs.select(sanitize_text("text").alias("text"))
    counts = count_slots(texts, compute_slots, int(np.prod(_COUNTS_SHAPE))).reshape(
        _COUNTS_SHAPE
    )[::-1]
    saturation_count = FAMILIAR_NGRAM_COUNT * np.maximum(
        counts.mean(axis=2, keepdims=True), 1
    )
    novelty = 1 - np.sqrt(np.minimum(counts / saturation_count, 1))
    return trusted_docs.sparkSession.sparkContext.broadcast(
        novelty.astype(np.float32).ravel()
    )


def mean_novelty(texts: pa.Array, novelty: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each text's mean novelty for each of ``NGRAM_KINDS``; 0 if it has no such n-grams."""
    for rows, slots in _hash_ngram_slots(texts):
        ngram_counts = np.diff(row_offsets(rows, len(texts)))
        yield np.bincount(rows, novelty[slots], len(texts)) / (
            ngram_counts + SMOOTHING_NGRAMS
        )


def _hash_ngram_slots(texts: pa.Array) -> Iterator[HashedTerms]:
    """Yield the n-grams of each kind, hashed to slot indices within their text's fold."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    data_u32 = data.astype(np.uint32)
    byte_rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    trigrams = (
        data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    ) * _HASH_MULTIPLIER >> (32 - SLOT_BITS)
    is_same_row = byte_rows[:-2] == byte_rows[2:]

    words = tokenize_words(texts)
    folds = (
        segment_sums(words.hashes, row_offsets(words.rows, len(texts))).view(np.int64)
        & 1
    )
    ngrams_by_kind = [HashedTerms(byte_rows[2:][is_same_row], trigrams[is_same_row])]
    for terms in (words, hash_ngrams(words, (0, 1))):
        ngrams_by_kind.append(
            HashedTerms(terms.rows, (terms.hashes >> (64 - SLOT_BITS)).view(np.int64))
        )
    for kind, (rows, slots) in enumerate(ngrams_by_kind):
        yield HashedTerms(
            rows, ((folds * len(NGRAM_KINDS) + kind) << SLOT_BITS)[rows] + slots
        )
