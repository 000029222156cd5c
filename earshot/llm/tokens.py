"""Tokenization on executors with a ``tokenizers`` vocabulary and a per-word cache."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from earshot.llm.words import (
    HashedWords,
    hash_byte_runs,
    is_whitespace,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    row_offsets,
    segment_sums,
    utf8_bytes,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# A worker's word cache (about 100 MB) is cleared once half the slots or the whole id buffer is used.
CACHE_SLOTS = 1 << 22
CACHE_IDS = 1 << 23
WORDS_AT_ONCE = 1 << 18
# Punctuation that is split from a preceding ASCII letter and looked up separately.
TRAILING_MARKS = b'.,;:!?)"*#$%&'
# Per-word encoding is enabled only if it matches full-text encoding on this sample.
PROBE = "It's  A test,\tisn't it?!\n\n(Yes: 12.5% naïve; e.g. 你好 *x* a&b# c$ \"d\" e%) \r\n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so that executors do not need a copy of the file."""

    shared: Broadcast
    n_ids: int

    @classmethod
    def load(cls, spark: SparkSession, file: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to the word BPE in ``TOKENIZER_DIR``."""
        path = (
            Path(file)
            if file
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        definition = path.read_text(encoding="utf-8")
        n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast({"definition": definition}), n_ids)

    def encoder(self) -> Encoder:
        """Return this worker's encoder, stored on the broadcast value so tasks share its cache."""
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    def token_count(self, text: Column | str) -> Column:
        """Count the tokens in a full text without adding special tokens; 0 if null or empty."""
        return map_texts(
            text, lambda texts: pa.array(self.encoder().encode(texts)[1]), "bigint"
        )


class Encoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated and unpadded.

    Most words in a corpus are repeats. If the tokenizer encodes words independently, each word's
    token ids are cached in a hash table and only cache misses are passed to the tokenizer.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._skips_preparation = _preserves_plain_words(self._tokenizer)
        self._forget()
        per_word_ids, _ = self._encode_by_word(pa.array([PROBE]))
        self.caches_words = np.array_equal(per_word_ids, self._encode_each([PROBE])[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a chunk of texts and the token count per text."""
        if self.caches_words:
            return self._encode_by_word(texts)
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for encoding in self._tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        ):
            ids += encoding.ids
            sizes.append(len(encoding))
        return np.array(ids, np.uint32), np.array(sizes, np.int64)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each``, but pass words that need no preprocessing directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        encoded = [
            (
                [token.id for token in tokenize(word.decode())]
                if self._skips_preparation and word.isalpha() and word.islower()
                else encode(word.decode(), add_special_tokens=False).ids
            )
            for word in words
        ]
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return ids, np.fromiter(map(len, encoded), np.int64)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8_bytes(texts)
        is_word_byte = ~is_whitespace(data)
        is_letter = (data | 0x20) - ord("a") < 26
        after_letters = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & is_word_byte[1:]) + 1
        )
        punct_offsets = after_letters[
            np.isin(data[after_letters], list(TRAILING_MARKS))
        ]
        words = hash_byte_runs(
            data, is_word_byte, offsets, np.concatenate([offsets, punct_offsets])
        )
        raw = data.tobytes()
        encoded_batches = [
            self._recall(
                raw,
                HashedWords(*(field[start : start + WORDS_AT_ONCE] for field in words)),
            )
            for start in range(0, len(words.rows) + 1, WORDS_AT_ONCE)
        ]
        ids, sizes = (np.concatenate(arrays) for arrays in zip(*encoded_batches))
        return ids, segment_sums(sizes, row_offsets(words.rows, len(texts)))

    def _recall(self, raw: bytes, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts from the cache, encoding any misses first."""
        if self._n_words > CACHE_SLOTS // 2 or self._n_ids > CACHE_IDS:
            self._forget()
        slots = self._claim_slots(words.hashes | 1)
        misses = np.flatnonzero(self._entries["start"][slots] == 0)
        new_slots, first_indices = np.unique(slots[misses], return_index=True)
        unique_misses = misses[first_indices]
        spans = zip(
            words.starts[unique_misses].tolist(), words.lengths[unique_misses].tolist()
        )
        ids, sizes = self._encode_words(
            [raw[start : start + length] for start, length in spans]
        )

        if self._n_ids + len(ids) > len(self._ids):
            self._ids = np.append(self._ids, np.empty(len(ids), np.uint32))
        self._ids[self._n_ids : self._n_ids + len(ids)] = ids
        self._entries["start"][new_slots] = self._n_ids + sizes_to_offsets(sizes)[:-1]
        self._entries["size"][new_slots] = sizes
        self._n_ids += len(ids)
        self._n_words += len(unique_misses)
        sizes = self._entries["size"][slots].astype(np.int64)
        return self._ids[concat_ranges(self._entries["start"][slots], sizes)], sizes

    def _claim_slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each non-zero key's slot by linear probing, inserting new keys into empty slots."""
        stored_keys = self._entries["key"]
        slots = ((keys >> 1) & (CACHE_SLOTS - 1)).view(np.int64)
        pending = np.flatnonzero(stored_keys[slots] != keys)
        while len(pending):
            to_insert = pending[stored_keys[slots[pending]] == 0]
            stored_keys[slots[to_insert]] = keys[to_insert]
            pending = pending[stored_keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % CACHE_SLOTS
        return slots

    def _forget(self) -> None:
        self._entries = np.zeros(
            CACHE_SLOTS, [("key", "u8"), ("start", "u4"), ("size", "u4")]
        )
        self._ids = np.empty(CACHE_IDS, np.uint32)
        # Offset 0 is reserved as a sentinel for words that have not been encoded yet.
        self._n_ids, self._n_words = 1, 0


def _preserves_plain_words(tokenizer: Tokenizer) -> bool:
    """Return whether lowercase ASCII words reach the tokenizer's model unsplit and unchanged."""
    word = 2 * string.ascii_lowercase
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        (normalizer is None or normalizer.normalize_str(word) == word)
        and (
            pre_tokenizer is None
            or [part for part, _ in pre_tokenizer.pre_tokenize_str(word)] == [word]
        )
        and not any(
            str(token).isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
