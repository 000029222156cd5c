"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from earshot.llm.counting import count_slots
from earshot.llm.words import count_values, map_texts, row_offsets, sanitize_text

UNDETERMINED = "und"
LONGEST_GRAM = 3
BUCKET_BITS = 16
# Together with BUCKET_BITS, this caps the broadcast matrix at 64 MiB.
MAX_LANGUAGES = 256

_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with sorted ``languages``, log priors and broadcast log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its posterior ``score``.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken by taking the first language in code point order.
        """
        return map_texts(
            text, self._identify_chunk, "struct<lang: string, score: double>"
        )

    def _identify_chunk(self, texts: pa.Array) -> pa.Array:
        keys, counts = count_values(hash_ngram_buckets(texts))
        offsets = row_offsets(keys >> BUCKET_BITS, len(texts))
        buckets = (keys & ((1 << BUCKET_BITS) - 1)).astype(np.intp)
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(np.diff(offsets))
        if self.languages and len(valid_rows):
            log_likelihoods = [
                np.add.reduceat(log_probs[buckets] * counts, offsets[valid_rows])
                for log_probs in self.log_probabilities.value
            ]
            # Rescale because every character is counted once per n-gram length.
            joint = np.array(log_likelihoods).T / LONGEST_GRAM + self.log_priors
            best_indices[valid_rows] = joint.argmax(axis=1)
            scores[valid_rows] = 1 / np.exp(
                joint - joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def fit_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model by counting the n-grams in each row's full ``text``, grouped by ``lang``.

    Rows with a null ``lang`` are skipped, duplicate rows are all counted, and other columns are not
    read. If there are no labelled rows, the model has no languages.

    Raises:
        ValueError: if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", sanitize_text("text").alias("text")
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = list(doc_counts)
    n_buckets = 1 << BUCKET_BITS

    def get_slots(chunk: pa.RecordBatch) -> np.ndarray:
        lang_offsets = (
            pc.index_in(chunk["lang"], pa.array(languages)).to_numpy() * n_buckets
        )
        keys = hash_ngram_buckets(chunk["text"])
        return lang_offsets[keys >> BUCKET_BITS] + (keys & (n_buckets - 1))

    counts = count_slots(labelled, get_slots, len(languages) * n_buckets).reshape(
        -1, n_buckets
    )
    # Buckets never seen in training carry no signal for any language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_priors = np.log([n / sum(doc_counts.values()) for n in doc_counts.values()])
    matrix = docs.sparkSession.sparkContext.broadcast(log_probabilities)
    return LanguageModel(languages, log_priors, matrix)


def hash_ngram_buckets(texts: pa.Array) -> np.ndarray:
    """Return ``row << BUCKET_BITS | bucket`` for each of a chunk's n-grams that contains a letter.

    Letters are lowercased, and every other character is treated as a space.
    """
    padding = " " * (LONGEST_GRAM - 1)
    padded = [padding + text + padding for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    char_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(char_map).tolist():
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    letters = char_map[code_points]
    row_prefixes = np.arange(len(padded), dtype=np.uint32) << BUCKET_BITS
    rows = np.repeat(row_prefixes, [len(text) for text in padded])

    n_grams = len(letters) - len(padding)
    hashes = np.ones(n_grams, np.uint32)
    has_letter = np.zeros(n_grams, bool)
    keys = []
    for offset in range(LONGEST_GRAM):
        next_chars = letters[offset : offset + n_grams]
        hashes = ((hashes ^ (hashes >> 15)) + next_chars) * _ODD_MULTIPLIER
        has_letter |= next_chars != 0
        keys.append((rows[:n_grams] | (hashes >> (32 - BUCKET_BITS)))[has_letter])
    return np.concatenate(keys)
