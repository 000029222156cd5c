"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013). Each feature has its own learning
rate, which decays as its gradients accumulate, and L1 regularization keeps most weights at
exactly zero. The sparse model is small enough to broadcast, so scoring needs no shuffle.

All n-grams are hashed into a fixed number of slots. Each round trains a few shards in parallel
from the same accumulators, then averages the results (McDonald et al., 2010).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from earshot.llm.tables import select_texts
from earshot.llm.words import (
    HASH_BITS,
    HashedTerms,
    tokenize_words,
    chunk_batches,
    count_terms,
    count_values,
    hash_ngrams,
    look_up,
    map_texts,
    row_offsets,
)
from earshot.sources.workspace import materialize

# Word offsets for bigrams and one-word skip-grams, used in addition to unigrams.
NGRAM_OFFSETS = ((0, 1), (0, 2))
SLOT_BITS = 21
# Extra slot for the bias term, active in every example.
BIAS_SLOT = 1 << SLOT_BITS
# Additive smoothing: pseudo-examples per feature, split according to the class prior.
PRIOR_EXAMPLES = 4
FILTER_BITS = 18

# A text's distinct active slots and its toxicity label.
Example = tuple[np.ndarray, bool]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. Per-feature learning rate: ``alpha / (beta + sqrt(sum(grad**2)))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    rounds: int = 5
    n_shards: int = 4
    seed: int = 0

    def weights(self, z_sums: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        """Compute optimal weights from the adjusted gradient sums (z) and squared gradient sums."""
        thresholded = np.sign(z_sums) * np.maximum(np.abs(z_sums) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2)

    def train(
        self,
        state: np.ndarray,
        examples: Iterable[Example],
        feature_values: np.ndarray,
        offset: float,
    ) -> np.ndarray:
        """Train for one epoch and return an updated copy of ``state``.

        The two rows of ``state`` are the accumulators that :meth:`weights` takes.
        ``feature_values`` holds each slot's value when active, and ``offset`` is added to every
        margin. Updates are scaled by ``n_shards`` to account for the examples in other shards.
        """
        z_sums, sq_sums = state = state.copy()
        for slots, is_toxic in examples:
            x = feature_values[slots]
            z_sum = z_sums[slots]
            sq_sum = sq_sums[slots]
            weight = self.weights(z_sum, sq_sum)
            gradient = (sigmoid(weight @ x + offset) - is_toxic) * x
            sq_sums[slots] = new_sq_sum = sq_sum + self.n_shards * gradient**2
            sigma = (np.sqrt(new_sq_sum) - np.sqrt(sq_sum)) / self.alpha
            z_sums[slots] = z_sum + self.n_shards * gradient - sigma * weight
        return state


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: a ``bias`` and a broadcast of (sorted feature hashes, non-zero weights)."""

    bias: float
    weights: Broadcast

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty texts use only the bias."""
        return map_texts(text, self._score_chunk, "double")

    def _score_chunk(self, texts: pa.Array) -> pa.Array:
        hashes, weights = self.weights.value
        # Nearly all features have zero weight, so prefilter by hash prefix before the lookup.
        prefix_filter = np.zeros(1 << FILTER_BITS, bool)
        prefix_filter[hashes >> (HASH_BITS - FILTER_BITS)] = True
        candidates = []
        for terms in _extract_terms(texts):
            indices = np.flatnonzero(
                prefix_filter[(terms.hashes >> (64 - FILTER_BITS)).view(int)]
            )
            candidates.append(HashedTerms(terms.rows[indices], terms.hashes[indices]))
        distinct_terms, _ = count_terms(*candidates)
        term_indices, weight_indices = look_up(hashes, distinct_terms.hashes)
        margins = np.bincount(
            distinct_terms.rows[term_indices], weights[weight_indices], len(texts)
        )
        return pa.array(sigmoid(margins + self.bias))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    learner: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Fit a model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled ids are used, sampled by id hash. Active features take their
    absolute log-count ratio as their value (Wang and Manning, 2012), so a few toxic terms are not
    diluted by many harmless ones. Each slot's weight is assigned only to its most frequent n-gram
    in the class matching the weight's sign. This keeps the many n-grams of a long text from
    picking up weights through slot collisions.

    Null ids and labels are skipped, ids with conflicting labels count as toxic, and duplicate
    examples count once. Other columns are not read. With no examples, every text scores 0.5.
    """
    sc = docs.sparkSession.sparkContext
    labelled = _sample_labelled_docs(docs, labels, max_examples)
    examples = _build_examples(labelled, learner)
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    toxic_prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    offset = math.log(toxic_prior / (1 - toxic_prior))
    values_bc = sc.broadcast(_compute_log_count_ratios(examples, toxic_prior))

    state = np.zeros((2, BIAS_SLOT + 1), np.float32)
    for _ in range(learner.rounds if n_toxic + n_clean else 0):
        state_bc = sc.broadcast(state)
        state = _sum_over_shards(
            examples,
            lambda shard: learner.train(state_bc.value, shard, values_bc.value, offset),
        )
        state /= learner.n_shards
        state_bc.destroy()
    weights = learner.weights(*state).astype(float) * values_bc.value
    term_weights_bc = sc.broadcast(_collect_term_weights(labelled, weights[:BIAS_SLOT]))
    return ToxicityModel(offset + float(weights[BIAS_SLOT]), term_weights_bc)


def features(texts: pa.Array) -> HashedTerms:
    """Extract the distinct hashed unigrams, bigrams and skip-grams of each text in a chunk."""
    return count_terms(*_extract_terms(texts))[0]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _extract_terms(texts: pa.Array) -> list[HashedTerms]:
    words = tokenize_words(texts)
    return [
        HashedTerms(words.rows, words.hashes),
        *(hash_ngrams(words, offsets) for offsets in NGRAM_OFFSETS),
    ]


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (HASH_BITS - SLOT_BITS)).view(np.int64)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and boolean ``toxic`` for a sample of up to ``max_examples`` labelled ids."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) = 1 AS toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        select_texts(docs)
        .join(broadcast(materialize(sampled_labels)), "doc_id")
        .drop("doc_id")
    )


def _build_examples(labelled: DataFrame, learner: FtrlConfig) -> DataFrame:
    """Build deduplicated (``slots``, ``toxic``) rows in random order, one partition per shard.

    Each text's slots are delta-encoded, split into byte planes and compressed.
    """

    def encode_slots(texts: pa.Array) -> pa.Array:
        (rows, hashes), compress = (
            features(texts),
            zstandard.ZstdCompressor(level=1).compress,
        )
        slots_per_text = np.split(
            _hashes_to_slots(hashes), row_offsets(rows, len(texts))[1:-1]
        )
        deltas = (
            np.diff(slots, prepend=-1, append=BIAS_SLOT).astype("<i4")
            for slots in slots_per_text
        )
        byte_planes = (
            delta[delta > 0].view(np.uint8).reshape(-1, 4).T.tobytes()
            for delta in deltas
        )
        return pa.array(map(compress, byte_planes), pa.binary())

    encoded = labelled.select(
        map_texts("text", encode_slots, "binary").alias("slots"), "toxic"
    )
    shuffle_key = xxhash64(lit(learner.seed), "slots", "toxic")
    with_shard = encoded.withColumn(
        "shard", pmod(shuffle_key, learner.n_shards).cast("int")
    )
    shards = with_shard.repartitionById(learner.n_shards, "shard").distinct()
    return materialize(shards.sortWithinPartitions(shuffle_key).drop("shard"))


def _sum_over_shards(
    examples: DataFrame, shard_func: Callable[[Iterator[Example]], np.ndarray]
) -> np.ndarray:
    """Sum ``shard_func`` over all shards. The result has two values per slot for any data size."""

    def decode_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for encoded, is_toxic in zip(
                batch["slots"].to_pylist(), batch["toxic"].to_pylist()
            ):
                deltas = (
                    np.frombuffer(decompress(encoded), np.uint8)
                    .reshape(4, -1)
                    .T.tobytes()
                )
                yield np.frombuffer(deltas, "<i4").cumsum() - 1, is_toxic

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"numbers": [shard_func(decode_examples(batches)).tobytes()]}
        )

    results = examples.mapInArrow(process_shard, "numbers binary").toArrow()["numbers"]
    arrays = (
        np.frombuffer(result.as_buffer(), np.float32).reshape(2, -1)
        for result in results
    )
    return sum(arrays, np.zeros((2, BIAS_SLOT + 1), np.float32))


def _compute_log_count_ratios(examples: DataFrame, toxic_prior: float) -> np.ndarray:
    """Compute each slot's absolute log-count ratio between toxic and clean examples."""

    def count_slots(shard: Iterator[Example]) -> np.ndarray:
        counts = np.zeros((2, BIAS_SLOT + 1), np.float32)
        for slots, is_toxic in shard:
            counts[int(is_toxic), slots] += 1
        return counts

    clean_counts, toxic_counts = _sum_over_shards(examples, count_slots)[:, :BIAS_SLOT]
    toxic_rates = toxic_counts / toxic_prior + PRIOR_EXAMPLES
    log_ratios = np.log(
        toxic_rates / (clean_counts / (1 - toxic_prior) + PRIOR_EXAMPLES)
    )
    return np.append(np.abs(log_ratios), np.float32(1))


def _collect_term_weights(
    labelled: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted term hashes and their weights, one n-gram per slot with a non-zero weight."""
    signs_bc = labelled.sparkSession.sparkContext.broadcast(
        np.sign(weights).astype(np.int8)
    )

    def count_matching_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            rows, hashes = features(chunk["text"])
            matches_label = (
                signs_bc.value[_hashes_to_slots(hashes)]
                == np.where(chunk["toxic"], 1, -1)[rows]
            )
            terms, counts = count_values(hashes[matches_label].view(np.int64))
            yield pa.record_batch({"term": terms, "n": counts})

    term_counts = (
        labelled.mapInArrow(count_matching_terms, "term bigint, n bigint")
        .groupBy("term")
        .sum("n")
    )
    by_slot = term_counts.groupBy(shiftright("term", HASH_BITS - SLOT_BITS))
    top_terms = by_slot.agg(
        F.max(struct("sum(n)", "term"))["term"].alias("term")
    ).toArrow()
    hashes = np.sort(top_terms["term"].to_numpy()).view(np.uint64)
    return hashes, weights[_hashes_to_slots(hashes)]
