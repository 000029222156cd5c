"""Batch top-N document retrieval using BM25 in exact integer arithmetic.

No index is built and no postings are shuffled. Queries are processed in blocks of bounded size,
and each block is broadcast as a graph of the term sets its queries share. One corpus scan computes
the block's term statistics; a second scores the documents within each partition using the graph.
Each task emits only its top N documents per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from earshot.llm.counting import count_slots
from earshot.llm.sharing import SharingGraph
from earshot.llm.spelling import extract_byte_runs
from earshot.llm.tables import select_texts
from earshot.llm.words import chunk_batches, count_values, utf8_bytes, sanitize_text
from earshot.operators.ranking import top_n_per_group
from earshot.session import PickledByValue
from earshot.sources.tables import create_literal_df
from earshot.sources.workspace import checkpoint_and_collect_if_small, materialize

# Maximum text size of a block, excluding its longest query. A query counts as at least QUERY_BYTES.
BLOCK_BYTES = 1 << 21
QUERY_BYTES = 64
# Number of score accumulators (one per node and document) that a task fills at a time.
ACCUMULATORS = 1 << 20
# Pre-merge results in groups of this many tasks to limit the fan-in of each query's final merge.
TASKS_PER_MERGE = 1024

HITS = "item_id bigint, rank int, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in hundredths. Every division rounds down."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency, in thousandths."""
        idfs = (
            math.log((2 * n_docs + 2) / (2 * count + 1)) for count in doc_freqs.tolist()
        )
        return np.array([math.floor(1000 * idf) for idf in idfs], np.int64)

    def length_norms(
        self, lengths: np.ndarray, n_docs: int, n_words: int
    ) -> np.ndarray:
        """Return document length norms, in hundredths. Intermediate products may exceed 64 bits."""
        scaled_lengths = [
            self.b_percent * length * n_docs // n_words for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)

    def saturation(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factors, in millionths."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


class Postings(NamedTuple):
    """Frequencies (``repeats``) of vocabulary ``terms`` in a chunk's ``rows``, plus row lengths."""

    rows: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> Postings:
        rows, words = tokenize_terms(texts)
        term_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
        keys, term_freqs = count_values(
            (rows * len(vocabulary) + term_ids)[term_ids >= 0]
        )
        lengths = np.bincount(rows, minlength=len(texts))
        return cls(*np.divmod(keys, len(vocabulary)), term_freqs, lengths)


class TopDocuments:
    """The running top N documents per query, in rank order. A score of 0 marks an empty slot."""

    def __init__(self, n_queries: int, n: int):
        self.scores, self.doc_ids = np.zeros((2, n_queries, n), np.int64)

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge a queries-by-documents score matrix into the current top N."""
        threshold = self.scores[:, -1:]
        last_id = self.doc_ids[:, -1:]
        qualifies = (scores > threshold) | (
            (scores == threshold) & (threshold > 0) & (doc_ids < last_id)
        )
        to_update = np.flatnonzero(qualifies.any(axis=1))
        candidate_scores = np.hstack([self.scores[to_update], scores[to_update]])
        candidate_ids = np.hstack(
            [self.doc_ids[to_update], np.tile(doc_ids, (len(to_update), 1))]
        )
        top_indices = np.lexsort((candidate_ids, -candidate_scores))[
            :, : self.scores.shape[1]
        ]
        self.scores[to_update] = np.take_along_axis(
            candidate_scores, top_indices, axis=1
        )
        self.doc_ids[to_update] = np.take_along_axis(candidate_ids, top_indices, axis=1)

    def hits(self) -> pa.RecordBatch:
        """Return the filled slots as ``query``, ``doc_id`` and ``score``."""
        filled = np.nonzero(self.scores)
        columns = {
            "query": filled[0],
            "doc_id": self.doc_ids[filled],
            "score": self.scores[filled],
        }
        return pa.record_batch(columns)


def search(
    docs: DataFrame, items: DataFrame, n: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Find the top ``n`` documents for each query in ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Only positive scores are
    returned, with ties broken by ``doc_id``. A repeated query term counts once per occurrence.

    Texts are never truncated, and a null or empty text has no terms. ``docs`` is not deduplicated;
    a document with a null id counts in the corpus statistics but is never returned. ``items`` is
    deduplicated, but different texts with the same id, or a null id, are ranked separately. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if n < 1:
        raise ValueError("a list needs room for one document at least")
    texts = select_texts(docs)
    block_results = [
        _search_block(texts, block, n, scoring) for block in _iter_query_blocks(items)
    ]
    return reduce(
        DataFrame.union, block_results, create_literal_df(docs.sparkSession, [], HITS)
    )


def tokenize_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return row indices and tokens: runs of lowercased ASCII alphanumerics and non-ASCII bytes."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    is_token_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    return extract_byte_runs(data, is_token_byte, offsets)


def _iter_query_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """Yield the distinct queries that contain terms, hash-partitioned into size-bounded blocks."""
    texts = items.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    queries = checkpoint_and_collect_if_small(
        texts.filter(col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")).distinct()
    )
    query_size = greatest(octet_length("text"), lit(QUERY_BYTES))
    n_blocks = math.ceil((queries.agg(F.sum(query_size)).first()[0] or 0) / BLOCK_BYTES)
    query_hash = xxhash64("item_id", "text")
    while n_blocks > 1:
        block_sizes = queries.groupBy(pmod(query_hash, n_blocks)).agg(
            (F.sum(query_size) - F.max(query_size)).alias("n")
        )
        if block_sizes.filter(col("n") > BLOCK_BYTES).isEmpty():
            break
        n_blocks = math.ceil(1.25 * n_blocks)
    for block_id in range(n_blocks):
        if len(
            block := queries.filter(pmod(query_hash, n_blocks) == block_id).toArrow()
        ):
            yield block


def _search_block(
    texts: DataFrame, items: pa.Table, n: int, scoring: Bm25
) -> DataFrame:
    spark = texts.sparkSession
    queries, words = tokenize_terms(items["text"].combine_chunks())
    terms = words.dictionary_encode()
    doc_freqs, n_docs, n_words = _compute_corpus_stats(texts, terms.dictionary)
    graph = SharingGraph.mine(queries, terms.indices.to_numpy().astype(np.int64))
    weights = scoring.weights(doc_freqs, n_docs)
    block_broadcast = spark.sparkContext.broadcast(
        PickledByValue((terms.dictionary, weights, graph))
    )
    n_queries = len(items)

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocabulary, weights, graph), top_docs = block_broadcast.value, TopDocuments(
            n_queries, n
        )
        batch_size = max(ACCUMULATORS // (graph.n_nodes + len(graph.parts)), 1)
        for chunk in chunk_batches(batches):
            rows, terms, term_freqs, lengths = Postings.of(chunk["text"], vocabulary)
            norms = scoring.length_norms(lengths, n_docs, max(n_words, 1))
            scores = weights[terms] * scoring.saturation(term_freqs, norms[rows])
            for start in range(0, len(chunk), batch_size):
                doc_ids = chunk["doc_id"].to_numpy()[start : start + batch_size]
                span = slice(*np.searchsorted(rows, [start, start + batch_size]))
                doc_scores = graph.evaluate(
                    rows[span] - start, terms[span], scores[span], len(doc_ids)
                )
                top_docs.offer(doc_scores, doc_ids)
        yield top_docs.hits()

    order = [desc("score"), "doc_id"]
    hits = (
        texts.filter("doc_id IS NOT NULL")
        .mapInArrow(rank_partition, "query bigint, doc_id bigint, score bigint")
        .withColumn("tasks", expr(f"spark_partition_id() div {TASKS_PER_MERGE}"))
    )
    merged = top_n_per_group(hits, ["query", "tasks"], order, n)
    id_pairs = enumerate(items["item_id"].to_pylist())
    id_lookup = broadcast(
        create_literal_df(spark, id_pairs, "query bigint, item_id bigint")
    )
    top_hits = top_n_per_group(merged, ["query"], order, n, "rank").join(
        id_lookup, "query"
    )
    result = materialize(top_hits.select("item_id", "rank", "doc_id", "score"))
    block_broadcast.unpersist()
    return result


def _compute_corpus_stats(
    texts: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, int, int]:
    """Return document frequencies, the number of documents with words, and the total word count."""
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary)
    n_terms = len(vocabulary)

    def get_slots(chunk: pa.RecordBatch) -> np.ndarray:
        postings = Postings.of(chunk["text"], vocab_broadcast.value)
        totals = [np.count_nonzero(postings.lengths), postings.lengths.sum()]
        return np.append(postings.terms, np.repeat([n_terms, n_terms + 1], totals))

    counts = count_slots(texts.select("text"), get_slots, n_terms + 2)
    vocab_broadcast.unpersist()
    return counts[:-2], *counts[-2:].tolist()
