"""Tests for BM25 search against a brute-force Python reference implementation."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import search as ranking
from earshot.llm.search import Bm25, search
from earshot.llm.sharing import SharingGraph
from tests.llm.corpus import VERY_LONG_TEXT, collect_row_counts, documents, prose, table

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(
    docs: list[tuple], items: list[tuple], n: int, k1: int, b: int
) -> Counter:
    term_freqs = [(doc_id, Counter(tokenize(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in term_freqs)
    n_words = sum(c.total() for _, c in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    norms = [
        100 - b + b * counts.total() * n_docs // n_words for _, counts in term_freqs
    ]
    hits = Counter()
    for item_id, text in set(items):
        term_idfs = [
            (
                term,
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                ),
            )
            for term in tokenize(text)
        ]
        ranked = sorted(
            (
                -sum(
                    idf * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                    for t, idf in term_idfs
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(term_freqs, norms)
            if doc_id is not None
        )
        top_n = enumerate(ranked[:n], 1)
        hits.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_n
            if neg_score
        )
    return hits


def make_edge_case_tables() -> tuple[list[tuple], list[tuple]]:
    docs = [(n, prose(n, 5 + 7 * (n % 40))) for n in range(200)]
    docs += [(2**62 - n, "Tied copies, tied!") for n in range(30)] + [
        docs[3],
        (None, prose(7)),
    ]
    docs += [
        (-1, None),
        (-2, ""),
        (-3, "?! ..."),
        (-4, VERY_LONG_TEXT),
        (-5, "É é ÉCOLE a_b x\x00y 東京"),
    ]
    items = [(n, prose(1000 + n, 3 + n)) for n in range(30)]
    items += [
        items[5],
        (5, prose(3)),
        (None, prose(7)),
        (50, items[6][1]),
        (51, "tied TIED"),
    ]
    items += [
        (52, None),
        (53, ""),
        (54, "--"),
        (55, "unheard"),
        (56, "École é 東京 b y"),
    ]
    return random.Random(0).sample(docs, len(docs)), [
        *items,
        (57, VERY_LONG_TEXT[:30_000]),
    ]


@pytest.mark.parametrize(
    "n, k1, b, block_bytes", [(10, 8, 75, 1 << 21), (3, 12, 40, 15_000)]
)
def test_rankings_match_brute_force(spark, monkeypatch, n, k1, b, block_bytes):
    monkeypatch.setattr(ranking, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranking, "ACCUMULATORS", 20_000)
    monkeypatch.setattr(ranking, "TASKS_PER_MERGE", 2)
    docs, items = make_edge_case_tables()
    result = search(
        documents(spark, docs), table(spark, items, ITEMS_SCHEMA), n, Bm25(k1, b)
    )
    assert collect_row_counts(result) == brute_force_bm25(docs, items, n, k1, b)


def test_query_blocks_contain_each_item_once_and_respect_size_limit(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 4000)
    items = [(n, prose(n, 20)) for n in range(100)] + [(100, prose(100, 1000))]
    blocks = [
        block.to_pydict()
        for block in ranking._iter_query_blocks(table(spark, items, ITEMS_SCHEMA))
    ]
    assert sorted(item_id for block in blocks for item_id in block["item_id"]) == list(
        range(101)
    )
    assert all(sum(sorted(map(len, block["text"]))[:-1]) <= 4000 for block in blocks)


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "")], [(1, "a")])],
)
def test_empty_input_returns_empty_result(spark, docs, items):
    result = search(documents(spark, docs), table(spark, items, ITEMS_SCHEMA))
    assert result.columns == ["item_id", "rank", "doc_id", "score"] and result.isEmpty()


def test_length_norms_are_exact_beyond_64_bits():
    norms = Bm25().length_norms(np.array([10**8]), 10**11, 3 * 10**13)
    assert norms.tolist() == [25 + 75 * 10**19 // (3 * 10**13)]


def build_sharing_graph(queries: list[list[int]]) -> tuple[SharingGraph, np.ndarray]:
    """Return the sharing graph and the query-term count matrix for the queries."""
    query_ids = np.repeat(np.arange(len(queries)), [len(query) for query in queries])
    terms = np.unique(np.concatenate(queries), return_inverse=True)[1]
    term_counts = np.zeros((len(queries), terms.max() + 1), np.int64)
    np.add.at(term_counts, (query_ids, terms), 1)
    return SharingGraph.mine(query_ids, terms), term_counts


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 12), min_size=1, max_size=15), min_size=1, max_size=25
    )
)
def test_graph_evaluation_matches_matrix_product(queries):
    graph, term_counts = build_sharing_graph(queries)
    scores = (
        np.random.default_rng(0)
        .integers(-(10**10), 10**10, (term_counts.shape[1], 5))
        .clip(0)
    )
    terms, docs = np.nonzero(scores)
    assert np.array_equal(
        graph.evaluate(docs, terms, scores[terms, docs], 5), term_counts @ scores
    )


def test_shared_prompt_is_summed_once():
    graph, _ = build_sharing_graph([[*range(100), 100 + n] for n in range(50)])
    assert (graph.n_bases, graph.n_additions) == (51, 50)


def test_nested_shared_term_sets_reduce_additions():
    rng = np.random.default_rng(0)
    graph, term_counts = build_sharing_graph(
        [rng.choice(12, 8, replace=False) for _ in range(300)]
    )
    assert len(graph.levels) > 2 and graph.levels[2].max() >= graph.n_bases
    assert graph.n_additions < 0.4 * (np.count_nonzero(term_counts) - 300)
