import random

import pytest

from earshot.llm import components, sieve
from earshot.llm.components import connected_components
from earshot.llm.counting import find_frequent_terms
from earshot.operators import bitmaps
from earshot.sources.tables import create_literal_df
from tests.llm.corpus import collect_row_counts, documents


def compute_expected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its component by merging sets edge by edge."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


@pytest.mark.parametrize("links_at_once", [components.LINKS_AT_ONCE, 5])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, settings, monkeypatch, links_at_once
):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", links_at_once)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(1)
    chain = rng.sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 480))]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    degenerate_edges = [(None, 3), (1000, 1000), edges[0]]
    roots = connected_components(
        create_literal_df(spark, edges + degenerate_edges, "a bigint, b bigint")
    )
    expected = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


@pytest.mark.parametrize("n_words", [1, bitmaps.BITMAP_WORDS])
def test_semi_and_anti_joins_are_exact_even_with_saturated_bitmap(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(bitmaps, "BITMAP_WORDS", n_words)
    docs = documents(
        spark, [(doc_id, "text") for doc_id in [None, 6, *range(-200, 200)]]
    )
    keys = create_literal_df(
        spark, [(key,) for key in range(-300, 300, 3)], "doc_id bigint"
    )
    matched_df = sieve.semi_join_keys(docs, docs["doc_id"], keys)
    unmatched_df = sieve.anti_join_keys(docs, docs["doc_id"], keys)
    assert collect_row_counts(matched_df) == collect_row_counts(
        docs.filter("doc_id % 3 = 0")
    )
    assert collect_row_counts(unmatched_df) == collect_row_counts(
        docs.filter("doc_id % 3 != 0 OR doc_id IS NULL")
    )


def test_frequent_terms_respect_limit_without_splitting_ties(spark):
    rows = [(1, 50), (1, 50), (2, 9), (3, 9), (4, 2), (5, 1)]
    counts = create_literal_df(spark, rows, "term bigint, n bigint")
    assert [array.tolist() for array in find_frequent_terms(counts, 2, 2)] == [
        [1],
        [100],
    ]
    assert find_frequent_terms(counts, 2, 10)[0].tolist() == [1, 2, 3, 4]
