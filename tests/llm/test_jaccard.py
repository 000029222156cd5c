import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm import jaccard, tiles
from earshot.llm.jaccard import JaccardJoin, SimilarityConfig, drop_near_duplicates
from tests.llm.corpus import VERY_LONG_TEXT, collect_row_counts, documents, prose, words
from tests.llm.test_graph_helpers import compute_expected_components


def shingles(text: str, n: int) -> frozenset:
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return frozenset(
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n, 0) + 1) if tokens
    )


def brute_force_similar_pairs(sets: dict, threshold: str) -> dict:
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(threshold)
    }


def make_near_duplicate_docs() -> list[tuple[int, str]]:
    """Build edited copies straddling the threshold and band boundaries, plus boilerplate docs."""
    rng, texts = random.Random(0), []
    for seed, size in enumerate([2, 6, 20, 35, 66, 70, 131, 260]):
        for _ in range(12):
            edited = words(seed, size)[: size - rng.randrange(size // 6 + 1)]
            for _ in range(rng.randrange(size // 40 + 2)):
                edited[rng.randrange(len(edited))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(edited))
    texts += [" ".join(words(99, 300)[i : i + 100]) for i in range(0, 100, 5)]
    texts += [" ".join(words(77, 60) + words(200 + n, n % 12)) for n in range(40)]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("n", "threshold", "shard_nodes"), [(4, "0.85", 1024), (5, "0.8", 4)]
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, n, threshold, shard_nodes
):
    monkeypatch.setattr(tiles, "SHARD_NODES", shard_nodes)
    sets = {doc_id: shingles(text, n) for doc_id, text in make_near_duplicate_docs()}
    join = JaccardJoin.of(
        documents(spark, make_near_duplicate_docs()),
        SimilarityConfig(n, float(threshold)),
    )

    component_ids = compute_expected_components(
        sets, brute_force_similar_pairs(sets, threshold)
    )
    assert collect_row_counts(join.components()) == Counter(
        (i, len(sets[i]), component_ids[i]) for i in sets
    )
    min_id_by_set = {sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True)}
    expected = brute_force_similar_pairs(
        {doc_id: content for content, doc_id in min_id_by_set.items()}, threshold
    )
    assert len(expected) > 100
    assert collect_row_counts(join.pairs()) == Counter(
        (*pair, score) for pair, score in expected.items()
    )


@given(
    st.integers(1, 300),
    st.sampled_from([0.3, 0.5, 0.8, 0.85, 1.0]),
    st.integers(0, 10**6),
)
def test_sets_at_threshold_share_band_key_and_pass_bitmap_filter(
    n_shared, threshold, seed
):
    rng = np.random.default_rng(seed)
    similarity = SimilarityConfig(threshold=threshold)
    numerator, denominator = similarity.ratio
    union = rng.integers(
        1 << 54, size=n_shared * denominator // numerator, dtype=np.uint64
    )
    split_idx = rng.integers(n_shared, len(union) + 1)
    hash_sets = [
        np.sort(union[:split_idx]),
        np.sort(np.delete(union, slice(n_shared, split_idx))),
    ]
    hashes = np.concatenate(hash_sets)
    sizes = np.array([len(hash_set) for hash_set in hash_sets])

    weights = np.where(hashes % 3 == 0, 5, jaccard.RARE_WEIGHT)
    rows, keys = map(
        np.concatenate,
        zip(*jaccard._generate_band_keys(hashes, sizes, weights, similarity)),
    )
    assert set(keys[rows == 0]) & set(keys[rows == 1])
    bitmaps = jaccard.build_parity_bitmaps(hashes, sizes)
    assert jaccard.overlap_upper_bounds(bitmaps, sizes, 0, np.array([1]))[0] >= n_shared


def test_bitmap_filter_prunes_unrelated_texts():
    hashes, sizes = SimilarityConfig().shingle_sets(
        pa.array([prose(seed, 200) for seed in range(20)])
    )
    bitmaps = jaccard.build_parity_bitmaps(hashes, sizes)
    assert (
        jaccard.overlap_upper_bounds(bitmaps, sizes, 0, np.arange(1, 20)).max()
        < sizes[0] / 2
    )


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SHARD_NODES", 64)
    rows = [(n, f"{prose(1, 200)} copy{n}") for n in range(1500)]
    join = JaccardJoin.of(documents(spark, rows))
    n_comparisons = spark.sparkContext.accumulator(0)

    def counting_matcher(texts):
        find_matches = SimilarityConfig().matcher(texts)
        return lambda row, candidates: n_comparisons.add(
            len(candidates)
        ) or find_matches(row, candidates)

    edges = tiles.find_spanning_links(
        join.members, join.texts, counting_matcher
    ).collect()
    assert set(compute_expected_components(range(1500), edges).values()) == {0}
    assert n_comparisons.value < 4 * len(rows)


def test_large_group_sharing_only_boilerplate_scales_linearly(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SHARD_NODES", 16)
    template = words(1, 200)
    n_texts_sent = spark.sparkContext.accumulator(0)
    suffixes = [[f"own{n}x{k}" for k in range(25 if n > 5 else 40)] for n in range(300)]
    suffixes += [suffixes[0][:-1], suffixes[9][:-1], suffixes[10][:8]]
    rows = [(n, " ".join(template + suffix)) for n, suffix in enumerate(suffixes[:-1])]
    # With the second template, one short text is similar to nearly all the others.
    rows += [(1000 + n, " ".join(template[::-1] + suffixes[n])) for n in range(-1, 70)]
    similarity = SimilarityConfig(4, 0.85)
    join = JaccardJoin.of(documents(spark, rows), similarity)

    def counting_matcher(texts):
        n_texts_sent.add(len(texts))
        return similarity.matcher(texts)

    edges = tiles.find_spanning_links(
        join.members, join.texts, counting_matcher, similarity.loners
    )
    sets = {doc_id: shingles(text, 4) for doc_id, text in rows}
    expected = compute_expected_components(
        sets, brute_force_similar_pairs(sets, "0.85")
    )
    assert compute_expected_components(sets, edges.collect()) == expected
    assert len(set(expected.values())) == 307

    n_sent_with_pruning = n_texts_sent.value
    tiles.find_spanning_links(join.members, join.texts, counting_matcher).collect()
    assert n_sent_with_pruning < min(
        7 * join.members.count(), (n_texts_sent.value - n_sent_with_pruning) / 2
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two Words"),
    (5, "two\nwords "),
    (6, "É"),
    (7, "é"),
    (8, VERY_LONG_TEXT),
    (9, VERY_LONG_TEXT + " and a new end"),
    (10, prose(1)),
    (10, prose(1)),
    (None, prose(1)),
    # 17/20 shared shingles is exactly 0.85; 16/19 is just below the threshold.
    (11, " ".join(words(2, 23))),
    (12, " ".join(words(2, 20))),
    (13, " ".join(words(3, 22))),
    (14, " ".join(words(3, 19))),
    (15, prose(4)),
    (15, prose(5)),
    (16, prose(5)),
]


def test_assigns_expected_components_to_edge_case_rows(spark):
    actual = (
        JaccardJoin.of(documents(spark, EDGE_CASE_ROWS), SimilarityConfig(4, 0.85))
        .components()
        .collect()
    )
    component_ids = {5: 4, 9: 8, 12: 11, 16: 15}
    expected = Counter(
        (doc_id, component_ids.get(doc_id, doc_id)) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.component_id) for row in actual) == expected
    sizes = Counter(
        (doc_id, len(shingles(text or "", 4))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.n_shingles) for row in actual) == sizes


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(4, 0.85))
    assert deduplicated_df.columns == docs.columns
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (5, 9, 12, 16)}
    expected.remove((15, max(prose(4), prose(5))))
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
