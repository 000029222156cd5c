import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm import tiles
from earshot.llm.simhash import (
    HammingJoin,
    fingerprint,
    fingerprint_chunk,
    build_table_masks,
)
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    collect_row_counts,
    documents,
    prose,
    table,
    words,
)
from tests.llm.test_graph_helpers import compute_expected_components

SCHEMA = "doc_id bigint, fingerprint bigint"


def of(text: str) -> int:
    return fingerprint_chunk(pa.array([text]))[0].as_py()


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_each_bit_is_weighted_majority_of_word_hashes():
    counts = Counter(words(1, 400))
    weights = {of(word): len(word) ** 2 * n.bit_length() for word, n in counts.items()}
    doc_fingerprint = of(" ".join(words(1, 400)))
    for bit in range(64):
        vote = sum(
            weight if word_hash >> bit & 1 else -weight
            for word_hash, weight in weights.items()
        )
        assert doc_fingerprint >> bit & 1 == (vote > 0)


def test_hamming_distance_increases_with_edit_size():
    def mean_distance(n_replaced: int) -> float:
        edited = [
            words(n, 300 - n_replaced) + words(99 + n, n_replaced) for n in range(30)
        ]
        pairs = [(" ".join(words(n, 300)), " ".join(edited[n])) for n in range(30)]
        return sum(hamming_distance(of(a), of(b)) for a, b in pairs) / len(pairs)

    assert (
        mean_distance(1)
        < 3
        < mean_distance(30)
        < mean_distance(100)
        < 26
        < mean_distance(300)
    )


def test_fingerprint_depends_only_on_words_of_full_text(spark):
    texts = [
        None,
        "",
        "?!",
        prose(1),
        prose(1).upper(),
        VERY_LONG_TEXT,
        VERY_LONG_TEXT[:300_000],
        prose(1),
    ]
    docs = documents(spark, list(enumerate(texts)))
    actual = [
        row[1] for row in sorted(docs.select("doc_id", fingerprint("text")).collect())
    ]
    assert actual == [
        0,
        0,
        0,
        *[of(prose(1))] * 2,
        of(VERY_LONG_TEXT),
        actual[6],
        of(prose(1)),
    ]
    assert actual[5] != actual[6]


@given(st.sets(st.integers(0, 63), max_size=6), st.sampled_from([1, 10**6, 10**11]))
def test_some_table_mask_excludes_all_flipped_bits_within_radius(
    flipped_bits, n_fingerprints
):
    flip_mask = sum(1 << bit for bit in flipped_bits)
    assert any(
        mask & flip_mask == 0
        for mask in build_table_masks(len(flipped_bits), n_fingerprints)
    )


@pytest.mark.parametrize(("radius", "shard_nodes"), [(3, 1024), (2, 8)])
def test_pairs_and_classes_match_brute_force(spark, monkeypatch, radius, shard_nodes):
    monkeypatch.setattr(tiles, "SHARD_NODES", shard_nodes)
    rng = random.Random(radius)
    centers = [rng.getrandbits(64) for _ in range(8)]
    fingerprints = {}
    for doc_id in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        fingerprints[doc_id] = (rng.choice(centers) ^ flip_mask) - 2**63
    edge_cases = [
        (None, fingerprints[0]),
        (400, None),
        (401, None),
        (7, fingerprints[7]),
    ]
    join = HammingJoin.of(
        table(spark, [*fingerprints.items(), *edge_cases], SCHEMA), radius
    )

    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    classes = compute_expected_components([*fingerprints, 400, 401], near_pairs)
    expected = Counter([*classes.items(), (7, classes[7]), (None, None)])
    assert collect_row_counts(join.classes(), "doc_id", "class_id") == expected
    canonical_ids = set(
        {fingerprints[doc_id]: doc_id for doc_id in reversed(fingerprints)}.values()
    )
    pairs = [
        (a, b, hamming_distance(fingerprints[a], fingerprints[b]))
        for a, b in near_pairs
        if {a, b} <= canonical_ids
    ]
    assert collect_row_counts(join.pairs()) == Counter(pairs)
