from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm.packing import find_optimal_boundaries, pack_batches
from tests.llm.corpus import collect_row_counts, table

SCHEMA = "doc_id bigint, n_tokens bigint"


def compute_total_padding(histogram: dict, boundaries) -> int:
    return sum(
        n * min(b - size for b in boundaries if b >= size)
        for size, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    min_padding = min(
        compute_total_padding(histogram, [*candidate, max_length])
        for candidate in candidates
    )
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert (
        len(boundaries) <= n_buckets
        and compute_total_padding(histogram, boundaries) == min_padding
    )


def test_ties_prefer_larger_boundary():
    assert find_optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [2, 3]


def test_packs_each_token_once_into_full_batches_within_budget(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n, 1 + n * n % 90) for n in range(300)] + [
        (n, 40) for n in range(300, 500)
    ]
    rows += [
        (600, 12_345),
        (601, 100),
        (602, None),
        (603, 0),
        (604, -1),
        (None, 7),
        (5, 26),
    ]
    lengths = table(spark, rows, SCHEMA)
    packed = pack_batches(
        lengths, max_length=100, n_buckets=4, token_budget=450
    ).collect()

    expected_chunks = Counter(
        (doc_id, offset // 100, offset, min(100, n - offset))
        for doc_id, n in rows
        for offset in range(0, n or 0, 100)
    )
    assert Counter(row[:4] for row in packed) == expected_chunks
    boundaries = find_optimal_boundaries(Counter(row.n_tokens for row in packed), 4)
    batches = defaultdict(list)
    for row in packed:
        assert row.padded_length == boundaries[row.bucket]
        assert row.padded_length == min(
            size for size in boundaries if size >= row.n_tokens
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, size), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * size <= 450
        assert len(slots) == 450 // size or (batch_id + 1, size) not in batches
    assert collect_row_counts(
        pack_batches(lengths.repartition(7), 100, 4, 450)
    ) == Counter(map(tuple, packed))


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError):
        pack_batches(table(spark, [], SCHEMA), max_length=100, token_budget=99)
