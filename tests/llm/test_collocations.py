"""Test phrase counts and collocations against a brute-force Python n-gram count."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from earshot.llm import suffix_trees
from earshot.llm.collocations import mine_collocations, score_phrases
from earshot.llm.suffix_trees import NODES, Suffixes, VerticalPartition, count_phrases
from earshot.sources.tables import create_literal_df
from tests.llm.corpus import VERY_LONG_TEXT, collect_row_counts, prose, table

TEXTS_SCHEMA = "lang string, text string"


def count_all_ngrams(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n\v\f\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update((lang, words[start:end]) for end in ends)
    return counts


def brute_force_collocations(rows: list[tuple], n: int, min_count: int) -> Counter:
    counts = count_all_ngrams(rows, 4)
    max_superphrase_freq = Counter()
    scored = []
    candidates = [
        key for key, count in counts.items() if count >= min_count and len(key[1]) > 1
    ]
    for lang, words in candidates:
        for size in range(2, len(words)):
            for subphrase in (
                words[i : i + size] for i in range(len(words) - size + 1)
            ):
                max_superphrase_freq[lang, subphrase] = max(
                    max_superphrase_freq[lang, subphrase], counts[lang, words]
                )
    for lang, words in candidates:
        freq = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        split = min(splits, key=lambda split: 2_000_000 * freq // sum(split))
        if 100 * max_superphrase_freq[lang, words] < 80 * freq:
            scored.append(
                (
                    lang,
                    -(2_000_000 * freq // sum(split)),
                    -freq,
                    " ".join(words),
                    *split,
                )
            )
    ranks, result = Counter(), Counter()
    for lang, score, freq, phrase, *split in sorted(scored):
        ranks[lang] += 1
        result[lang, ranks[lang], phrase, -freq, *split, counts[lang, ()], -score] = (
            ranks[lang] <= n
        )
    return +result


def make_skewed_rows() -> list[tuple]:
    """Build rows with one hot word (a third of all words) and a passage too hot for any group."""
    rng = random.Random(0)
    words = [
        "the"
    ] * 8 + "The of a new York É é ～ 🎸 x\x00y it's a b (so) ka lo mi".split(" ")
    separators = [" "] * 14 + [
        "  ",
        "\t",
        ". ",
        ",",
        " ;",
        ":",
        "!?",
        "\n",
        "\r\n",
        "\v",
        "\f",
    ]

    def make_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(60)
        ).rstrip()

    rows = [
        (rng.choice(["en", "en", "fr", "", "und", None]), make_text())
        for _ in range(250)
    ]
    rows += [("en", "All rights are here reserved. " * 3)] * 400 + [("en", "la " * 200)]
    return rows + [
        ("en", None),
        ("xx", ""),
        (None, None),
        ("yy", " .\t,"),
        ("zz", "rare words"),
    ]


@pytest.mark.parametrize("max_words, min_count, budget", [(4, 3, 1000), (2, 1, 10**6)])
def test_counts_match_brute_force(spark, monkeypatch, max_words, min_count, budget):
    monkeypatch.setattr(suffix_trees, "PARCEL_BYTES", 5000)
    rows = [row for row in make_skewed_rows() if None not in row]
    counts = count_phrases(
        create_literal_df(spark, rows, TEXTS_SCHEMA), max_words, min_count, budget
    )
    assert collect_row_counts(counts) == Counter(
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in count_all_ngrams(rows, max_words).items()
        if n >= min_count
    )


@pytest.mark.parametrize("n, min_count, budget", [(2000, 4, 30_000), (7, 30, 10**6)])
def test_collocations_match_brute_force(spark, n, min_count, budget):
    rows = [*make_skewed_rows(), ("long", VERY_LONG_TEXT)]
    collocations = mine_collocations(
        table(spark, rows, TEXTS_SCHEMA), n, min_count=min_count, budget=budget
    )
    assert collect_row_counts(collocations) == brute_force_collocations(
        rows, n, min_count
    )


def test_hot_word_is_split_across_groups_within_budget(spark):
    rows = [("en", prose(n, 40).replace(" ", " the ")) for n in range(400)]
    texts = create_literal_df(spark, rows, TEXTS_SCHEMA).withColumn(
        "root", xxhash64("lang")
    )
    partition = VerticalPartition.plan(texts, 4, 2000)
    suffixes = Suffixes(texts.toArrow().combine_chunks().to_batches()[0], 4)
    groups, unassigned = partition.route(suffixes)
    assert len(unassigned) == 0 and np.bincount(groups).tolist() == list(
        partition.loads
    )
    assert max(partition.loads) <= 2000 < 1.3 * np.mean(partition.loads)
    is_hot = [suffix.startswith(b"the ") for suffix in suffixes.spelt_out().to_pylist()]
    assert len(set(groups[is_hot])) >= 7
    assert {partition.root_depth(group) for group in groups[is_hot]} == {2}


@given(st.lists(st.integers(0, 130), min_size=1))
def test_only_single_item_bins_exceed_capacity(sizes):
    bins, loads = suffix_trees._pack_bins(np.array(sizes), 100)
    assert sum(loads) == sum(sizes)
    for bin_id, load in enumerate(loads):
        item_sizes = [
            size
            for size, assigned_bin in zip(sizes, bins)
            if assigned_bin == bin_id and size
        ]
        assert load == sum(item_sizes) and (load <= 100 or len(item_sizes) == 1)


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 2**62
    counts = [
        ("en", "a", 1, large_count + 1),
        ("en", "b", 1, large_count),
        ("en", "a b", 2, large_count),
    ]
    (row,) = score_phrases(create_literal_df(spark, counts, NODES)).collect()
    assert tuple(row) == (
        "en",
        "a b",
        large_count,
        large_count + 1,
        large_count,
        999_999,
    )


@pytest.mark.parametrize("rows", [[], [("en", None), (None, " . ")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert mine_collocations(table(spark, rows, TEXTS_SCHEMA)).count() == 0
