import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm import decontamination
from earshot.llm.decontamination import Contamination
from earshot.llm.string_tiling import find_greedy_tiles, tile_items
from tests.llm.corpus import VERY_LONG_TEXT, collect_row_counts, documents, prose, table

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_match - 1, -1):
        for doc_start in range(len(doc) - length + 1):
            for item_start in range(len(item) - length + 1):
                span = item[item_start : item_start + length]
                if span == doc[doc_start : doc_start + length] and None not in span:
                    item[item_start : item_start + length] = doc[
                        doc_start : doc_start + length
                    ] = [None] * length
                    tiles.append((item_start, doc_start, length))
    return tiles


def item(prefix: str, start: int = 0, stop: int = 20) -> str:
    """Build a text of numbered words that are unique to the given prefix."""
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@given(
    st.lists(st.integers(-1, 1), max_size=25),
    st.lists(st.sampled_from([-1, -1, 0, 0, 1, 1, None]), max_size=30),
    st.integers(1, 4),
)
def test_tiles_match_brute_force(item, doc, min_match):
    items = [item, item[::-1], item]
    expected = [brute_force_tiles(tokens, doc, min_match) for tokens in items]
    assert find_greedy_tiles(item, doc, min_match) == expected[0]
    assert list(tile_items(items, doc, min_match)) == expected


def test_tiling_handles_single_repeated_word():
    assert find_greedy_tiles([1] * 50 + [2] * 50, [1] * 50_000, 4) == [(0, 0, 50)]


def test_detects_reordered_edited_and_partial_copies_and_keeps_clean_docs(spark):
    benchmark = [
        (1, item("a")),
        (2, item("b")),
        (2, item("b")),
        (7, item("a")),
        (None, item("c")),
    ]
    benchmark += [(3, None), (4, ""), (5, "too short")]
    rows = [
        (1, f"{prose(1, 9)} {item('b').upper().replace(' ', ', ')}!"),
        (2, f"{item('b', 12)} and {item('b', 0, 6)} or {item('b', 6, 12)}"),
        (3, item("b").replace("b9", "other")),
        (4, item("b", 0, 10)),
        (5, item("b", 0, 9)),
        (6, " ".join([item("b", 0, 5)] * 4)),
        (7, f"{VERY_LONG_TEXT} {item('a')} {item('b', 5)}"),
        (8, item("c")),
        (9, None),
        (10, ""),
        (11, "too short"),
        (None, item("b")),
        (4, item("b", 0, 10)),
        (4, prose(2)),
    ]
    docs = documents(spark, rows)
    contamination = Contamination.find(docs, table(spark, benchmark, ITEMS_SCHEMA))
    leaked = [
        (1, 1, 2, 1),
        (2, 1, 2, 1),
        (3, 1, 2, 0.95),
        (4, 1, 2, 0.5),
        (4, 1, 2, 0.5),
    ]
    leaked += [(7, 3, 1, 1), (8, 1, None, 1), (None, 1, 2, 1)]
    clean = [rows[i] for i in (4, 5, 8, 9, 10, 13)]
    expected = [(doc_id, True, *rest) for doc_id, *rest in leaked]
    expected += [(doc_id, False, 0, None, 0) for doc_id, _ in clean]
    assert collect_row_counts(contamination.report()) == Counter(expected)
    reordered_tiles = contamination.leaks().filter("doc_id = 2").first().tiles
    assert list(map(tuple, reordered_tiles)) == [(12, 0, 8), (0, 9, 6), (6, 16, 6)]
    assert collect_row_counts(contamination.remove_from(docs)) == collect_row_counts(
        documents(spark, clean)
    )


def test_finds_all_leaks_with_saturated_bitmap_and_common_phrases(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_WORDS", 1)
    prefix = item("which", 0, 8)
    benchmark = [(n, f"{prefix} {item(f'q{n}x', 0, 16)}") for n in range(30)]
    benchmark.append((99, f"{prefix} {item('z', 0, 8)}"))
    rows = [
        (1, f"{prose(1)} {prefix}"),
        (2, f"{item('q5x', 3, 7)} then {prefix}"),
        (3, prose(3)),
    ]
    contamination = Contamination.find(
        documents(spark, rows), table(spark, benchmark, ITEMS_SCHEMA)
    )
    expected = [(1, 99, 0.5), (2, 99, 0.5), (2, 5, 0.5)]
    assert collect_row_counts(
        contamination.leaks(), "doc_id", "item_id", "coverage"
    ) == Counter(expected)


def test_page_containing_entire_benchmark_leaks_every_item(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BATCH_WORDS", 25_000)
    benchmark = [(n, item(f"q{n}x")) for n in range(3000)]
    page = documents(spark, [(1, " ".join(text for _, text in benchmark))])
    leaks = Contamination.find(page, table(spark, benchmark, ITEMS_SCHEMA)).leaks()
    tiles = leaks.selectExpr("item_id", "inline(tiles)")
    assert collect_row_counts(tiles) == Counter((n, 0, 20 * n, 20) for n in range(3000))


def test_empty_benchmark_reports_no_contamination(spark):
    contamination = Contamination.find(
        documents(spark, [(1, prose(1))]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_row_counts(contamination.report()) == Counter(
        [(1, False, 0, None, 0)]
    )


def brute_force_leaks(
    rows: list[tuple], benchmark: list[tuple], min_match: int
) -> list[tuple]:
    leaks = []
    for doc_id, text in rows:
        for item_id, question in set(benchmark):
            words = question.split()
            tiles = brute_force_tiles(words, text.split(), min_match)
            n_covered = sum(length for *_, length in tiles)
            if tiles and 2 * n_covered >= len(words):
                leaks.append((doc_id, item_id, n_covered / len(words), tuple(tiles)))
    return leaks


@pytest.mark.parametrize("min_match", [2, 4])
def test_leaks_for_items_with_shared_prompts_match_brute_force(spark, min_match):
    rng = random.Random(min_match)
    prompts = [item("p", 0, 9), item("p", 0, 5), item("q", 0, 6), ""]

    def make_filler(max_words: int) -> str:
        return " ".join(
            rng.choices("abcdefg"[: 14 // min_match], k=rng.randint(0, max_words))
        )

    def make_question() -> str:
        return f"{make_filler(2)} {rng.choice(prompts)} {make_filler(12)} {rng.choice(prompts[2:])}"

    benchmark = [(rng.choice([None, *range(60)]), make_question()) for _ in range(120)]
    suffixes = [text[rng.randint(0, 60) :] for _, text in benchmark[:60]]
    rows = [(n, f"{make_question()} {suffix}") for n, suffix in enumerate(suffixes)]
    rows += [(60, ""), (61, prompts[0]), (62, f"{prompts[2]} {prompts[0]}")]
    expected = brute_force_leaks(rows, benchmark, min_match)

    docs = documents(spark, rows)
    contamination = Contamination.find(
        docs, table(spark, benchmark, ITEMS_SCHEMA), min_match
    )
    assert not contamination.matches.filter("n_items > 1").isEmpty()
    leaks = [
        (*row[:3], tuple(map(tuple, row.tiles)))
        for row in contamination.leaks().collect()
    ]
    assert Counter(leaks) == Counter(expected)

    def build_report_row(doc_id: int) -> tuple:
        doc_leaks = [leak[1:3] for leak in expected if leak[0] == doc_id]
        doc_leaks.sort(key=lambda leak: (-leak[1], leak[0] is not None, leak[0]))
        return (
            doc_id,
            bool(doc_leaks),
            len(doc_leaks),
            *(doc_leaks[0] if doc_leaks else (None, 0)),
        )

    report = [build_report_row(doc_id) for doc_id, _ in rows]
    assert collect_row_counts(contamination.report()) == Counter(report)
    assert collect_row_counts(contamination.remove_from(docs), "doc_id") == Counter(
        r[:1] for r in report if not r[1]
    )


def test_shared_prompt_is_tiled_once_per_document(spark, monkeypatch):
    n = 400
    prompt = item("p", 0, 10)
    candidate_counts = []
    original_tiled = decontamination._tiled

    def tiled_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_tiled(candidates, *args)

    monkeypatch.setattr(decontamination, "_tiled", tiled_spy)
    benchmark = [(k, f"{prompt} {item(f'q{k}x', 0, 10)}") for k in range(n)]
    rows = [(k, f"{prompt} and {item(f'q{k}x', 2, 7)}") for k in range(n)]
    contamination = Contamination.find(
        documents(spark, rows), table(spark, benchmark, ITEMS_SCHEMA)
    )
    assert collect_row_counts(contamination.report()) == Counter(
        (k, True, n, k, 0.75) for k in range(n)
    )
    assert candidate_counts == [2 * n]
    assert contamination.matches.count() < 3 * n
