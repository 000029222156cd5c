"""Greedy string tiling of two token sequences with rolling Karp-Rabin hashes (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003

Tokens = list[int | None]


class Tile(NamedTuple):
    """A run of ``length`` tokens common to both sequences, with its start offset in each."""

    item_start: int
    doc_start: int
    length: int


def find_greedy_tiles(
    item: Sequence[int], doc: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked common run, down to ``min_match``.

    Each token belongs to at most one tile. Tiles may appear in any order, so a passage matches even
    if its sentences were reordered. Ties are broken by the earliest position in ``doc``, then in
    ``item``. ``None`` never matches.
    """
    item, doc = list(item), list(doc)
    tiles: list[Tile] = []
    max_length = min(_longest_unmarked_run(item), _longest_unmarked_run(doc))
    while length := _longest_match_length(item, doc, min_match, max_length):
        for tile in _iter_matches(item, doc, length):
            item[tile.item_start : tile.item_start + length] = [None] * length
            doc[tile.doc_start : tile.doc_start + length] = [None] * length
            tiles.append(tile)
        max_length = min(
            length - 1, _longest_unmarked_run(item), _longest_unmarked_run(doc)
        )
    return tiles


def tile_items(
    items: Iterable[Tokens], doc: Tokens, min_match: int
) -> Iterator[list[Tile]]:
    """Run :func:`find_greedy_tiles` for each item against one document, indexing it only once.

    Tiles consist of windows common to both sides, so the document is first filtered to those.
    """
    starts_by_hash = _build_window_index(doc, min_match)
    for item in items:
        starts = (
            start
            for key in _build_window_index(item, min_match)
            for start in starts_by_hash.get(key, ())
        )
        shared_positions = {
            start + offset for start in starts for offset in range(min_match)
        }
        # Keep the position after each shared run as a separator.
        positions = sorted(shared_positions | {pos + 1 for pos in shared_positions})
        filtered_doc = [
            doc[pos] if pos in shared_positions else None for pos in positions
        ]
        tiles = find_greedy_tiles(item, filtered_doc, min_match)
        yield [tile._replace(doc_start=positions[tile.doc_start]) for tile in tiles]


def _longest_match_length(
    item: Tokens, doc: Tokens, min_length: int, max_length: int
) -> int:
    """Binary search the bounds for the length of the longest common unmarked run; 0 if none."""
    longest, length = 0, max_length
    while min_length <= max_length:
        if any(_iter_matches(item, doc, length)):
            longest, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return longest


def _iter_matches(item: Tokens, doc: Tokens, length: int) -> Iterator[Tile]:
    """Yield common runs of ``length`` tokens, skipping any the caller marks during iteration."""
    starts_by_hash = _build_window_index(item, length)
    for doc_start, rolling_hash in _iter_window_hashes(doc.copy(), length):
        starts = starts_by_hash.get(rolling_hash)
        if not starts or doc[doc_start] is None:
            continue
        # Equal-length tiles cannot nest, so checking the endpoints is enough to detect overlap.
        starts[:] = [
            pos for pos in starts if None not in (item[pos], item[pos + length - 1])
        ]
        window = doc[doc_start : doc_start + length]
        item_start = next(
            (pos for pos in starts if item[pos : pos + length] == window), None
        )
        if item_start is not None:
            yield Tile(item_start, doc_start, length)


def _build_window_index(tokens: Tokens, length: int) -> dict[int, list[int]]:
    """Map the hash of each window of ``length`` unmarked tokens to its start offsets."""
    starts_by_hash = defaultdict(list)
    for start, rolling_hash in _iter_window_hashes(tokens, length):
        starts_by_hash[rolling_hash].append(start)
    return starts_by_hash


def _iter_window_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and Karp-Rabin hash of each window of ``length`` unmarked tokens."""
    leading_power = pow(_HASH_BASE, length, _HASH_MODULUS)
    rolling_hash = run_length = 0
    for pos, token in enumerate(tokens):
        if token is None:
            rolling_hash = run_length = 0
            continue
        run_length += 1
        outgoing = tokens[pos - length] if run_length > length else 0
        rolling_hash = (
            rolling_hash * _HASH_BASE + token - outgoing * leading_power
        ) % _HASH_MODULUS
        if run_length >= length:
            yield pos + 1 - length, rolling_hash


def _longest_unmarked_run(tokens: Tokens) -> int:
    boundaries = [
        -1,
        *(pos for pos, token in enumerate(tokens) if token is None),
        len(tokens),
    ]
    return max(right - left for left, right in zip(boundaries, boundaries[1:])) - 1
