"""Exact frequent-phrase counting with a distributed word-level suffix tree.

The tree is partitioned vertically (Mansour, Allam, Skiadopoulos and Kalnis, 2011). Suffixes are
first partitioned by their first word. If a prefix has more suffixes than a task can hold, it is
extended by one word and recounted. The prefixes are then bin-packed into *groups* that fit the
budget, each suffix is shuffled to its group once, and every group builds its subtrees
independently. Suffixes are truncated to the maximum phrase length.

Hashes are used only for routing. The trees compare the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from earshot.llm.counting import count_slots
from earshot.llm.spelling import to_binary_array
from earshot.llm.words import (
    chunk_rows,
    hash_byte_runs,
    mix,
    sizes_to_offsets,
    concat_ranges,
    utf8_bytes,
)
from earshot.session import PickledByValue, get_shuffle_partitions

# Segment delimiters, which a phrase cannot span, and plain word separators.
PIECE_ENDS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"

# A task needs about 200 bytes per suffix. Groups shrink as far as the minimum to use idle cores.
GROUP_SUFFIXES = 1_500_000
MIN_GROUP_SUFFIXES = 50_000
# Prefixes are counted and assigned by hash slot, with SLOTS_PER_GROUP slots per full group.
# MAX_SLOTS caps the slots per prefix length, which bounds the data collected and broadcast.
SLOTS_PER_GROUP = 64
MAX_SLOTS = 1 << 23
BYTES_PER_WORD = 6
# Identical suffixes within a chunk of this size are pre-aggregated into one leaf before the shuffle.
PARCEL_BYTES = 1 << 21

PARCELS = "group int, lang string, suffixes binary, totals binary"
NODES = "lang string, phrase string, n_words int, n bigint"

_WORD, _BLANK, _PIECE_END = range(3)
_BYTE_KINDS = np.full(256, _WORD, np.uint8)
_BYTE_KINDS[list(BLANKS)], _BYTE_KINDS[list(PIECE_ENDS)] = _BLANK, _PIECE_END


class Suffixes:
    """The suffixes of a chunk of texts, one per word, truncated at segment boundaries.

    Attributes:
        rows, lengths: each suffix's source row index and length in words.
    """

    def __init__(self, chunk: pa.RecordBatch, max_words: int):
        self._data, offsets = utf8_bytes(pc.ascii_lower(chunk["text"]))
        byte_kinds = _BYTE_KINDS.take(self._data)
        self._inside = byte_kinds == _WORD
        self._words = hash_byte_runs(self._data, self._inside, offsets, offsets)
        self.rows, n = self._words.rows, len(self._words.rows)
        self._roots = chunk["root"].to_numpy().view(np.uint64)

        is_segment_start = np.zeros(n + 1, bool)
        for ends in (np.flatnonzero(byte_kinds == _PIECE_END), offsets):
            is_segment_start[np.searchsorted(self._words.starts, ends)] = True
        bounds = np.flatnonzero(is_segment_start)
        self.lengths = np.minimum(
            np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n), max_words
        )

    def prefix_hashes(self, indices: np.ndarray, n_words: int) -> np.ndarray:
        """Hash the language and first ``n_words`` words of the suffixes at ``indices``."""
        hashes = self._roots[self.rows[indices]]
        lengths = self.lengths[indices]
        for pos in range(n_words):
            word_hashes = self._words.hashes.take(indices + pos, mode="clip")
            hashes = mix(hashes + np.where(pos < lengths, word_hashes, np.uint64(0)))
        return hashes

    def spelt_out(self) -> pa.Array:
        """Return the text of each suffix, with words joined by single spaces."""
        words = to_binary_array(
            self._data[self._inside], sizes_to_offsets(self._words.lengths)
        )
        return _join_words(words, np.arange(len(words)), self.lengths, " ")


class PrefixLevel(NamedTuple):
    """The hash slots for one prefix length.

    Attributes:
        offsets: the start offset of the child slots of each slot in the previous level.
        groups: each slot's group, or -1 if it exceeds the budget and its prefixes are extended.
    """

    offsets: np.ndarray
    groups: np.ndarray


@dataclass(frozen=True)
class VerticalPartition:
    """An assignment of subtrees to groups; ``loads`` holds the suffix count of each group."""

    max_words: int
    levels: tuple[PrefixLevel, ...] = ()
    loads: tuple[int, ...] = ()

    @classmethod
    def plan(cls, texts: DataFrame, max_words: int, budget: int) -> VerticalPartition:
        """Count prefixes of increasing length, one scan per length, until groups fit ``budget``.

        Only identical suffixes cannot be split, and those are pre-aggregated before the shuffle.
        The budget is raised if the corpus would need more groups than the slot limit allows.
        """
        n_words = (
            texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) / BYTES_PER_WORD
        target_size = max(
            n_words / get_shuffle_partitions(texts.sparkSession), MIN_GROUP_SUFFIXES
        )
        budget = math.ceil(max(min(budget, target_size), 2 * n_words / MAX_SLOTS))
        partition = cls(max_words)
        unassigned = np.array([math.ceil(n_words)])
        while unassigned.any():
            free_slots = MAX_SLOTS - np.count_nonzero(unassigned)
            slots_per_suffix = min(
                SLOTS_PER_GROUP / budget, free_slots / unassigned.sum()
            )
            offsets = sizes_to_offsets(
                (unassigned * slots_per_suffix).astype(int) + (unassigned > 0)
            )
            counts = partition._count_next_level(texts, offsets)
            is_assigned = (counts <= budget) | (len(partition.levels) + 1 == max_words)
            bins, loads = _pack_bins(np.where(is_assigned, counts, 0), budget)
            level = PrefixLevel(
                offsets, np.where(is_assigned, len(partition.loads) + bins, -1)
            )
            partition = cls(
                max_words, (*partition.levels, level), (*partition.loads, *loads)
            )
            unassigned = np.where(is_assigned, 0, counts)
        return partition

    def route(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group, and the last-level slots of any unassigned suffixes."""
        pending = np.arange(len(suffixes.rows))
        groups = np.full(len(pending), -1, np.int32)
        slots = np.zeros_like(pending)
        for n_words, level in enumerate(self.levels, 1):
            starts = level.offsets[slots]
            hashes = (suffixes.prefix_hashes(pending, n_words) >> 32).view(np.int64)
            slots = starts + (hashes * (level.offsets[slots + 1] - starts) >> 32)
            groups[pending] = slot_groups = level.groups[slots]
            pending = pending[slot_groups < 0]
            slots = slots[slot_groups < 0]
        return groups, slots

    def root_depth(self, group: int) -> int:
        """Return a group's prefix length in words."""
        return next(
            n for n, level in enumerate(self.levels, 1) if group <= level.groups.max()
        )

    def _count_next_level(self, texts: DataFrame, offsets: np.ndarray) -> np.ndarray:
        unassigned_level = PrefixLevel(offsets, np.full(offsets[-1], -1, np.int32))
        trial_plan = replace(self, levels=(*self.levels, unassigned_level))
        broadcast_plan = texts.sparkSession.sparkContext.broadcast(
            PickledByValue(trial_plan)
        )

        def compute_slots(chunk: pa.RecordBatch) -> np.ndarray:
            return broadcast_plan.value.route(
                Suffixes(chunk, broadcast_plan.value.max_words)
            )[1]

        counts = count_slots(texts.drop("lang"), compute_slots, int(offsets[-1]))
        broadcast_plan.unpersist()
        return counts


def count_phrases(
    texts: DataFrame, max_words: int, min_count: int, budget: int = GROUP_SUFFIXES
) -> DataFrame:
    """Count phrases of up to ``max_words`` that occur at least ``min_count`` times in a language.

    ``texts`` must have non-null ``lang`` and ``text`` columns. Returns ``lang``, ``phrase``,
    ``n_words`` and the count ``n``. The empty phrase (the tree's root) holds the total word count.
    """
    texts = texts.select("lang", "text", xxhash64("lang").alias("root"))
    partition = VerticalPartition.plan(texts, max_words, budget)
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(
        PickledByValue(partition)
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_rows(batch["text"], PARCEL_BYTES):
                yield from _serialize_suffixes(
                    batch[rows], broadcast_plan.value
                ).to_batches()

    def build_group_subtrees(key: tuple, parcels: pa.Table) -> pa.Table:
        root_depth = broadcast_plan.value.root_depth(key[0].as_py())
        return pa.concat_tables(_build_subtrees(parcels, root_depth, min_count))

    return (
        texts.mapInArrow(serialize_batches, PARCELS)
        .repartitionById(max(len(partition.loads), 1), "group")
        .groupBy("group")
        .applyInArrow(build_group_subtrees, NODES)
        .groupBy("lang", "phrase", "n_words")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= min_count)
    )


def _pack_bins(sizes: np.ndarray, budget: int) -> tuple[np.ndarray, list[int]]:
    """Fill each bin with the largest item left, then the smallest; return assignments and loads."""
    order = np.argsort(sizes, kind="stable")
    offsets = sizes_to_offsets(sizes[order])
    bins = np.zeros(len(sizes), np.int32)
    loads = []
    low = np.count_nonzero(sizes == 0)
    high = len(sizes) - 1
    while low <= high:
        largest = sizes[order[high]]
        end = np.clip(
            np.searchsorted(offsets, offsets[low] + budget - largest, "right") - 1,
            low,
            high,
        )
        bins[order[low:end]] = bins[order[high]] = len(loads)
        loads.append(int(largest + offsets[end] - offsets[low]))
        low, high = end, high - 1
    return bins, loads


def _serialize_suffixes(
    chunk: pa.RecordBatch, partition: VerticalPartition
) -> pa.Table:
    """Compress a chunk's distinct suffixes (one per line) and their counts by group and language."""
    suffixes = Suffixes(chunk, partition.max_words)
    langs = chunk["lang"].dictionary_encode()
    groups, _ = partition.route(suffixes)
    routing_keys = (
        groups * np.int64(len(langs.dictionary))
        + langs.indices.to_numpy()[suffixes.rows]
    )
    leaves = (
        pa.table(
            {"address": routing_keys, "suffix": suffixes.spelt_out().cast(pa.binary())}
        )
        .group_by(["address", "suffix"], use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by("address")
    )
    routing_keys, starts, sizes = np.unique(
        leaves["address"], return_index=True, return_counts=True
    )
    lines = _join_words(leaves["suffix"].combine_chunks(), starts, sizes, "\n")
    leaf_counts = np.split(leaves["count_all"].to_numpy().astype(np.int32), starts)[1:]
    groups, lang_indices = np.divmod(routing_keys, len(langs.dictionary))
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.table(
        {
            "group": groups.astype(np.int32),
            "lang": langs.dictionary.take(lang_indices),
            "suffixes": pa.array(map(compress, lines.to_pylist()), pa.binary()),
            "totals": pa.array(map(compress, leaf_counts), pa.binary()),
        }
    )


def _build_subtrees(
    parcels: pa.Table, root_depth: int, min_count: int
) -> Iterator[pa.Table]:
    """Yield one group's subtree nodes breadth-first, each with the sum of its leaf counts.

    Counts are complete at ``root_depth`` and deeper, so nodes under ``min_count`` are pruned there.
    Shallower nodes also have leaves in other groups and are emitted with this group's partial count.
    """
    words, starts, lengths, langs, leaf_counts = _deserialize_suffixes(parcels)
    word_ids = words.indices.to_numpy()
    leaves = np.arange(len(starts))
    node_keys = langs.indices
    depth = 0
    while len(leaves):
        nodes = pc.dictionary_encode(node_keys).indices.to_numpy().astype(np.int64)
        counts, sample_leaves = np.zeros((2, nodes.max() + 1), np.int64)
        np.add.at(counts, nodes, leaf_counts[leaves])
        sample_leaves[nodes] = leaves
        keep_mask = (counts >= min_count) | (depth < root_depth)
        sample_leaves = sample_leaves[keep_mask]
        depths = np.full(len(sample_leaves), depth, np.int32)
        phrases = pc.ascii_rtrim(
            _join_words(words, starts[sample_leaves], depths, "").cast("string"), " "
        )
        lang = langs.take(sample_leaves).dictionary_decode()
        yield pa.table(
            {"lang": lang, "phrase": phrases, "n_words": depths, "n": counts[keep_mask]}
        )

        can_extend = keep_mask[nodes] & (lengths[leaves] > depth)
        leaves = leaves[can_extend]
        node_keys = (
            nodes[can_extend] * len(words.dictionary) + word_ids[starts[leaves] + depth]
        )
        depth += 1


def _deserialize_suffixes(
    parcels: pa.Table,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Return all words (space-terminated) and each leaf's start, length, language and count."""
    decompress = zstandard.ZstdDecompressor().decompress
    leaf_counts = [
        np.frombuffer(decompress(blob.as_py()), np.int32) for blob in parcels["totals"]
    ]
    source_rows = np.repeat(
        np.arange(len(leaf_counts)), [len(counts) for counts in leaf_counts]
    )
    langs = parcels["lang"].combine_chunks().dictionary_encode().take(source_rows)

    lines = bytearray()
    for blob in parcels["suffixes"]:
        lines += decompress(blob.as_py()) + b"\n"
    data = np.frombuffer(lines, np.uint8)
    separator_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    bounds = np.append(0, np.flatnonzero(data[separator_offsets] == ord("\n")) + 1)
    data[separator_offsets] = ord(" ")
    words = to_binary_array(
        data, np.append(0, separator_offsets + 1)
    ).dictionary_encode()
    return (
        words,
        bounds[:-1],
        np.diff(bounds),
        langs,
        np.concatenate(leaf_counts, dtype=np.int64),
    )


def _join_words(
    words: pa.Array, starts: np.ndarray, sizes: np.ndarray, separator: str
) -> pa.Array:
    """Join each range of words, given by ``starts`` and ``sizes``, into one string."""
    selected_words = words.take(concat_ranges(starts, sizes)).cast(pa.large_binary())
    word_lists = pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), selected_words)
    return pc.binary_join(word_lists, pa.scalar(separator, pa.large_binary()))
