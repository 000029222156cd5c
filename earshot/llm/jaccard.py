"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Sets are assigned to power-of-two *size bands*; similar sets always share a band.
3. Within a band, the hash range is split into partitions. Similar sets differ in few shingles, so
   they match exactly on one of their rarest partitions, which puts them in the same bucket.
4. Buckets are compared in tiles. Set sizes and then popcounts of hashed bitmaps give upper bounds
   on the overlap (Sandes et al., 2020), and only pairs that pass are intersected exactly.

No step introduces false negatives. Shingles are compared by 54-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from earshot.llm import tiles
from earshot.llm.counting import find_frequent_terms
from earshot.llm.sieve import semi_join_keys, anti_join_keys
from earshot.llm.tables import select_texts
from earshot.llm.words import (
    HASH_BITS,
    HashedTerms,
    tokenize_on_whitespace,
    chunk_batches,
    chunk_rows,
    count_terms,
    count_values,
    hash_ngrams,
    look_up,
    map_texts,
    mix,
    sizes_to_offsets,
    concat_ranges,
    row_offsets,
    segment_sums,
)
from earshot.sources.workspace import materialize

# A shingle is common if it occurs in this many documents within one corpus segment. Tracking common
# shingles keeps boilerplate out of the buckets; it affects performance but never the result.
COMMON_SHINGLE_MIN_COUNT = 3
SEGMENT_BYTES = 8 << 20
MAX_COMMON_SHINGLES = 1 << 20
# Weight of a rare shingle in its partition's rarity score. Common shingles get at most 1/16 of it.
RARE_WEIGHT = 1024
RARITY_BITS = 22

BITMAP_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: shingle sets with a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's set contains its distinct
    shingles of ``shingle_words`` words. A shorter text becomes a single shingle of all its words.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.01 <= self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be from 0.01 to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted shingle hashes, concatenated, and the size of each set."""
        chunk_sets = [self._chunk_sets(texts[rows]) for rows in chunk_rows(texts)]
        hashes, sizes = zip(*chunk_sets)
        return np.concatenate(hashes), np.concatenate(sizes)

    def matcher(self, texts: pa.Array) -> tiles.MatchFinder:
        """Build a matcher for one tile that filters by size and bitmap, then verifies exactly."""
        num, denom = self.ratio
        hashes, sizes = self.shingle_sets(texts)
        offsets = sizes_to_offsets(sizes)
        bitmaps = build_parity_bitmaps(hashes, sizes)

        def find_matches(row: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            def meets_threshold(overlaps: np.ndarray, others: np.ndarray) -> np.ndarray:
                return denom * overlaps >= num * (sizes[row] + sizes[others] - overlaps)

            others = others[
                meets_threshold(np.minimum(sizes[row], sizes[others]), others)
            ]
            others = others[
                meets_threshold(
                    overlap_upper_bounds(bitmaps, sizes, row, others), others
                )
            ]
            row_hashes = hashes[offsets[row] : offsets[row + 1]]
            hits, _ = look_up(
                row_hashes, hashes[concat_ranges(offsets[others], sizes[others])]
            )
            overlaps = np.diff(np.searchsorted(hits, sizes_to_offsets(sizes[others])))
            is_match = meets_threshold(overlaps, others) & (overlaps > 0)
            others, overlaps = others[is_match], overlaps[is_match]
            return others, overlaps / (sizes[row] + sizes[others] - overlaps)

        return find_matches

    def loners(self, members: DataFrame) -> DataFrame:
        """Return the nodes with so many unique shingles that no two of them can be similar.

        A shingle found in only one text of a group is a mismatch in every pair with that text. Two
        sets are dissimilar if each exceeds half the mismatch budget its remaining shingles allow.
        """
        num, denom = self.ratio

        def to_shingle_arrays(texts: pa.Array) -> pa.Array:
            hashes, sizes = self.shingle_sets(texts)
            return pa.ListArray.from_arrays(
                sizes_to_offsets(sizes).astype(np.int32), hashes.view(int)
            )

        sets = members.withColumn(
            "shingles", map_texts("payload", to_shingle_arrays, "array<bigint>")
        )
        text_counts = members.groupBy("group", "node").count()
        return (
            sets.selectExpr(
                "group", "node", "size(shingles) AS n", "explode(shingles) AS shingle"
            )
            .groupBy("group", "shingle")
            .agg(
                expr("count(*) AS holders"),
                expr("min(node) AS node"),
                expr("min(n) AS n"),
            )
            .filter("holders = 1")
            .groupBy("group", "node", "n")
            .agg(count("*").alias("n_own"))
            .filter(f"2 * {num} * n_own > {denom - num} * (n - n_own)")
            .join(text_counts.filter("count = 1"), ["group", "node"], "left_semi")
            .select("group", "node")
        )

    def _chunk_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = tokenize_on_whitespace(texts)
        n_words = np.diff(row_offsets(words.rows, len(texts)))
        shingles = [hash_ngrams(words, range(self.shingle_words))]
        for length in np.unique(
            n_words[(0 < n_words) & (n_words < self.shingle_words)]
        ):
            rows, hashes = hash_ngrams(words, range(length))
            is_whole_text = n_words[rows] == length
            shingles.append(HashedTerms(rows[is_whole_text], hashes[is_whole_text]))
        distinct, _ = count_terms(*shingles)
        return distinct.hashes, np.diff(row_offsets(distinct.rows, len(texts)))


@dataclass(frozen=True)
class JaccardJoin:
    """Near-duplicate candidates in a corpus, used to find connected components or similar pairs.

    Null texts and texts without words have empty sets and never match. Rows with a null id never
    match either. Rows that share an id count as one document, which matches on any of its texts.
    The threshold is inclusive. Only the ``doc_id`` and ``text`` columns are read, and empty input
    produces empty results.

    Attributes:
        sets: one row per input row, with ``doc_id``, ``n_shingles`` and ``representative``, the
            smallest id with the same shingle set.
    """

    similarity: SimilarityConfig
    sets: DataFrame
    members: DataFrame
    texts: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> JaccardJoin:
        """Find the candidates. Only their texts are shuffled; other rows shuffle a few hashes."""
        texts = select_texts(docs)
        summaries = materialize(_summarize_shingle_sets(texts, similarity))
        shingle_counts = summaries.selectExpr("inline(repeats)")
        common = find_frequent_terms(
            shingle_counts, COMMON_SHINGLE_MIN_COUNT, MAX_COMMON_SHINGLES
        )
        sets = tiles.with_representatives(summaries.drop("repeats"), "digest").drop(
            "digest"
        )

        nodes = sets.filter("doc_id = representative").selectExpr("doc_id AS node")
        entries = _build_bucket_entries(
            texts.filter("doc_id IS NOT NULL"), similarity, *common
        )
        members = tiles.merge_buckets(entries.join(nodes, "node", "left_semi"))
        candidates = semi_join_keys(
            texts, texts["doc_id"], members.select("node")
        ).distinct()
        payloads = candidates.selectExpr(
            "doc_id node", "text payload", "octet_length(text) n_bytes"
        )
        return cls(similarity, sets, members, materialize(payloads))

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (min reachable id)."""
        matcher = self.similarity.matcher
        prefilter = self.similarity.loners
        links = tiles.find_spanning_links(self.members, self.texts, matcher, prefilter)
        return tiles.with_component_ids(self.sets, links, "component_id").drop(
            "representative"
        )

    def pairs(self) -> DataFrame:
        """Return all similar representative pairs (``doc_id`` < ``other_id``) with ``jaccard``."""
        pairs = tiles.find_matching_pairs(
            self.members, self.texts, self.similarity.matcher
        )
        return pairs.toDF("doc_id", "other_id", "jaccard")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, keep the one whose text sorts first. Null-id rows are all kept.
    """
    components = (
        JaccardJoin.of(docs, similarity).components().filter("doc_id IS NOT NULL")
    )
    id_counts = components.groupBy("doc_id", "component_id").count()
    affected = materialize(id_counts.filter("doc_id != component_id OR count > 1"))
    duplicate_ids = affected.filter("doc_id = component_id").select("doc_id")
    unaffected = anti_join_keys(docs, docs["doc_id"], affected.select("doc_id"))
    if duplicate_ids.isEmpty():
        return unaffected
    row = struct("*")
    first_row = min_by(row, struct(isnull("text"), "text", to_json(row))).alias("row")
    duplicates = semi_join_keys(docs, docs["doc_id"], duplicate_ids)
    return unaffected.union(duplicates.groupBy("doc_id").agg(first_row).select("row.*"))


def build_parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, where each shingle flips the bit it hashes to."""
    n_words = int(sizes.mean()) * BITMAP_BITS_PER_SHINGLE // 64 + 1
    bitmaps = np.zeros(len(sizes) * n_words, np.uint64)
    word_idx = (
        np.repeat(np.arange(len(sizes)) * n_words, sizes)
        + (hashes >> 6).view(int) % n_words
    )
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (hashes & 63))
    return bitmaps.reshape(len(sizes), n_words)


def overlap_upper_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, row: int, others: np.ndarray
) -> np.ndarray:
    """Return upper bounds on set overlap. Each differing bit implies a shingle in only one set."""
    hamming_distances = np.bitwise_count(bitmaps[others] ^ bitmaps[row]).sum(
        axis=1, dtype=np.int64
    )
    return (sizes[row] + sizes[others] - hamming_distances) // 2


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return set sizes and 128-bit digests, plus each segment's common shingles in its first row."""

    def summarize_segment(segment: pa.RecordBatch) -> pa.RecordBatch:
        hashes, sizes = similarity.shingle_sets(segment["text"])
        halves = [
            segment_sums(values, sizes_to_offsets(sizes)).view(int)
            for values in (hashes, mix(hashes))
        ]
        digests = pa.StructArray.from_arrays(
            halves, ["a", "b"], mask=pa.array(sizes == 0)
        )
        terms, counts = count_values(hashes.view(int))
        is_common = counts >= COMMON_SHINGLE_MIN_COUNT
        repeats = pa.StructArray.from_arrays(
            [terms[is_common], counts[is_common]], ["term", "n"]
        )
        repeats_column = pa.ListArray.from_arrays(
            [0] + [len(repeats)] * len(sizes), repeats
        )
        columns = [segment["doc_id"], sizes, digests, repeats_column]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "repeats"])

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                summarize_segment(batch[rows])
                for rows in chunk_rows(batch["text"], SEGMENT_BYTES)
            )

    return texts.mapInArrow(
        summarize_batches,
        "doc_id bigint, n_shingles bigint, digest struct<a: bigint, b: bigint>, "
        "repeats array<struct<term: bigint, n: bigint>>",
    )


def _build_bucket_entries(
    texts: DataFrame,
    similarity: SimilarityConfig,
    common_hashes: np.ndarray,
    counts: np.ndarray,
) -> DataFrame:
    """Return ``bucket``, ``band`` and ``node`` rows, dropping keys unique to one document.

    A key with a rare shingle has few documents, so a window can check whether it is shared. A key
    with only common shingles may be hot, so it is salted to avoid skew and passed on unfiltered.
    """
    weights = RARE_WEIGHT // 16 - np.log2(counts).astype(np.int64)
    weight_lookup = texts.sparkSession.sparkContext.broadcast((common_hashes, weights))

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            hashes, sizes = similarity.shingle_sets(chunk["text"])
            rarities = np.full(len(hashes), RARE_WEIGHT)
            hits, lookup_indices = look_up(weight_lookup.value[0], hashes)
            rarities[hits] = weight_lookup.value[1][lookup_indices]
            for rows, keys in _generate_band_keys(hashes, sizes, rarities, similarity):
                yield pa.record_batch({"key": keys, "node": chunk["doc_id"].take(rows)})

    node_keys = texts.mapInArrow(generate_keys, "key bigint, node bigint")
    is_hot_key = expr("key & 64 != 0")
    band = expr("key & 63")
    key_window = Window.partitionBy("key", when(is_hot_key, col("node")))
    bucket_id = xxhash64(band, F.min("node").over(key_window))
    entries = node_keys.select(
        when(is_hot_key, col("key"))
        .when(count("*").over(key_window) > 1, bucket_id)
        .alias("bucket"),
        band.alias("band"),
        "node",
    )
    return entries.filter("bucket IS NOT NULL").distinct()


def _generate_band_keys(
    hashes: np.ndarray,
    sizes: np.ndarray,
    rarities: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a chunk's row indices and blocking keys per band, such that similar sets share a key.

    A set of n shingles differs from a similar one in at most d = n (1 - t) / t shingles, hence in
    at most d hash partitions. With partitions ordered by content alone, the first one on which the
    sets match is among the first d + 1 of both. A key's lowest six bits store the band, and the
    next bit flags a partition with no rare shingle.
    """
    num, denom = similarity.ratio
    offsets = sizes_to_offsets(sizes)
    first_bands = np.frexp(sizes)[1]
    last_bands = np.frexp(sizes * denom // num)[1]
    for step in range(int((last_bands - first_bands).max()) + 1):
        rows = np.flatnonzero((sizes > 0) & (first_bands + step <= last_bands))
        bands = first_bands[rows].astype(np.int64) + step
        n_keys = sizes[rows] * (denom - num) // num + 1
        n_parts = 2 * ((1 << bands) * (denom - num) // num) + 1
        part_offsets = sizes_to_offsets(n_parts)

        shingle_idx = concat_ranges(offsets[rows], sizes[rows])
        hash_prefixes = (hashes[shingle_idx] >> (HASH_BITS - 31)).view(int)
        part_ids = (hash_prefixes * np.repeat(n_parts, sizes[rows])) >> 31
        part_ids += np.repeat(part_offsets[:-1], sizes[rows])
        bounds = sizes_to_offsets(np.bincount(part_ids, minlength=part_offsets[-1]))
        part_hashes = segment_sums(hashes[shingle_idx], bounds)
        rarity = np.minimum(
            segment_sums(rarities[shingle_idx], bounds), (1 << RARITY_BITS) - 1
        )

        part_rows = np.repeat(np.arange(len(rows)), n_parts)
        ranks = ((part_rows + 1) << RARITY_BITS) - 1 - rarity
        order = np.sort(
            (ranks.view(np.uint64) << 32) | np.arange(len(ranks), dtype=np.uint64)
        )
        rarest = (order[concat_ranges(part_offsets[:-1], n_keys)] & 0xFFFFFFFF).view(
            int
        )
        positions = (rarest - part_offsets[part_rows[rarest]] + 1).view(np.uint64)
        tags = bands[part_rows[rarest]] + 64 * (rarity[rarest] < RARE_WEIGHT)
        yield rows[part_rows[rarest]], (
            mix(part_hashes[rarest] + mix(positions)) << 7
        ).view(int) | tags
