"""SimHash fingerprinting and exact search within a Hamming radius.

For each of the 64 bits, every distinct word in a text adds its weight if that bit is set in its
hash and subtracts it otherwise (Charikar, 2002). Texts that share most of their weighted words
agree on most bits. The search follows Manku et al. (2007): when the bits are split into blocks, a
matching pair differs in at most ``radius`` blocks, so one hash table per combination of the
remaining blocks finds every pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, count, explode, lit, xxhash64

from earshot.llm import tiles
from earshot.llm.words import (
    HASH_BITS,
    HashedTerms,
    tokenize_words,
    count_terms,
    map_texts,
    mix,
)
from earshot.sources.workspace import materialize

FINGERPRINT_BITS = 64
LENGTH_BITS = 4
# Add blocks until the expected random collisions per fingerprint, across all tables, are at most
# this value, or until MAX_TABLES would be exceeded. The search is exact in either case.
EXPECTED_RANDOM_COLLISIONS = 0.25
MAX_TABLES = 64

_BYTE_SIGNS = 2.0 * ((np.arange(256)[:, None] >> np.arange(8)) & 1) - 1


def fingerprint(text: Column | str) -> Column:
    """Return the 64-bit SimHash of the full text, or 0 if the text is null or has no words.

    Case and punctuation are ignored. A word's weight grows with the logarithm of its count and
    with its length, a proxy for rarity. A fingerprint therefore depends only on its own text and
    is comparable across corpora and runs.
    """
    return map_texts(text, fingerprint_chunk, "bigint")


def fingerprint_chunk(texts: pa.Array) -> pa.Array:
    """Compute the fingerprints of one chunk. Weights are integer-valued, so the sums are exact."""
    words = tokenize_words(texts)
    max_length = (1 << LENGTH_BITS) - 1
    lengths = np.minimum(words.lengths, max_length).view(np.uint64)
    tagged_hashes = (lengths << (FINGERPRINT_BITS - LENGTH_BITS)) | (
        words.hashes >> LENGTH_BITS
    )
    terms, counts = count_terms(HashedTerms(words.rows, tagged_hashes))
    weights = (terms.hashes >> (HASH_BITS - LENGTH_BITS)) ** 2.0 * np.frexp(counts)[1]

    hash_bytes = mix(terms.hashes).astype("<u8").view(np.uint8).reshape(-1, 8)
    bit_sums = [
        np.bincount(256 * terms.rows + byte, weights, 256 * len(texts)).reshape(-1, 256)
        @ _BYTE_SIGNS
        for byte in hash_bytes.T
    ]
    return pa.array(np.packbits(np.hstack(bit_sums) > 0, bitorder="little").view("<i8"))


def simhash_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - bit_count(a.bitwiseXOR(b)) / FINGERPRINT_BITS


def build_table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return one bitmask per hash table, selecting the blocks that form its key."""
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1}")

    def estimate_collisions(n_blocks: int) -> float:
        key_bits = FINGERPRINT_BITS * (n_blocks - radius) / n_blocks
        return math.comb(n_blocks, radius) * n_fingerprints / 2**key_bits

    n_blocks = radius + 1
    while (
        estimate_collisions(n_blocks) > EXPECTED_RANDOM_COLLISIONS
        and math.comb(n_blocks + 1, radius) <= MAX_TABLES
    ):
        n_blocks += 1
    boundaries = [
        1 << (FINGERPRINT_BITS * block // n_blocks) for block in range(n_blocks + 1)
    ]
    block_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    return [
        sum(key_blocks) for key_blocks in combinations(block_masks, n_blocks - radius)
    ]


@dataclass(frozen=True)
class HammingJoin:
    """A Hamming distance self-join on fingerprints, producing clusters or near-duplicate pairs.

    Identical fingerprints are deduplicated before the search and always share a cluster. A row
    with a null fingerprint or id matches nothing. Rows with the same id count as one document.
    The radius is inclusive. Other columns are ignored, and empty input gives empty results.

    Attributes:
        fingerprints: the input rows with their ``representative``, the smallest id that has the
            same fingerprint.
    """

    radius: int
    fingerprints: DataFrame
    members: DataFrame
    distinct: DataFrame

    @classmethod
    def of(cls, fingerprints: DataFrame, radius: int = 3) -> HammingJoin:
        """Build candidate buckets from ``doc_id`` and ``fingerprint``. Reads the input twice."""
        docs = fingerprints.selectExpr("bigint(doc_id) AS doc_id", "fingerprint")
        docs = tiles.with_representatives(docs, "fingerprint")
        distinct = docs.filter(
            "doc_id = representative AND fingerprint IS NOT NULL"
        ).selectExpr("doc_id AS node", "fingerprint AS payload", "8 AS n_bytes")
        masks = (
            np.array(build_table_masks(radius, distinct.count()), np.uint64)
            .view(int)
            .tolist()
        )
        keys = [xxhash64(lit(mask), col("payload").bitwiseAND(mask)) for mask in masks]
        entries = distinct.select("node", explode(array(*keys)).alias("key"))
        buckets = entries.groupBy("key").agg(
            F.min("node").alias("bucket"), count("*").alias("n")
        )
        candidates = entries.join(materialize(buckets.filter("n > 1")), "key").select(
            "bucket", "node"
        )
        return cls(radius, docs, tiles.merge_buckets(candidates), distinct)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``class_id`` (its component's min id) per row."""
        edges = tiles.find_spanning_links(
            self.members, self.distinct, _make_hamming_matcher(self.radius)
        )
        return tiles.with_component_ids(self.fingerprints, edges, "class_id").drop(
            "representative"
        )

    def pairs(self) -> DataFrame:
        """Return matching representatives as ``doc_id``, a larger ``other_id`` and ``distance``."""
        pairs = tiles.find_matching_pairs(
            self.members, self.distinct, _make_hamming_matcher(self.radius)
        )
        return pairs.selectExpr(
            "low AS doc_id", "high AS other_id", "int(measure) AS distance"
        )


def _make_hamming_matcher(radius: int) -> tiles.Matcher:
    def matcher(payloads: pa.Array) -> tiles.MatchFinder:
        fingerprints = payloads.to_numpy().view(np.uint64)

        def find_matches(
            row: int, candidates: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            distances = np.bitwise_count(fingerprints[candidates] ^ fingerprints[row])
            return candidates[distances <= radius], distances[distances <= radius]

        return find_matches

    return matcher
