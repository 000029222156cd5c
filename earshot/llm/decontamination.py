"""Detect documents that contain benchmark test items, including edited or reordered copies.

A *seed* is an n-gram of ``min_match`` words. A single scan reduces each document to its *excerpt*:
the words in seeds that pass a fixed-size bitmap filter of the benchmark's seeds. Most documents
have no excerpt. Excerpts are joined to items on seed, and pairs with enough overlap are compared by
string tiling. No text is shuffled, duplicate excerpts are tiled once, and the benchmark can be any
size. A page that contains a whole benchmark is matched against bounded batches of items rather than
once per item. A prompt template shared by many items is tiled only once; see :mod:`benchmarks`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    floor,
    lead,
    min_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from earshot.llm.benchmarks import (
    BenchmarkPatterns,
    hash_with_nulls,
    covered_positions,
    group_values_by_row,
    tokenize_items,
)
from earshot.llm.sieve import anti_join_keys
from earshot.llm.string_tiling import Tile, tile_items
from earshot.llm.words import (
    tokenize_words,
    chunk_batches,
    hash_ngrams,
    row_offsets,
    sanitize_text,
)
from earshot.operators.bitmaps import build_bitmap
from earshot.operators.joins import join_dimensions
from earshot.sources.workspace import materialize

BITMAP_WORDS_PER_SEED = 16
MAX_BITMAP_WORDS = 1 << 22
# Approximate total words per batch of candidates. An excerpt is sent and indexed once per batch.
BATCH_WORDS = 1 << 17

_TILES = "array<struct<item_start: int, doc_start: int, length: int>>"


@dataclass(frozen=True)
class Contamination:
    """The result of searching a corpus for benchmark items.

    Matching ignores case and punctuation. An item has leaked into a document if tiles of at least
    ``min_match`` words cover at least a ``threshold`` fraction of its words. Each row is evaluated
    on its own text, even if its id is null or duplicated. Null and empty texts are clean, items
    shorter than ``min_match`` words are ignored, and duplicate items count once. Other columns are
    not read, and texts are never truncated. If the benchmark is empty, all rows are clean.

    Attributes:
        matches: per ``excerpt``, ranges of ``n_items`` leaked items that start at ``item`` and
            share the same ``tiles``. The first item in a range has the highest coverage.
    """

    rows: DataFrame
    items: DataFrame
    matches: DataFrame

    @classmethod
    def find(
        cls,
        docs: DataFrame,
        benchmark: DataFrame,
        min_match: int = 4,
        threshold: float = 0.5,
    ) -> Contamination:
        """Search ``docs`` for every item (``item_id``, ``text``) in ``benchmark``."""
        if min_match < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "tiles need a word, and the threshold must be above 0 and at most 1"
            )
        items = materialize(tokenize_items(benchmark, min_match, threshold))
        rows = materialize(_extract_excerpts(docs, items, min_match))
        excerpts = rows.filter("excerpt IS NOT NULL").select(
            "excerpt", "words", "seeds"
        )
        excerpts = materialize(excerpts.dropDuplicates(["excerpt"]))
        patterns = BenchmarkPatterns.of(items, min_match)
        tiled = _tiled(
            _find_candidates(excerpts, patterns.rows, min_match), excerpts, min_match
        )
        return cls(rows, patterns.items, materialize(_find_leaked_ranges(tiled)))

    def leaks(self) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``coverage`` and word ``tiles`` per row and leak."""

        def to_source_positions(tile: Column) -> Column:
            start = tile["item_start"]
            item_start = when(
                col("is_template"), col("template_places")[start]
            ).otherwise(start)
            doc_start = col("places")[tile["doc_start"]]
            return tile.withField("item_start", item_start).withField(
                "doc_start", doc_start
            )

        exploded_items = expr("explode(sequence(item, item + n_items - 1))")
        joined = self.rows.join(
            self._with_items(self.matches.withColumn("item", exploded_items)), "excerpt"
        )
        tiles = transform("tiles", to_source_positions).alias("tiles")
        return joined.select("doc_id", "item_id", "coverage", tiles)

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``n_items`` and the top matching item for each row.

        The top item has the highest ``coverage``, with ties broken by the smallest ``item_id``.
        Clean rows have a null ``item_id`` and a ``coverage`` of 0.
        """
        top_items = self._with_items(self.matches.drop("tiles"))
        excerpt_stats = top_items.groupBy("excerpt").agg(
            F.sum("n_items").alias("n_items"),
            min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
        candidate_rows = self.rows.filter("excerpt IS NOT NULL")
        candidate_rows = candidate_rows.join(
            materialize(excerpt_stats), "excerpt", "left"
        )
        unmatched_rows = self.rows.filter("excerpt IS NULL")
        return candidate_rows.unionByName(
            unmatched_rows, allowMissingColumns=True
        ).selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "item_id",
            "coalesce(coverage, 0) AS coverage",
        )

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated rows from the ``docs`` that were searched, keeping all columns."""
        contaminated_keys = (
            self.rows.join(self.matches, "excerpt", "left_semi")
            .select("row_key")
            .distinct()
        )
        return anti_join_keys(docs, _row_key(docs), materialize(contaminated_keys))

    def _with_items(self, matches: DataFrame) -> DataFrame:
        joined = join_dimensions(matches, {"item": self.items}, "inner")
        return joined.withColumn("coverage", col("covered") / col("n_words"))


def _row_key(docs: DataFrame) -> Column:
    return xxhash64(docs["doc_id"], docs["text"])


def _extract_excerpts(docs: DataFrame, items: DataFrame, min_match: int) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key`` and excerpt ``words``, ``places`` and ``seeds``.

    A null word marks each gap. ``excerpt`` is a hash of the words, or null if there are none.
    """
    n_seeds, min_required_words = items.selectExpr(
        "coalesce(sum(size(seeds)), 0)", "coalesce(min(needed), 1)"
    ).first()
    n_bitmap_words = min(
        1 << (BITMAP_WORDS_PER_SEED * n_seeds).bit_length(), MAX_BITMAP_WORDS
    )
    sparse_bitmap = build_bitmap(
        items.select(explode("seeds")), n_bitmap_words
    ).toArrow()
    bitmap = np.zeros(n_bitmap_words, np.int64)
    bitmap[sparse_bitmap["word"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(bitmap)

    def extract_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_words(chunk["text"])
        rows, seeds = hash_ngrams(words, range(min_match))
        seeds = seeds.view(int)
        hits = np.flatnonzero(
            (bitmap_bc.value[(seeds >> 6) & (n_bitmap_words - 1)] >> (seeds & 63)) & 1
        )
        has_enough_hits = (
            np.bincount(rows[hits], minlength=len(chunk)) * min_match
            >= min_required_words
        )
        hits = hits[has_enough_hits[rows[hits]]]

        word_offsets = row_offsets(words.rows, len(chunk))
        starts = hits + (word_offsets - row_offsets(rows, len(chunk)))[rows[hits]]
        word_indices = np.unique(starts[:, None] + np.arange(min_match))
        gaps = (
            np.flatnonzero(
                (np.diff(word_indices) > 1) & (np.diff(words.rows[word_indices]) == 0)
            )
            + 1
        )
        is_gap = np.insert(np.zeros(len(word_indices), bool), gaps, True)
        word_indices = np.insert(word_indices, gaps, word_indices[gaps])
        word_rows = words.rows[word_indices]
        hashes = pa.array(words.hashes[word_indices].view(int), mask=is_gap)
        positions = (word_indices - word_offsets[word_rows]).astype(np.int32)
        columns = {
            "doc_id": chunk["doc_id"],
            "row_key": chunk["row_key"],
            "words": group_values_by_row(word_rows, hashes, len(chunk)),
            "places": group_values_by_row(word_rows, positions, len(chunk)),
            "seeds": group_values_by_row(rows[hits], seeds[hits], len(chunk)),
        }
        return pa.record_batch(columns)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(extract_chunk, chunk_batches(batches))

    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        _row_key(docs).alias("row_key"),
        sanitize_text("text").alias("text"),
    )
    schema = "doc_id long, row_key long, words array<long>, places array<int>, seeds array<long>"
    excerpt_hash = when(size("words") > 0, hash_with_nulls("words"))
    return keyed_docs.mapInArrow(extract_partition, schema).withColumn(
        "excerpt", excerpt_hash
    )


def _find_candidates(
    excerpts: DataFrame, patterns: DataFrame, min_match: int
) -> DataFrame:
    """Pair each ``excerpt`` with the patterns whose shared seeds could reach the threshold.

    An item's coverage bound also includes its ``granted`` words and the bound for its template.
    """
    pattern_cols = ["item", "is_template", "family", "needed", "granted"]
    seeds = patterns.selectExpr(*pattern_cols, "posexplode(seeds) AS (at, seed)")
    template_coverage = F.max(when(col("is_template"), col("covered")).otherwise(0))
    return (
        excerpts.selectExpr("excerpt", "explode(array_distinct(seeds)) AS seed")
        .join(seeds, "seed")
        .groupBy("excerpt", *pattern_cols)
        .agg(size(covered_positions(col("at"), min_match)).alias("covered"))
        .withColumn(
            "shared", template_coverage.over(Window.partitionBy("excerpt", "family"))
        )
        .filter("covered + granted + if(is_template, 0, shared) >= needed")
        .select("excerpt", "item", "is_template")
        .join(patterns.drop("seeds"), ["item", "is_template"])
    )


def _tiled(candidates: DataFrame, excerpts: DataFrame, min_match: int) -> DataFrame:
    """Tile each candidate, returning excerpt, item, is_template, family, steps and tiles."""
    tile_type = pa.struct([(name, "int32") for name in Tile._fields])

    @arrow_udf(f"array<{_TILES}>")
    def compute_tiles(item_batches: pa.Array, excerpt_words: pa.Array) -> pa.Array:
        pairs = zip(item_batches, excerpt_words)
        tiles = [
            list(tile_items(items.as_py(), doc.as_py(), min_match))
            for items, doc in pairs
        ]
        return pa.array(tiles, pa.list_(pa.list_(tile_type)))

    cumulative_words = F.sum(size("words")).over(
        Window.partitionBy("excerpt").orderBy("item")
    )
    pattern = struct("item", "is_template", "family", "steps", "words")
    batches = (
        candidates.withColumn("batch", floor(cumulative_words / BATCH_WORDS))
        .groupBy("excerpt", "batch")
        .agg(collect_list(pattern).alias("own"))
    )
    return (
        batches.join(excerpts.drop("seeds"), "excerpt")
        .withColumn("tiles", compute_tiles("own.words", "words"))
        .selectExpr("excerpt", "inline(arrays_zip(own, tiles))")
        .select("excerpt", "own.*", "tiles")
        .drop("words")
    )


def _find_leaked_ranges(tiled: DataFrame) -> DataFrame:
    """Return ranges of leaked items, excluding individually tiled items from template ranges."""
    family_window = Window.partitionBy("excerpt", "family").orderBy(
        desc("is_template"), "item"
    )
    template = when(col("is_template"), struct("end", "covered", "tiles"))
    item_range_sql = "item, if(is_template, 0, end - item), false, covered, tiles"
    template_range_sql = (
        "after, least(coalesce(t.end, after), next) - after, true, t.covered, t.tiles"
    )
    return (
        tiled.selectExpr(
            "*", "aggregate(tiles, 0, (total, tile) -> total + tile.length) covered"
        )
        .selectExpr(
            "*", "array_max(filter(steps, step -> step.needed <= covered).end) AS end"
        )
        .withColumns(
            {
                "t": first(template).over(family_window),
                "next": lead("item").over(family_window),
                "after": expr("if(is_template, item, item + 1)"),
            }
        )
        .selectExpr("excerpt", f"stack(2, {item_range_sql}, {template_range_sql})")
        .toDF("excerpt", "item", "n_items", "is_template", "covered", "tiles")
        .filter("n_items > 0")
    )
