"""Preprocessing of benchmark items so that text shared by many items is matched only once.

A *seed* is an n-gram of ``min_match`` words, and a seed found in many items is a *common phrase*.
Common phrases are hot join keys that would pair many documents with many items. If they cannot
cover enough of an item on their own, their words are assumed to match (``granted``). Otherwise, as
with a long shared prompt, the item's most frequent seeds form its *template*, and items with the
same template form a *family*. A document that contains none of an item's other seeds has the same
matching spans (tiles) with the item as with the template, so matching the template is sufficient.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    first,
    flatten,
    greatest,
    isnotnull,
    lit,
    nvl2,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from earshot.llm.words import tokenize_words, hash_ngrams, map_texts, row_offsets
from earshot.operators.ranking import number_rows
from earshot.sources.workspace import materialize

# A seed that occurs in more than this many items is a common phrase.
COMMON_PHRASE_ITEMS = 8


@dataclass(frozen=True)
class BenchmarkPatterns:
    """The patterns that documents are matched against: one per item and one per template.

    Items are numbered by family and length, so the items leaked by a template match alone form a
    contiguous range.

    Attributes:
        items: one row per ``item``, with its ``item_id``, ``n_words`` and the word positions of
            its template (``template_places``).
        rows: one row per ``item`` and ``is_template``. Holds the ``family``, the ``words`` and the
            ``seeds`` used as join keys (both with nulls for excluded entries), the ``needed`` and
            ``granted`` word counts, and ``steps``. For each step, covering ``needed`` words leaks
            the items from this one up to ``end``. A template uses the number of its first item.
    """

    items: DataFrame
    rows: DataFrame

    @classmethod
    def of(cls, items: DataFrame, min_match: int) -> BenchmarkPatterns:
        """Build the patterns from the materialized output of :func:`tokenize_items`."""
        sort_cols = ["family", "n_words", "item_id", "key"]
        items = number_rows(_with_templates(items, min_match), sort_cols, "item")
        item_patterns = items.selectExpr(
            *(
                "item",
                "false AS is_template",
                "family",
                "words",
                "seeds",
                "needed",
                "granted",
            ),
            "array(struct(needed, item + 1 AS end)) AS steps",
        )
        patterns = materialize(
            item_patterns.unionByName(_build_template_patterns(items))
        )
        return cls(
            items.select("item", "item_id", "n_words", "template_places"), patterns
        )


def tokenize_items(benchmark: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """Return ``key``, ``item_id``, ``words``, ``seeds`` and ``needed`` word count per distinct item."""

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        terms = (words, hash_ngrams(words, range(min_match)))
        hash_lists = [
            group_values_by_row(t.rows, t.hashes.view(int), len(texts)) for t in terms
        ]
        return pa.StructArray.from_arrays(hash_lists, ["words", "seeds"])

    tokens = map_texts(
        "text", tokenize_batch, "struct<words: array<bigint>, seeds: array<bigint>>"
    )
    required_words = ceil(F.round(size("words") * threshold, 6))
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            xxhash64("item_id", "text").alias("key"), "item_id", tokens.alias("parts")
        )
        .select("key", "item_id", "parts.*")
        .withColumn("needed", greatest(required_words, lit(min_match)))
    )


def covered_positions(starts: Column, min_match: int) -> Column:
    """Aggregate the distinct word positions covered by an item's seeds that begin at ``starts``."""
    return array_distinct(
        flatten(collect_list(sequence(starts, starts + (min_match - 1))))
    )


def group_values_by_row(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.Array:
    """Group ``values`` into one list per row. The values must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        row_offsets(row_indices, n_rows).astype(np.int32), values
    )


def hash_with_nulls(words_col: str) -> Column:
    """Hash an array of words so that the positions of its nulls affect the result."""
    return xxhash64(transform(words_col, lambda word: coalesce(word, lit(0))))


def _with_templates(items: DataFrame, min_match: int) -> DataFrame:
    """Add template columns and null out seeds that need no join. Items without seeds are dropped.

    If an item's most frequent seed occurs in n items, its template consists of the seeds that occur
    in more than sqrt(n) items. This prevents an incidental phrase shared by a few items from
    splitting a large family.
    """
    seeds = items.selectExpr("key", "posexplode(seeds) AS (at, seed)")
    seed_counts = seeds.groupBy("seed").agg(count_distinct("key").alias("n_items"))
    item_stats = (
        seeds.join(
            seed_counts.filter(col("n_items") > COMMON_PHRASE_ITEMS), "seed", "left"
        )
        .groupBy("key")
        .agg(
            size(
                covered_positions(when(isnotnull("n_items"), col("at")), min_match)
            ).alias("n"),
            expr("sort_array(collect_list(struct(at, n_items))).n_items AS spreads"),
            expr("sqrt(max(n_items)) AS bar"),
        )
    )
    common_spans = f"transform(spreads, (s, at) -> if(s > bar, sequence(at, at + {min_match - 1}), NULL))"
    # Terminate each contiguous run of template words with a null.
    runs = "transform(kept, (at, i) -> if(get(kept, i + 1) = at + 1, array(at), array(at, NULL)))"
    is_full_ngram = f"forall(slice(template_places, i + 1, {min_match}), place -> place IS NOT NULL)"
    is_excluded = "s > if(kept IS NULL, 0, bar)"
    return (
        items.join(item_stats, "key")
        .selectExpr(
            "*",
            "if(n < needed, n, 0) AS granted",
            f"if(n < needed, NULL, array_distinct(flatten(array_compact({common_spans})))) AS kept",
        )
        .selectExpr("*", f"flatten({runs}) AS template_places")
        .selectExpr(
            *("key", "item_id", "words", "size(words) AS n_words", "needed", "granted"),
            f"zip_with(seeds, spreads, (seed, s) -> if({is_excluded}, NULL, seed)) AS seeds",
            "template_places",
            "transform(template_places, at -> words[at]) AS template_words",
            f"transform(template_places, (at, i) -> if({is_full_ngram}, seeds[at], NULL)) template_seeds",
        )
        .withColumn(
            "family", nvl2("template_words", hash_with_nulls("template_words"), "key")
        )
    )


def _build_template_patterns(items: DataFrame) -> DataFrame:
    """Build one pattern row for each family that has a template."""
    template_aggs = [
        first(f"template_{name}").alias(f"template_{name}")
        for name in ("words", "seeds")
    ]
    return (
        items.filter("template_words IS NOT NULL")
        .groupBy("family", "needed")
        .agg(
            F.min("item").alias("item"),
            (F.max("item") + 1).alias("end"),
            *template_aggs,
        )
        .groupBy("family")
        .agg(
            F.min("item").alias("item"),
            F.min("needed").alias("needed"),
            collect_list(struct("needed", "end")).alias("steps"),
            *template_aggs,
        )
        .withColumnsRenamed({"template_words": "words", "template_seeds": "seeds"})
        .withColumns({"is_template": lit(True), "granted": lit(0)})
    )
