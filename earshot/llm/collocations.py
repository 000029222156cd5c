"""Collocation mining: rank phrases by their minimum Dice coefficient over all split points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, make_valid_utf8, pmod, xxhash64

from earshot.llm.suffix_trees import GROUP_SUFFIXES, count_phrases
from earshot.llm.words import sanitize_text
from earshot.operators.joins import join_dimensions
from earshot.operators.ranking import top_n_per_group
from earshot.sources.workspace import materialize

UNKNOWN_LANGUAGE = "und"
# Scores are Dice coefficients in millionths.
SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    n: int = 2000,
    max_words: int = 4,
    min_count: int = 30,
    subsumed_percent: int = 80,
    budget: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Return the top ``n`` collocations for each language in ``docs`` (``text``, ``lang``).

    Texts are never truncated, and only A to Z are lowercased. They are split into segments on
    punctuation and line breaks, then into words on whitespace. Every occurrence of a phrase within
    a segment is counted, including overlapping ones. See :func:`score_phrases` for the scoring
    rules. ``budget`` is the number of suffixes held by one task; it does not affect the result.

    Returns ``lang``, ``rank`` (1-based), ``phrase``, ``a``, ``l``, ``r``, the language's word count
    ``n``, and ``score``. Ties are broken by descending ``a``, then by the phrase's byte order.

    Every row is counted, including duplicates. A null text is treated as empty and a null language
    as 'und'. Other columns are ignored, and empty input produces no phrases.
    """
    if max_words < 2 or min(n, min_count, budget) < 1:
        raise ValueError(
            "a phrase needs two words, and the other numbers must be positive"
        )
    lang = coalesce(make_valid_utf8("lang"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), sanitize_text("text").alias("text"))
    counts = materialize(count_phrases(texts, max_words, min_count, budget))

    # Phrases may be skewed toward one language, so take the top n per salted bucket first. The
    # bucket count is chosen so that each bucket is about as large as the input to the final ranking.
    salt = pmod(xxhash64("phrase"), math.isqrt(counts.count() // n) + 1)
    sort_cols = [desc("score"), desc("a"), "phrase"]
    salted_scores = score_phrases(counts, subsumed_percent).withColumn("heat", salt)
    candidates = top_n_per_group(salted_scores, ["lang", "heat"], sort_cols, n)
    return (
        top_n_per_group(candidates, ["lang"], sort_cols, n, "rank")
        .join(counts.filter("n_words = 0").select("lang", "n"), "lang")
        .selectExpr(
            "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
        )
    )


def score_phrases(counts: DataFrame, subsumed_percent: int = 80) -> DataFrame:
    """Score the phrases of two or more words in the materialized output of ``count_phrases``.

    A phrase occurs ``a`` times. At each split point, its left and right parts occur ``l`` and ``r``
    times, and the split scores ``2a / (l + r)`` in millionths, rounded down. The phrase takes the
    lowest-scoring split, or the first on a tie. A phrase is dropped if a longer phrase accounts for
    at least ``subsumed_percent`` percent of its occurrences.
    """
    phrases = counts.filter("n_words > 1").withColumnRenamed("n", "a")
    splits = phrases.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS k"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - n_words) AS tail",
    )
    count_lookups = {
        ("lang", part_col): counts.selectExpr(
            "lang", f"phrase AS {part_col}", f"n AS {count_col}"
        )
        for part_col, count_col in (("head", "l"), ("tail", "r"))
    }
    score = (
        f"{2 * SCORE_SCALE} * {_widen_count_sql('a')} div ({_widen_count_sql('l')} + r)"
    )
    split_scores = join_dimensions(splits, count_lookups, "inner").selectExpr(
        "lang", "phrase", f"struct({score} AS score, k, a, l, r) AS cut"
    )
    # Checking one-word extensions is enough: any longer phrase is at most as frequent as one of them.
    extension_counts = (
        splits.selectExpr("*", "stack(2, head, n_words - k, tail, k) AS (part, n_more)")
        .filter("n_more = 1 AND n_words > 2")
        .selectExpr("lang", "part AS phrase", "a AS longer")
    )
    not_subsumed = f"100 * {_widen_count_sql('longer')} < {subsumed_percent} * {_widen_count_sql('cut.a')}"
    return (
        split_scores.unionByName(extension_counts, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(F.min("cut").alias("cut"), F.max("longer").alias("longer"))
        .filter(f"longer IS NULL OR {not_subsumed}")
        .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")
    )


def _widen_count_sql(count_col: str) -> str:
    """Return SQL that casts a count to decimal so that multiplication does not overflow."""
    return f"CAST({count_col} AS decimal(20, 0))"
