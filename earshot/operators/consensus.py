"""Rank artists by group consensus and serve them as recommendations to cold-start users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from earshot.functions.ratings import RATINGS, consensus_score
from earshot.operators.joins import join_dimensions
from earshot.operators.ranking import top_n_per_group
from earshot.sources.workspace import broadcast_if_small

POOL_SIZE = 10
SLATE_SIZE = 5

_RATING_COUNT_COLUMNS = {rating: f"n_rated_{rating}" for rating in RATINGS}


def count_ratings(ratings: DataFrame, group_col: str) -> DataFrame:
    """Count each rating value per group and artist in a batch or streaming DataFrame.

    Five counters summarize any number of ratings, so state does not grow with artist popularity.
    """
    count_exprs = [
        expr(f"count_if(rating = {rating}) AS {column}")
        for rating, column in _RATING_COUNT_COLUMNS.items()
    ]
    return (
        ratings.filter("artist IS NOT NULL")
        .groupBy(group_col, "artist")
        .agg(*count_exprs)
    )


def unpivot_rating_counts(rating_counts: DataFrame, group_col: str) -> DataFrame:
    """Unpivot to one row per group, ``artist`` and ``rating``, dropping zero counts."""
    stack_args = ", ".join(
        f"{rating}, {column}" for rating, column in _RATING_COUNT_COLUMNS.items()
    )
    stack_expr = (
        f"stack({len(_RATING_COUNT_COLUMNS)}, {stack_args}) AS (rating, n_rows)"
    )
    return rating_counts.selectExpr(group_col, "artist", stack_expr).filter(
        "n_rows > 0"
    )


def score_artists(
    rating_counts: DataFrame, group_col: str, neutral_rating: float | None
) -> DataFrame:
    """Compute ``n_ratings`` and the consensus ``score`` for each rated artist in each group."""
    return rating_counts.select(
        group_col,
        "artist",
        expr(f"{' + '.join(_RATING_COUNT_COLUMNS.values())} AS n_ratings"),
        consensus_score(_RATING_COUNT_COLUMNS, neutral_rating).alias("score"),
    ).filter("n_ratings > 0")


def build_artist_pools(
    scores: DataFrame, group_col: str, n: int = POOL_SIZE
) -> DataFrame:
    """Build each group's *pool*: its top ``n`` artists by score, with their rank in ``place``."""
    pools = top_n_per_group(scores, [group_col], [desc("score"), "artist"], n)
    return pools.select(group_col, "place", "artist", "score", "n_ratings")


def get_pool_candidates(
    pools: DataFrame, updates: DataFrame, scores: DataFrame, group_col: str
) -> DataFrame:
    """Return the current ``scores`` that may qualify for a pool, given ``updates`` since ``pools``.

    The candidates are the updated artists and the existing pool members. Other artists can only
    move up if a member's score decreased, so all scores are returned for those groups.
    """
    join_keys = [group_col, "artist"]
    previous_scores = broadcast_if_small(
        pools.select(*join_keys, col("score").alias("earlier"))
    )
    decreased_groups = (
        updates.join(previous_scores, join_keys)
        .filter("score < earlier")
        .select(group_col)
        .distinct()
    )
    needs_rebuild = col(group_col).isin(
        [group for (group,) in decreased_groups.collect()]
    )
    unchanged_members = pools.select(*updates.columns).join(
        updates, join_keys, "left_anti"
    )
    return (
        updates.unionByName(unchanged_members)
        .filter(~needs_rebuild)
        .unionByName(scores.filter(needs_rebuild))
    )


def sample_slates(
    requests: DataFrame, pools: DataFrame, size: int = SLATE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample ``size`` distinct artists from the cluster's pool for each batch or streaming request.

    The pool is ordered by a hash of the seed, ``row_id`` and artist. Sampling is therefore uniform,
    needs no shuffle of the requests, and is deterministic when a request is replayed.
    """
    permuted_pool = f"array_sort(transform(pool, artist -> struct(xxhash64({seed}L, row_id, artist), artist)))"
    with_pool = requests.join(
        broadcast_if_small(_lists(pools, "cluster_id", "place")), "cluster_id"
    )
    return _explode_slots(
        with_pool, f"slice({permuted_pool}.artist, 1, {size})", "cluster_id"
    )


def blend_recommendations(
    requests: DataFrame,
    personalized_recs: DataFrame,
    pools: DataFrame,
    size: int = SLATE_SIZE,
) -> DataFrame:
    """Serve each request its user's personalized list, or fall back to the cluster's top artists."""
    user_lists = _lists(personalized_recs, "user_id", "slot").withColumnRenamed(
        "pool", "own"
    )
    candidates = (
        join_dimensions(requests, {"user_id": user_lists})
        .join(
            broadcast_if_small(_lists(pools, "cluster_id", "place")),
            "cluster_id",
            "left",
        )
        .withColumn("basis", expr("if(own IS NULL, 'demographic', 'history')"))
    )
    return _explode_slots(candidates, f"slice(coalesce(own, pool), 1, {size})", "basis")


def _lists(ranked: DataFrame, key_col: str, rank_col: str) -> DataFrame:
    """Aggregate a top-k table into one rank-ordered ``pool`` array per key, of at most k items."""
    pool_expr = f"array_sort(collect_list(struct({rank_col}, artist))).artist AS pool"
    return ranked.groupBy(key_col).agg(expr(pool_expr))


def _explode_slots(
    requests: DataFrame, artists_expr: str, source_col: str
) -> DataFrame:
    exploded = requests.selectExpr(
        "row_id", "user_id", source_col, f"posexplode({artists_expr})"
    )
    return exploded.selectExpr(
        "row_id", "pos + 1 AS slot", "user_id", source_col, "col AS artist"
    )
