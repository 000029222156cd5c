"""Offline evaluation of recommendations against held-out listening data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lit,
    try_divide,
)

from earshot.operators.joins import join_dimensions
from earshot.operators.ranking import top_n_rows
from earshot.sources.workspace import broadcast_if_small, materialize


def split_new_users(
    listens: DataFrame, days: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Hold out users whose first signup was less than ``days`` before the latest signup.

    Returns the remaining listens, each new user's profile from their first row, and the distinct
    (``user_id``, ``artist``) pairs in the new users' listens.
    """
    latest_signup = lit(listens.agg(F.max("signup_day")).first()[0]).cast("date")
    new_users = materialize(
        listens.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            datediff(latest_signup, F.min("signup_day")).alias("tenure"),
            expr("min_by(struct(gender, age, country), row_id) AS profile"),
        )
        .filter(col("tenure") < days)
    )
    with_tenure = materialize(
        join_dimensions(listens, {"user_id": new_users.drop("profile")})
    )
    holdout = with_tenure.filter("tenure IS NOT NULL AND artist IS NOT NULL").select(
        "user_id", "artist"
    )
    history = with_tenure.filter("tenure IS NULL").drop("tenure")
    return history, new_users.select("user_id", "profile.*"), holdout.distinct()


def get_top_artists(listens: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` artists by row count, breaking ties by name."""
    counts = listens.filter("artist IS NOT NULL").groupBy("artist").count()
    return top_n_rows(counts, [desc("count"), "artist"], n).select("artist")


def compute_recommendation_recall(
    holdout: DataFrame, recs_by_method: dict[str, DataFrame], group_col: str
) -> DataFrame:
    """Compute hit counts and mean per-user recall on ``holdout`` for each ``method`` and group.

    Each method supplies a short list of ``artist`` rows, either per group or global.
    """
    for method, recs in recs_by_method.items():
        flagged_recs = broadcast_if_small(recs.withColumn(method, lit(1)))
        holdout = holdout.join(flagged_recs, recs.columns, "left")
    hit_counts = (count(method).alias(method) for method in recs_by_method)
    return (
        holdout.groupBy(group_col, "user_id")
        .agg(count("*").alias("n_artists"), *hit_counts)
        .unpivot([group_col, "n_artists"], list(recs_by_method), "method", "hits")
        .groupBy("method", group_col)
        .agg(
            expr("count(*) AS n_users"),
            expr("count_if(hits > 0) AS n_users_hit"),
            expr("sum(hits) AS n_hits"),
            expr("avg(hits / n_artists) AS mean_recall"),
        )
    )


def get_favourite_artists(cells: DataFrame) -> DataFrame:
    """Return the top-rated ``artist`` per ``user_id`` with multiple ratings; break ties by name."""
    favourite = expr("min_by(artist, struct(-rating, artist)) AS artist")
    per_user = cells.groupBy("user_id").agg(favourite, count("*").alias("n_cells"))
    return per_user.filter("n_cells > 1").drop("n_cells")


def compute_hit_rates(recs: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return one row with the hit rate and NDCG of ``recs`` against each user's held-out artist."""
    n_users = lit(holdout.count()).cast("bigint")
    joined = recs.join(holdout.withColumnRenamed("artist", "wanted"), "user_id")
    n_hits = expr("count_if(artist = wanted)")
    total_dcg = expr("coalesce(sum(if(artist = wanted, 1 / log2(slot + 1), 0)), 0)")
    return joined.agg(
        n_users.alias("n_users"),
        n_hits.alias("n_hits"),
        try_divide(n_hits, n_users).alias("hit_rate"),
        try_divide(total_dcg, n_users).alias("ndcg"),
        count_distinct("artist").alias("n_artists_shown"),
    )
