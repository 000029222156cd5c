"""Jobs that score and rank artists by demographic cluster or country."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from earshot.functions.ages import DEFAULT_COHORT
from earshot.operators import consensus
from earshot.operators.clusters import ClusterModel
from earshot.operators.ranking import number_rows
from earshot.operators.ratings import RatingScale, rate_listens
from earshot.plans.inputs import scale_and_neutral, stored_cluster_model
from earshot.session import run_concurrently
from earshot.sources.outputs import publish
from earshot.sources.tables import read_listens


def cluster_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by stored cluster, artist and rating value."""
    rating_counts = consensus.count_ratings(
        _load_clustered_ratings(spark, data_dir), "cluster_id"
    )
    return consensus.unpivot_rating_counts(rating_counts, "cluster_id")


def cluster_ratings_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ratings within each stored cluster in descending order."""
    ratings = _load_clustered_ratings(spark, data_dir).select(
        "row_id", "cluster_id", "artist", "rating"
    )
    order = [desc("rating"), "row_id"]
    ranked = number_rows(
        ratings.dropna(subset="rating"), order, "place", 1, by=["cluster_id"]
    )
    return ranked.select("row_id", "cluster_id", "place", "artist", "rating")


def cluster_artist_scores(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Compute each artist's consensus score in each stored cluster.

    Ratings from all ages are included. The mean rating of ``age_group`` is the threshold between
    positive and negative ratings.
    """
    _, scores = stored_cluster_scores(spark, data_dir, age_group)
    return scores


def cluster_top_artists(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    pool_size: int = consensus.POOL_SIZE,
    output: str | None = None,
) -> DataFrame:
    """Publish the top-scoring artists of each stored cluster as ``pools``."""
    _, scores = stored_cluster_scores(spark, data_dir, age_group)
    with publish(spark, output) as release:
        return release.write(
            "pools", consensus.build_artist_pools(scores, "cluster_id", pool_size)
        )


def country_top_artists(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    pool_size: int = consensus.POOL_SIZE,
) -> DataFrame:
    """Return the top-scoring artists per country, for users with no other known attributes."""
    listens = read_listens(spark, data_dir)
    scale, neutral = scale_and_neutral(listens, age_group)
    rating_counts = consensus.count_ratings(
        scale.rate(listens.dropna(subset="country")), "country"
    )
    scores = consensus.score_artists(rating_counts, "country", neutral)
    return consensus.build_artist_pools(scores, "country", pool_size)


def load_consensus_inputs(
    spark: SparkSession, data_dir: str, age_group: str
) -> tuple[ClusterModel, RatingScale, float | None]:
    """Return the stored cluster model, the rating scale and the neutral rating."""
    model, (scale, neutral) = run_concurrently(
        spark,
        partial(stored_cluster_model, spark, data_dir),
        partial(scale_and_neutral, read_listens(spark, data_dir), age_group),
    )
    return model, scale, neutral


def score_artists_by_cluster(
    listens: DataFrame, model: ClusterModel, scale: RatingScale, neutral: float | None
) -> DataFrame:
    """Compute each artist's consensus score per cluster from batch or streaming ``listens``."""
    rating_counts = consensus.count_ratings(
        model.label(scale.rate(listens)), "cluster_id"
    )
    return consensus.score_artists(rating_counts, "cluster_id", neutral)


def stored_cluster_scores(
    spark: SparkSession, data_dir: str, age_group: str
) -> tuple[ClusterModel, DataFrame]:
    """Return the stored cluster model and the artist scores per cluster."""
    model, scale, neutral = load_consensus_inputs(spark, data_dir, age_group)
    return model, score_artists_by_cluster(
        read_listens(spark, data_dir), model, scale, neutral
    )


def _load_clustered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rated = run_concurrently(
        spark,
        partial(stored_cluster_model, spark, data_dir),
        partial(rate_listens, read_listens(spark, data_dir)),
    )
    return model.label(rated)
