"""Backtests that compare the recommenders with a popularity baseline on held-out listens."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from earshot.functions.ages import DEFAULT_COHORT
from earshot.operators import backtest, consensus, retrieval
from earshot.operators.clusters import ClusterModel
from earshot.operators.factors import FactorModel
from earshot.operators.features import DemographicEncoder, count_profiles
from earshot.operators.holdout import split_cells
from earshot.operators.joins import join_dimensions
from earshot.plans.inputs import load_cohort_cells, scale_and_neutral, load_factor_model
from earshot.plans.pools import score_artists_by_cluster
from earshot.session import run_concurrently
from earshot.sources.tables import read_listens, read_table
from earshot.sources.workspace import materialize


def cold_start_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    days: int = 365,
    pool_size: int = consensus.POOL_SIZE,
) -> DataFrame:
    """Compare hits and recall of cluster pools and a popularity baseline on the latest signups.

    The rating scale, features and pools are computed only from the rows of earlier users.
    """
    listens = read_listens(spark, data_dir).drop("artist_id")
    history, new_users, ground_truth = backtest.split_new_users(listens, days)
    centers = read_table(spark, data_dir, "cluster_centers")
    model, (scale, neutral_rating), ground_truth = run_concurrently(
        spark,
        lambda: ClusterModel.from_centers(
            DemographicEncoder.fit(count_profiles(history)), centers
        ),
        partial(scale_and_neutral, history, age_group),
        partial(materialize, ground_truth),
    )
    scores = score_artists_by_cluster(history, model, scale, neutral_rating)
    pools = consensus.build_artist_pools(scores, "cluster_id", pool_size).select(
        "cluster_id", "artist"
    )
    recs_by_method = {
        "cluster": pools,
        "popular": backtest.get_top_artists(history, pool_size),
    }
    user_clusters = model.label(new_users).select("user_id", "cluster_id")
    clustered_truth = join_dimensions(ground_truth, {"user_id": user_clusters}, "inner")
    return backtest.compute_recommendation_recall(
        clustered_truth, recs_by_method, "cluster_id"
    )


def recommendation_hit_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    n: int = retrieval.LIST_LENGTH,
) -> DataFrame:
    """Hold out each user's top artist and compare hit rates of the stored model and popularity."""
    cells = materialize(load_cohort_cells(spark, data_dir, age_group))
    holdout = materialize(backtest.get_favourite_artists(cells))
    split = materialize(split_cells(cells, holdout))
    # Express the popularity baseline as a rank-1 model in which all users have the same factor.
    popularity_factors = expr("array(double(count_if(subset = 'train'))) AS factors")
    popularity_model = FactorModel(
        holdout.selectExpr("user_id", "array(1D) AS factors"),
        materialize(split.groupBy("artist").agg(popularity_factors)),
        rank=1,
    )
    stored_model = load_factor_model(spark, data_dir)
    personalized_model = FactorModel(
        stored_model.users.join(holdout, "user_id", "left_semi"),
        stored_model.artists.join(popularity_model.artists, "artist", "left_semi"),
    )

    def evaluate(method: str, model: FactorModel) -> DataFrame:
        recs = retrieval.recommend_unheard(model, split.filter("subset = 'train'"), n)
        return backtest.compute_hit_rates(recs, holdout).selectExpr(
            f"'{method}' AS method", "*"
        )

    return evaluate("factors", personalized_model).union(
        evaluate("popular", popularity_model)
    )
