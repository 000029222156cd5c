"""Jobs that recommend artists from listening history, demographics or a hybrid of the two."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.ages import DEFAULT_COHORT
from earshot.operators import consensus, kmeans, retrieval, similarity
from earshot.operators.clusters import ClusterModel
from earshot.operators.factorization import svd
from earshot.operators.factors import DEFAULT_RANK
from earshot.operators.matrix import FilledMatrix
from earshot.plans.clusters import build_profiles_and_encoder
from earshot.plans.inputs import load_cohort_cells, scale_and_neutral, load_factor_model
from earshot.plans.pools import score_artists_by_cluster, stored_cluster_scores
from earshot.plans.svd import write_decomposition
from earshot.session import run_concurrently
from earshot.sources.outputs import Release, publish
from earshot.sources.tables import read_listens, read_new_users
from earshot.sources.workspace import materialize


def known_user_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    rank: int = DEFAULT_RANK,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a factor model from play counts; recommend ten unheard artists per cohort user."""
    cells = materialize(load_cohort_cells(spark, data_dir, age_group))
    with publish(spark, output) as release:
        return write_personal_recommendations(release, cells, rank, seed)


def top_artists_per_user(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    n: int = retrieval.LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Write the stored model's top ``n`` unheard artists per cohort user to ``recommendations``."""
    cells = materialize(load_cohort_cells(spark, data_dir, age_group))
    model = retrieval.restrict_model_to_cells(load_factor_model(spark, data_dir), cells)
    with publish(spark, output) as release:
        return release.write(
            "recommendations", retrieval.recommend_unheard(model, cells, n)
        )


def approx_top_artists_per_user(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    n: int = retrieval.LIST_LENGTH,
    recall: float = retrieval.RECALL,
    output: str | None = None,
) -> DataFrame:
    """Approximate each user's top ``n`` unheard artists at a fraction of the scoring cost.

    About ``recall`` of the results match the exact recommendations. The ``artist_index`` is saved
    so it can be reused for other users.
    """
    cells = materialize(load_cohort_cells(spark, data_dir, age_group))
    model = retrieval.restrict_model_to_cells(load_factor_model(spark, data_dir), cells)
    with publish(spark, output) as release:
        index = retrieval.ArtistIndex.build(model, cells, n, recall).save(release)
    return index.recommend(model.users, cells, n)


def cold_start_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    seed: int = 0,
    rows: Iterable[Mapping[str, Any]] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build and save clusters and artist pools from listens, then sample a slate per new user."""
    listens = read_listens(spark, data_dir)
    requests = read_new_users(spark, data_dir, rows)
    with publish(spark, output) as release:
        write_cold_start_model(release, listens, age_group)
        return write_slates(release, release, requests, seed)


def new_user_slates(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    slate_size: int = consensus.SLATE_SIZE,
    seed: int = 0,
    rows: Iterable[Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Sample a slate for each new user from the artist pool of their nearest stored cluster."""
    model, scores = stored_cluster_scores(spark, data_dir, age_group)
    requests = model.label(read_new_users(spark, data_dir, rows))
    pools = consensus.build_artist_pools(scores, "cluster_id")
    return consensus.sample_slates(requests, pools, slate_size, seed)


def hybrid_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    slate_size: int = consensus.SLATE_SIZE,
) -> DataFrame:
    """Recommend artists per request from the user's history, falling back to their cluster."""
    requests = materialize(read_new_users(spark, data_dir))

    def recommend_from_history() -> DataFrame:
        cells = materialize(load_cohort_cells(spark, data_dir, age_group))
        factors = retrieval.restrict_model_to_cells(
            load_factor_model(spark, data_dir), cells
        )
        requested_users = factors.users.join(
            requests.select("user_id").distinct(), "user_id"
        )
        return retrieval.recommend_unheard(
            replace(factors, users=requested_users), cells, slate_size
        )

    personalized, (model, scores) = run_concurrently(
        spark,
        recommend_from_history,
        partial(stored_cluster_scores, spark, data_dir, age_group),
    )
    pools = consensus.build_artist_pools(scores, "cluster_id", slate_size)
    assignments = model.label(requests).select("row_id", "user_id", "cluster_id")
    return consensus.blend_recommendations(assignments, personalized, pools, slate_size)


def similar_artists(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    n: int = similarity.DEFAULT_NEIGHBOURS,
    output: str | None = None,
) -> DataFrame:
    """Write each artist's ``n`` nearest neighbours by rating similarity to ``neighbours``."""
    neighbours = similarity.similar_artists(
        load_cohort_cells(spark, data_dir, age_group), n
    )
    with publish(spark, output) as release:
        return release.write("neighbours", neighbours)


def neighbour_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    n: int = retrieval.LIST_LENGTH,
    n_neighbours: int = similarity.DEFAULT_NEIGHBOURS,
    output: str | None = None,
) -> DataFrame:
    """Write item-based ``recommendations`` of artists similar to those each user rates highly.

    Only observed ratings are used. As an explanation, each recommendation includes the artist from
    the user's history that contributed most to it.
    """
    cells = materialize(load_cohort_cells(spark, data_dir, age_group))
    neighbours = similarity.similar_artists(cells, n_neighbours)
    recommendations = similarity.recommend_neighbours(cells, neighbours, n)
    with publish(spark, output) as release:
        return release.write("recommendations", recommendations)


def write_personal_recommendations(
    release: Release, cells: DataFrame, rank: int = DEFAULT_RANK, seed: int = 0
) -> DataFrame:
    """Fit an SVD model to the imputed matrix, then write the model and its ``recommendations``."""
    model = write_decomposition(
        release, svd.decompose(FilledMatrix.impute(cells), rank, seed)
    )
    return release.write("recommendations", retrieval.recommend_unheard(model, cells))


def write_cold_start_model(
    release: Release, listens: DataFrame, age_group: str
) -> None:
    """Fit a k-means model to ``listens``, then write the model and its artist ``pools``."""
    model, (scale, neutral) = run_concurrently(
        release.spark,
        lambda: kmeans.fit_clusters(*build_profiles_and_encoder(listens)),
        partial(scale_and_neutral, listens, age_group),
    )
    pools = consensus.build_artist_pools(
        score_artists_by_cluster(listens, model, scale, neutral), "cluster_id"
    )
    run_concurrently(
        release.spark,
        lambda: model.save(release),
        lambda: release.write("pools", pools),
    )


def write_slates(
    release: Release, model: Release, requests: DataFrame, seed: int
) -> DataFrame:
    """Serve requests from a stored cold-start model; write ``new_user_clusters`` and ``slates``."""
    labelled = ClusterModel.load(model).label(requests)
    assignments = release.write(
        "new_user_clusters",
        labelled.select("row_id", "user_id", "cluster_id", "squared_distance"),
    )
    return release.write(
        "slates", consensus.sample_slates(assignments, model.read("pools"), seed=seed)
    )
