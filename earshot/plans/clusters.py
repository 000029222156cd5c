"""Jobs for encoding and clustering users by age, gender and country."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot.operators import kmeans
from earshot.operators.clusters import ClusterModel, describe_clusters
from earshot.operators.features import DemographicEncoder, count_profiles
from earshot.operators.joins import join_dimensions
from earshot.operators.stages import demographic_pipeline, explode_sparse_vector
from earshot.plans.inputs import fit_demographic_encoder, stored_cluster_model
from earshot.sources.outputs import publish
from earshot.sources.tables import (
    create_literal_df,
    read_listens,
    read_new_users,
    read_table,
)
from earshot.sources.workspace import materialize

VECTOR_COLUMNS = (
    "row_id",
    "age_value",
    "age_imputed",
    "gender_pos",
    "country_pos",
    "n_features",
)


def feature_vocabulary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the feature ``vocabulary``: age, then a one-hot feature per gender and per country."""
    encoder = fit_demographic_encoder(spark, data_dir)
    with publish(spark, output) as release:
        release.notes["mean_age"] = encoder.mean_age
        return release.write("vocabulary", encoder.vocabulary())


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row of the listens table as a sparse feature vector, imputing missing ages."""
    encoded = fit_demographic_encoder(spark, data_dir).encode(
        read_listens(spark, data_dir)
    )
    return encoded.select(*VECTOR_COLUMNS)


def new_user_features(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: Iterable[Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Encode ``new_users``, or the given ``rows``, with the encoder fitted on the listens table."""
    encoded = fit_demographic_encoder(spark, data_dir).encode(
        read_new_users(spark, data_dir, rows)
    )
    return encoded.select(*VECTOR_COLUMNS)


def demographic_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = kmeans.DEFAULT_CLUSTERS,
    seed: int = kmeans.DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Fit k-means on the listens table, save the model, and assign each row to a cluster."""
    listens = read_listens(spark, data_dir)
    model = kmeans.fit_clusters(*build_profiles_and_encoder(listens), n_clusters, seed)
    with publish(spark, output) as release:
        model.save(release)
    return model.label(listens).select("row_id", "cluster_id")


def refined_cluster_centers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refit the stored centers on the listens table, keeping ids stable for downstream consumers.

    The result is written to ``cluster_centers`` with the same schema as the input table.
    """
    profiles, encoder = build_profiles_and_encoder(read_listens(spark, data_dir))
    initial_model = ClusterModel.from_centers(
        encoder, read_table(spark, data_dir, "cluster_centers")
    )
    model, sizes = kmeans.refine_clusters(profiles, initial_model)
    sizes_df = create_literal_df(
        spark, zip(model.ids, sizes), "cluster_id bigint, n_rows bigint"
    )
    with publish(spark, output) as release:
        return release.write("cluster_centers", model.centers()).join(
            sizes_df, "cluster_id"
        )


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    max_clusters: int = 8,
    seed: int = kmeans.DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Fit 1 to ``max_clusters`` clusters, write all ``centers``, and return each fit's inertia."""
    profiles, encoder = build_profiles_and_encoder(read_listens(spark, data_dir))
    k_values = range(1, max_clusters + 1)
    results = [
        [
            table.filter(lit(len(model.ids) == k)).selectExpr(f"{k} AS n_clusters", "*")
            for table in (
                model.centers(),
                kmeans.compute_cluster_inertia(profiles, model),
            )
        ]
        for k, model in zip(
            k_values, kmeans.fit_cluster_counts(profiles, encoder, k_values, seed)
        )
    ]
    centers, inertia = (reduce(DataFrame.union, tables) for tables in zip(*results))
    with publish(spark, output) as release:
        release.write("centers", centers)
    return inertia


def listen_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of the listens table to the nearest stored center."""
    labelled = stored_cluster_model(spark, data_dir).label(
        read_listens(spark, data_dir)
    )
    return labelled.select("row_id", "cluster_id", "squared_distance")


def new_user_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: Iterable[Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Assign each of the ``new_users``, or the given ``rows``, to the nearest stored center."""
    labelled = stored_cluster_model(spark, data_dir).label(
        read_new_users(spark, data_dir, rows)
    )
    return labelled.select("row_id", "user_id", "cluster_id", "squared_distance")


def saved_demographic_model(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: Iterable[Mapping[str, Any]] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Save the imputer, encoder and stored centers as a ``PipelineModel``, then reload and apply it.

    The reloaded ``pipeline`` gives each new user a sparse vector and a cluster id, which are
    written to ``vectors`` for downstream models. Returns one row per stored vector entry.
    """
    profiles = materialize(count_profiles(read_table(spark, data_dir, "listens")))
    centers = read_table(spark, data_dir, "cluster_centers")
    with publish(spark, output) as release:
        model_path = release.path("pipeline")
        demographic_pipeline(centers, weightCol="n_rows").fit(profiles).save(model_path)
        model = PipelineModel.load(model_path)
        predictions = model.transform(read_new_users(spark, data_dir, rows))
        vectors = release.write(
            "vectors", predictions.select("row_id", "features", "cluster_id")
        )
    _, encoder, _ = model.stages
    entry_cols = explode_sparse_vector("features").alias("feature_pos", "feature_value")
    entries = vectors.select("row_id", "cluster_id", entry_cols)
    n_features = lit(encoder.n_features).alias("n_features")
    return join_dimensions(
        entries, {"feature_pos": encoder.tables["vocabulary"]}
    ).select(
        "row_id", "feature_pos", "feature", "feature_value", n_features, "cluster_id"
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean age and most frequent country of each stored cluster."""
    return describe_clusters(
        stored_cluster_model(spark, data_dir), read_listens(spark, data_dir)
    )


def build_profiles_and_encoder(
    listens: DataFrame,
) -> tuple[DataFrame, DemographicEncoder]:
    """Return the profile counts and fitted encoder for k-means, scanning ``listens`` only once."""
    profiles = materialize(count_profiles(listens))
    return profiles, DemographicEncoder.fit(profiles)
