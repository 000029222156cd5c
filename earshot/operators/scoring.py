"""Rating prediction and error metrics for factor models."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from earshot.functions.errors import rmse
from earshot.functions.vectors import dot, build_vector
from earshot.operators.factors import FactorModel
from earshot.operators.joins import join_dimensions, narrow_to
from earshot.operators.matrix import FilledMatrix, build_dense_grid
from earshot.session import run_concurrently
from earshot.sources.tables import create_literal_df
from earshot.sources.workspace import checkpoint_and_collect_if_small


def join_factors(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Left join the user vector ``u`` and artist vector ``v`` to each pair; null if missing."""
    vectors = {
        (*model.by, "user_id"): model.user_vectors,
        (*model.by, "artist"): model.artist_vectors,
    }
    return join_dimensions(pairs, vectors)


def prune_model(model: FactorModel, pairs: DataFrame) -> FactorModel:
    """Prune the model so a small batch of ``pairs`` scores the same without a full shuffle."""
    users, artists = run_concurrently(
        model.users.sparkSession,
        partial(narrow_to, model.users, pairs, "user_id"),
        partial(narrow_to, model.artists, pairs, "artist"),
    )
    return replace(model, users=users, artists=artists)


def predict(pairs: DataFrame, model: FactorModel, scale: float = 1.0) -> DataFrame:
    """Add ``prediction``, the inner product times ``scale``; null if either vector is missing."""
    prediction = dot("u", "v", model.rank) * scale
    return join_factors(pairs, model).select(
        *pairs.columns, prediction.alias("prediction")
    )


def predict_per_setting(
    pairs: DataFrame,
    model: FactorModel,
    factor_slices: Mapping[float, slice],
    setting_col: str,
) -> DataFrame:
    """Return one ``prediction`` per pair for each submodel concatenated in ``model``.

    ``factor_slices`` maps each value of ``setting_col`` to that submodel's slice of the factors.
    """
    predictions = [
        struct(
            lit(value).alias(setting_col),
            dot("u", "v", range(factor_slice.start, factor_slice.stop)).alias(
                "prediction"
            ),
        )
        for value, factor_slice in factor_slices.items()
    ]
    return join_factors(pairs, model).select(
        *pairs.columns, inline(array(*predictions))
    )


def score_requests(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Add a ``prediction`` to each request, with a ``status`` that explains null predictions."""
    status = (
        "CASE WHEN u IS NULL THEN 'unknown_user' WHEN v IS NULL THEN 'unknown_artist'"
        " ELSE 'scored' END AS status"
    )
    return join_factors(requests, model).select(
        *requests.columns, expr(status), dot("u", "v", model.rank).alias("prediction")
    )


def compare_predictions(
    matrix: FilledMatrix, model: FactorModel, users: DataFrame
) -> DataFrame:
    """Compare predictions with matrix entries across all artists for a small set of ``users``.

    ``observed`` is the actual rating and ``filled`` is the entry after imputation. ``fit`` (a copy
    of the prediction) and ``deviation`` (its error) are null unless the rating was observed.
    """
    users = checkpoint_and_collect_if_small(users.select("user_id"))
    user_vectors = users.join(
        narrow_to(model.user_vectors, users, "user_id"), "user_id", "left"
    )
    artists = matrix.artists.select("artist", "fill").join(
        model.artist_vectors, "artist", "left"
    )
    return (
        build_dense_grid(artists, user_vectors, matrix.cells, "user_id")
        .withColumn("prediction", dot("u", "v", model.rank))
        .selectExpr(
            "user_id",
            "artist",
            "rating AS observed",
            "coalesce(rating, fill) AS filled",
            "prediction",
            "if(rating IS NULL, NULL, prediction) AS fit",
            "prediction - rating AS deviation",
        )
    )


def errors_by_attribute(
    predictions: DataFrame, profiles: DataFrame, attribute: str
) -> DataFrame:
    """Compute prediction bias, MAE and RMSE, grouped by a user profile attribute."""
    user_errors = (
        predictions.selectExpr("user_id", "prediction - rating AS deviation")
        .groupBy("user_id")
        .agg(
            expr("count(deviation) AS n_cells"),
            expr("sum(deviation) AS total"),
            expr("sum(abs(deviation)) AS absolute"),
            expr("sum(deviation * deviation) AS squared"),
        )
        .filter("n_cells > 0")
    )
    return (
        user_errors.join(profiles.filter(f"{attribute} IS NOT NULL"), "user_id")
        .groupBy(attribute)
        .agg(
            expr("sum(n_cells) AS n_cells"),
            expr("count(*) AS n_users"),
            expr("sum(total) / sum(n_cells) AS mean_deviation"),
            expr("sum(absolute) / sum(n_cells) AS mae"),
            expr("sqrt(sum(squared) / sum(n_cells)) AS rmse"),
        )
    )


def holdout_errors(predictions: DataFrame, setting_col: str) -> DataFrame:
    """Compute ``n_holdouts``, total absolute and squared error, and RMSE per ``setting_col``."""
    return predictions.groupBy(setting_col).agg(
        expr("count(*) AS n_holdouts"),
        expr("sum(abs(prediction - rating)) AS abs_error"),
        expr("sum(pow(prediction - rating, 2)) AS squared_error"),
        rmse().alias("test_rmse"),
    )


def model_rmse(matrix: FilledMatrix, model: FactorModel) -> DataFrame:
    """Compute ``n_pairs`` and ``rmse`` for the 'observed' cells and the whole 'filled' matrix.

    Only pairs with both vectors are counted. The dense matrix is never built: ``fill - dot(v, u)``
    is the inner product of ``[fill, v]`` and ``[1, -u]``, so its sum of squares equals the inner
    product of the two Gram matrices. For observed cells, the error against the fill value is then
    replaced with the error against the rating. ``n_pairs`` is null if it overflows a 64-bit integer.
    """
    spark = matrix.cells.sparkSession
    artists = matrix.artists.select("artist", "fill").join(
        model.artist_vectors, "artist"
    )
    users = model.user_vectors.join(matrix.users, "user_id", "left_semi")

    def compute_cell_errors() -> tuple[int, float, float]:
        return (
            join_dimensions(
                matrix.cells,
                {"user_id": model.user_vectors, "artist": artists},
                "inner",
            )
            .withColumn("prediction", dot("u", "v", model.rank))
            .selectExpr(
                "count(*)",
                "coalesce(sum(pow(rating - prediction, 2)), 0)",
                "coalesce(sum(pow(fill - prediction, 2)), 0)",
            )
            .first()
        )

    (n_artists, artist_gram), (n_users, user_gram), (n_cells, rating_sse, fill_sse) = (
        run_concurrently(
            spark,
            partial(
                _compute_gram_matrix, artists, "array_prepend(v, fill)", model.rank + 1
            ),
            partial(
                _compute_gram_matrix, users, "array_prepend(u, -1D)", model.rank + 1
            ),
            compute_cell_errors,
        )
    )
    total_sse = max(float(np.sum(artist_gram * user_gram)) - fill_sse + rating_sse, 0.0)
    scopes = [
        ("observed", n_cells, rating_sse),
        ("filled", n_artists * n_users, total_sse),
    ]
    rows = [
        (scope, n if n < 2**63 else None, math.sqrt(sse / n) if n else None)
        for scope, n, sse in scopes
    ]
    return create_literal_df(spark, rows, "scope string, n_pairs bigint, rmse double")


def _compute_gram_matrix(
    df: DataFrame, vector: str, width: int
) -> tuple[int, np.ndarray]:
    """Return the row count and X'X, where the SQL expression ``vector`` gives each row of X."""
    rows = (
        df.selectExpr(f"{vector} AS x")
        .selectExpr("x", "posexplode(x)")
        .groupBy("pos")
        .agg(count("*"), build_vector(f"sum(col * x[{k}])" for k in range(width)))
        .collect()
    )
    n_rows, gram = 0, np.zeros((width, width))
    for position, n_rows, sums in rows:
        gram[position] = sums
    return n_rows, gram
