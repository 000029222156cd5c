"""Incremental refit of user factors against fixed artist vectors, far cheaper than retraining."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, coalesce, expr, lit

from earshot.functions.vectors import build_vector
from earshot.operators.factorization.gradient import PENALTY
from earshot.operators.factors import FactorModel, to_arrow, to_numpy
from earshot.operators.joins import join_dimensions
from earshot.sources.workspace import materialize


def refit_user_factors(
    model: FactorModel,
    old_cells: DataFrame,
    new_cells: DataFrame,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return ``user_id``, ``outcome``, ``n_cells`` and ``factors`` for each user in ``new_cells``.

    The outcome is 'added' if the user had no vector, 'refitted' if their cells changed in any way,
    and 'kept' otherwise. ``n_cells`` counts the new cells whose artist has a vector.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    old_ratings = old_cells.withColumnRenamed("rating", "old_rating")
    joined_cells = materialize(
        new_cells.join(old_ratings, ["artist", "user_id"], "full")
    )
    known_artists = model.artists.select("artist", lit(True).alias("is_known"))
    outcome_sql = (
        "CASE WHEN u IS NULL THEN 'added' WHEN changed THEN 'refitted' ELSE 'kept' END"
    )
    users = materialize(
        join_dimensions(joined_cells, {"artist": known_artists})
        .groupBy("user_id")
        .agg(
            expr("count(rating) > 0 AS is_active"),
            expr("count_if(is_known AND rating IS NOT NULL) AS n_cells"),
            expr("bool_or(NOT rating <=> old_rating) AS changed"),
        )
        .filter("is_active")
        .join(model.user_vectors, "user_id", "left")
        .selectExpr("user_id", f"{outcome_sql} AS outcome", "n_cells", "u")
    )

    stale_users = users.filter("outcome != 'kept'").drop("u")
    cells = joined_cells.filter("rating IS NOT NULL").drop("old_rating")
    dimensions = {
        "user_id": stale_users.select("user_id"),
        "artist": model.artist_vectors,
    }
    fitted = _fit_ridge_factors(
        join_dimensions(cells, dimensions, "inner"), model.rank, penalty
    )
    factors = coalesce("factors", array_repeat(lit(0.0), model.rank))
    unchanged_users = users.filter("outcome = 'kept'").withColumnRenamed("u", "factors")
    return unchanged_users.union(
        stale_users.join(fitted, "user_id", "left").withColumn("factors", factors)
    )


def normal_equations(rank: int) -> tuple[Column, Column]:
    """Build aggregates for the upper triangle of V'V and for V'ratings, from each cell's ``v``."""
    gram_triangle = build_vector(
        f"sum(v[{j}] * v[{k}])" for j, k in zip(*np.triu_indices(rank))
    )
    return gram_triangle, build_vector(f"sum(rating * v[{k}])" for k in range(rank))


def _fit_ridge_factors(cells: DataFrame, rank: int, penalty: float) -> DataFrame:
    """Fit each user's ``factors`` by ridge regression on cells with an artist vector ``v``.

    The normal equations are plain sums, so partial aggregation avoids sending all of a heavy user's
    cells to one task.
    """
    rows, columns = np.triu_indices(rank)

    @arrow_udf("array<double>")
    def solve(gram_triangles: pa.Array, targets: pa.Array) -> pa.Array:
        grams = np.empty((len(targets), rank, rank))
        grams[:, rows, columns] = grams[:, columns, rows] = to_numpy(gram_triangles)
        solutions = np.linalg.solve(
            grams + penalty * np.eye(rank), to_numpy(targets)[..., None]
        )
        return to_arrow(solutions[..., 0])

    gram_triangle, target = normal_equations(rank)
    sums = cells.groupBy("user_id").agg(
        gram_triangle.alias("triangle"), target.alias("target")
    )
    return sums.select("user_id", solve("triangle", "target").alias("factors"))
