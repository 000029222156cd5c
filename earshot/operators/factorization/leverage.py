"""Closed-form leave-one-out predictions for every cell, without refitting.

With the artist vectors fixed, a user's vector is a ridge regression on their cells. Removing a cell
is a rank-one update of the regularized Gram matrix G, so the prediction without the cell is
``(fit - h * rating) / (1 - h)``, where the cell's *leverage* h is ``v' G^-1 v`` (Allen, 1974).

The leading k-by-k block of G's Cholesky factor is the factor for the first k components. Fit and
leverage are therefore cumulative sums over the components, and one factorization covers every rank.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, expr, get, lit

from earshot.operators.factorization.gradient import PENALTY
from earshot.operators.factorization.refresh import normal_equations
from earshot.operators.factors import FactorModel, to_arrow
from earshot.operators.joins import join_dimensions
from earshot.operators.scoring import holdout_errors
from earshot.sources.workspace import materialize

# Users with more cells are split into chunks of about this size, which share the user's
# pre-aggregated normal equations.
PIECE_CELLS = 2048

_PREDICTION_SCHEMA = "artist string, user_id string, rating double, n_others bigint, guesses array<double>"


def predict_leave_one_out(
    cells: DataFrame, model: FactorModel, penalty: float = PENALTY
) -> DataFrame:
    """Predict each of the stored ``cells`` from the same user's other cells.

    Adds ``n_others`` (the number of the user's other cells whose artist has a vector),
    ``prediction`` and ``residual``. The prediction is 0 if there are no such cells, and null if the
    cell's own artist has no vector. The model's user vectors are not read.
    """
    return _predict_cells(cells, model, [penalty], [model.rank]).selectExpr(
        "* EXCEPT (guesses)",
        "guesses[0] AS prediction",
        "rating - guesses[0] AS residual",
    )


def leave_one_out_errors(
    cells: DataFrame, model: FactorModel, penalties: Sequence[float]
) -> DataFrame:
    """Compute :func:`predict_leave_one_out` errors by ``penalty`` and leading ``n_factors``."""
    penalties = sorted({float(penalty) for penalty in penalties})
    predictions = _predict_cells(
        cells, model, penalties, range(1, model.rank + 1)
    ).selectExpr("rating", "posexplode(guesses) AS (setting, prediction)")
    errors = holdout_errors(predictions, "setting")
    return errors.select(
        get(lit(penalties), expr(f"int(setting div {model.rank})")).alias("penalty"),
        expr(f"setting % {model.rank} + 1 AS n_factors"),
        *errors.columns[1:],
    )


def _predict_cells(
    cells: DataFrame,
    model: FactorModel,
    penalties: Sequence[float],
    ranks: Sequence[int],
) -> DataFrame:
    """Return each cell with its predictions in ``guesses``, ordered by penalty and then by rank.

    The array is null if the cell's artist has no vector.
    """
    if min(penalties, default=0) <= 0:
        raise ValueError("penalties must be positive")
    n_chunks = expr(f"ceil(count(*) / {PIECE_CELLS}) AS n_pieces")
    heavy_users = cells.groupBy("user_id").agg(n_chunks).filter("n_pieces > 1")
    enriched_cells = materialize(
        join_dimensions(cells, {"user_id": heavy_users, "artist": model.artist_vectors})
    )
    shared_sums = (
        enriched_cells.filter("n_pieces IS NOT NULL AND v IS NOT NULL")
        .groupBy("user_id", "n_pieces")
        .agg(
            concat(*normal_equations(model.rank), array(F.sum(lit(1.0)))).alias("sums")
        )
        .selectExpr("user_id", "explode(sequence(0, n_pieces - 1)) AS piece", "sums")
    )
    chunks = (
        enriched_cells.groupBy(
            "user_id", expr("pmod(xxhash64(artist), coalesce(n_pieces, 1)) AS piece")
        )
        .agg(expr("sort_array(collect_list(struct(artist, rating, v))) AS cells"))
        .join(shared_sums, ["user_id", "piece"], "left")
    )
    rank = model.rank
    rank_indices = np.array(ranks) - 1

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _predict_batch(batch, rank, penalties, rank_indices) for batch in batches
        )

    return chunks.mapInArrow(predict, _PREDICTION_SCHEMA)


def _predict_batch(
    chunks: pa.RecordBatch,
    rank: int,
    penalties: Sequence[float],
    rank_indices: np.ndarray,
) -> pa.RecordBatch:
    artists, all_ratings, all_vectors = pc.list_flatten(chunks["cells"]).flatten()
    all_chunk_indices = pc.list_parent_indices(chunks["cells"]).to_numpy()
    has_vector = all_vectors.is_valid().to_numpy(zero_copy_only=False)
    chunk_indices = all_chunk_indices[has_vector]
    ratings = all_ratings.to_numpy()[has_vector]
    vectors = np.asfortranarray(
        pc.list_flatten(all_vectors).to_numpy().reshape(-1, rank)
    )

    upper = np.triu_indices(rank)
    operands = [(vectors[:, j], vectors[:, k]) for j, k in zip(*upper)]
    operands += [*((ratings, v) for v in vectors.T), (np.ones(len(chunk_indices)), 1.0)]
    sums = np.array(
        [np.bincount(chunk_indices, a * b, len(chunks)) for a, b in operands], float
    ).T
    has_shared_sums = chunks["sums"].is_valid().to_numpy(zero_copy_only=False)
    sums[has_shared_sums] = (
        pc.list_flatten(chunks["sums"]).to_numpy().reshape(-1, len(operands))
    )
    grams = np.empty((len(chunks), rank, rank))
    grams[:, upper[0], upper[1]] = grams[:, upper[1], upper[0]] = sums[:, : -rank - 1]
    n_others = sums[all_chunk_indices, -1].astype(np.int64) - has_vector

    predictions = []
    for penalty in penalties:
        cholesky_factors = np.linalg.cholesky(grams + penalty * np.eye(rank))
        whitened_vectors = _forward_substitute(cholesky_factors, chunk_indices, vectors)
        targets = _forward_substitute(
            cholesky_factors, np.arange(len(chunks)), sums[:, -rank - 1 : -1]
        )
        fitted_values = (whitened_vectors * targets[chunk_indices]).cumsum(axis=1)[
            :, rank_indices
        ]
        leverages = np.square(whitened_vectors).cumsum(axis=1)[:, rank_indices]
        predictions.append(
            (fitted_values - leverages * ratings[:, None]) / (1 - leverages)
        )
    valid_predictions = to_arrow(
        np.where(n_others[has_vector, None] > 0, np.hstack(predictions), 0.0)
    )
    return pa.record_batch(
        {
            "artist": artists,
            "user_id": chunks["user_id"].take(all_chunk_indices),
            "rating": all_ratings,
            "n_others": n_others,
            "guesses": valid_predictions.take(
                pa.array(has_vector.cumsum() - 1, mask=~has_vector)
            ),
        }
    )


def _forward_substitute(
    cholesky_factors: np.ndarray, chunk_indices: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Solve ``Lx = v`` for each vector, where L is its chunk's lower triangular Cholesky factor."""
    solutions = np.empty(vectors.shape)
    for k in range(vectors.shape[1]):
        partial_sums = np.einsum(
            "nj,nj->n", cholesky_factors[chunk_indices, k, :k], solutions[:, :k]
        )
        solutions[:, k] = (vectors[:, k] - partial_sums) / cholesky_factors[
            chunk_indices, k, k
        ]
    return solutions
