"""Test leverage-based leave-one-out predictions against refitting with each cell held out."""

import numpy as np
import pytest
from earshot.operators.factorization.leverage import predict_leave_one_out
from earshot.plans.ratings_sql import COHORT_RATING_CELLS
from tests.checks import to_sorted_rows, run_sql
from tests.datasets import make_cells_df, factor_model


def brute_force_leave_one_out(
    data_dir: str, penalty: float, rank: int
) -> dict[tuple, tuple]:
    """Return the rating, training cell count, prediction and residual for each held-out cell."""
    cells = to_sorted_rows(run_sql(data_dir, COHORT_RATING_CELLS))
    artist_factors = {
        a: np.array(v[:rank])
        for a, v in to_sorted_rows(run_sql(data_dir, "FROM artist_factors"))
    }
    result = {}
    for artist, user, rating in cells:
        train_ratings = {
            a: r
            for a, u, r in cells
            if u == user and a != artist and a in artist_factors
        }
        design_matrix = np.vstack(
            [np.sqrt(penalty) * np.eye(rank), *map(artist_factors.get, train_ratings)]
        )
        user_vector = np.linalg.lstsq(
            design_matrix, [0] * rank + [*train_ratings.values()]
        )[0]
        prediction = (
            user_vector @ artist_factors[artist] if artist in artist_factors else None
        )
        result[artist, user] = (
            rating,
            len(train_ratings),
            prediction,
            None if prediction is None else rating - prediction,
        )
    return result


def test_predictions_match_hand_computed_values(spark):
    cells = [
        ("a", "u", 4.0),
        ("b", "u", 3.0),
        ("c", "u", 1.0),
        ("a", "v", 5.0),
        ("c", "w", 2.0),
    ]
    model = factor_model(spark, {"unused": [0]}, {"a": [1], "b": [2]})
    assert to_sorted_rows(
        predict_leave_one_out(make_cells_df(spark, cells), model, penalty=4)
    ) == [
        ("a", "u", 4.0, 1, pytest.approx(2 * 3 / (4 + 4)), pytest.approx(3.25)),
        ("a", "v", 5.0, 0, 0.0, 5.0),
        ("b", "u", 3.0, 1, pytest.approx(2 * 4 / (1 + 4)), pytest.approx(1.4)),
        ("c", "u", 1.0, 2, None, None),
        ("c", "w", 2.0, 0, None, None),
    ]


def test_prediction_is_null_without_artist_factors(spark):
    model = factor_model(spark, {"u": [1, 1]}, {})
    predictions_df = predict_leave_one_out(
        make_cells_df(spark, [("a", "u", 1.0)]), model
    )
    assert to_sorted_rows(predictions_df) == [("a", "u", 1.0, 0, None, None)]
