"""Test the gradient-step and stored-model scoring jobs against a dense NumPy reference."""

import numpy as np
import pytest

from earshot.plans import scoring
from tests.checks import DenseRatingMatrix, to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def steps(messy_dir) -> dict[str, tuple[list[str], np.ndarray, np.ndarray]]:
    """Return the user and artist IDs with their factors before and after one gradient step."""
    dense = DenseRatingMatrix.of_cohort(messy_dir)
    user_factors, artist_factors = dense.stored_factors(messy_dir)
    residuals = np.nan_to_num(dense.observed - artist_factors @ user_factors.T)
    new_user_factors = user_factors + 2 * 0.01 * (
        residuals.T @ artist_factors - 5 * user_factors
    )
    residuals = np.nan_to_num(dense.observed - artist_factors @ new_user_factors.T)
    new_artist_factors = artist_factors + 2 * 0.01 * (
        residuals @ new_user_factors - 5 * artist_factors
    )
    return {
        "user": (dense.users, user_factors, new_user_factors),
        "artist": (dense.artists, artist_factors, new_artist_factors),
    }


def test_requests_are_scored_with_stored_factors(spark, messy_dir):
    user_factors = dict(to_sorted_rows(run_sql(messy_dir, "FROM user_factors")))
    artist_factors = dict(to_sorted_rows(run_sql(messy_dir, "FROM artist_factors")))
    rows = scoring.score_requested_pairs(spark, messy_dir).collect()
    assert sorted(row.request_id for row in rows) == list(range(200))
    for row in rows:
        if row.user_id in user_factors and row.artist in artist_factors:
            expected = "scored", pytest.approx(
                np.dot(user_factors[row.user_id], artist_factors[row.artist])
            )
        else:
            expected = (
                "unknown_artist" if row.user_id in user_factors else "unknown_user"
            ), None
        assert (row.status, row.prediction) == expected
