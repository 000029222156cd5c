from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from earshot.operators.relisting import refresh_top_lists, top_lists
from earshot.plans.ratings_sql import COHORT_RATING_CELLS
from earshot.plans.updates import refresh_recommendations, refresh_user_factors
from earshot.plans.updates_sql import MERGE_LISTEN_UPDATES
from earshot.sources.outputs import get_current_release
from tests.checks import to_sorted_rows, run_sql
from tests.datasets import make_cells_df, factor_model, write_tables


def load_ratings_by_user(data_dir: str) -> dict[str, dict[str, float]]:
    ratings = defaultdict(dict)
    for artist, user, rating in to_sorted_rows(run_sql(data_dir, COHORT_RATING_CELLS)):
        ratings[user][artist] = rating
    return ratings


def test_only_changed_and_new_users_are_refitted(spark, data_dir, tmp_path, output):
    merged_dir = write_tables(
        tmp_path, listens=run_sql(data_dir, MERGE_LISTEN_UPDATES).to_pylist()
    )
    old_ratings = load_ratings_by_user(data_dir)
    new_ratings = load_ratings_by_user(merged_dir)
    user_factors = dict(to_sorted_rows(run_sql(data_dir, "FROM user_factors")))
    artist_factors = dict(to_sorted_rows(run_sql(data_dir, "FROM artist_factors")))
    expected = {}
    for user, ratings in new_ratings.items():
        known_artists = [artist for artist in ratings if artist in artist_factors]
        outcome = (
            "added"
            if user not in user_factors
            else "kept" if ratings == old_ratings[user] else "refitted"
        )
        expected[user] = outcome, len(known_artists)
        if outcome != "kept":
            design_matrix = np.vstack(
                [np.sqrt(5) * np.eye(14), *map(artist_factors.get, known_artists)]
            )
            user_factors[user] = np.linalg.lstsq(
                design_matrix, [0] * 14 + [*map(ratings.get, known_artists)]
            )[0]
    assert {outcome for outcome, _ in expected.values()} == {
        "added",
        "refitted",
        "kept",
    }

    rows = refresh_user_factors(spark, data_dir, output=output).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 14 * len(new_ratings)
    for user, component, outcome, n_cells, factor in rows:
        assert (outcome, n_cells) == expected[user]
        assert abs(factor - user_factors[user][component - 1]) < 1e-9
    stored_rows = get_current_release(spark, output).read("user_factors").collect()
    assert sorted(user for user, _ in stored_rows) == sorted(user_factors)
    assert all(
        np.allclose(factors, user_factors[user]) for user, factors in stored_rows
    )


def brute_force_recommendations(
    ratings: dict, user_factors: dict, artist_factors: dict
) -> dict[tuple, tuple]:
    """Score all unrated pairs and return the rank and prediction of each user's top 10 artists."""
    catalog = {
        artist for user_ratings in ratings.values() for artist in user_ratings
    } & set(artist_factors)
    recs = {}
    for user in ratings.keys() & user_factors.keys():
        scores = {
            a: float(np.dot(user_factors[user], artist_factors[a]))
            for a in catalog - set(ratings[user])
        }
        top_artists = sorted(
            scores, key=lambda artist: (-round(scores[artist], 9), artist)
        )[:10]
        recs |= {
            (user, artist): (rank, scores[artist])
            for rank, artist in enumerate(top_artists, 1)
        }
    return recs


def test_incremental_refresh_matches_full_recompute(spark, data_dir, tmp_path, output):
    rows = refresh_recommendations(spark, data_dir, output=output).collect()
    release = get_current_release(spark, output)
    merged_dir = write_tables(
        tmp_path, listens=run_sql(data_dir, MERGE_LISTEN_UPDATES).to_pylist()
    )
    artist_factors = dict(to_sorted_rows(run_sql(data_dir, "FROM artist_factors")))
    old_user_factors = dict(to_sorted_rows(run_sql(data_dir, "FROM user_factors")))
    old_recs = brute_force_recommendations(
        load_ratings_by_user(data_dir), old_user_factors, artist_factors
    )
    new_recs = brute_force_recommendations(
        load_ratings_by_user(merged_dir),
        dict(to_sorted_rows(release.read("user_factors"))),
        artist_factors,
    )

    assert sorted(row[:2] for row in rows) == sorted(old_recs.keys() | new_recs.keys())
    for user, artist, old_rank, new_rank, outcome, prediction in rows:
        assert old_rank == old_recs.get((user, artist), [None])[0]
        assert (new_rank, prediction) == pytest.approx(
            new_recs.get((user, artist), (None, None))
        )
        matched_outcome = "kept" if old_rank == new_rank else "moved"
        assert outcome == (
            "entered" if not old_rank else "left" if not new_rank else matched_outcome
        )
    assert sorted(release.read("changes").collect()) == sorted(
        r for r in rows if r[4] != "kept"
    )
    assert release.read("recommendations").count() == len(new_recs)


def test_refresh_applies_catalog_changes_to_unchanged_users_and_breaks_ties_by_name(
    spark,
):
    users = {"up": [1, 0], "down": [0, 1], "zero": [0, 0]}
    retained_artists = {"b": [3, 1], "c": [2, 2], "d": [1, 3], "e": [0, 0]}
    cells_df = make_cells_df(spark, [("b", "zero", 0.0)])
    old_model = factor_model(spark, users, retained_artists | {"gone": [9, 0]})
    new_model = factor_model(spark, users, retained_artists | {"arrived": [0, 2.5]})
    new_model = replace(
        new_model, users=new_model.users.selectExpr("*", "'kept' AS outcome")
    )
    assert to_sorted_rows(
        refresh_top_lists(
            top_lists(old_model, cells_df, 2), old_model.artists, new_model, cells_df, 2
        )
    ) == [
        *[("down", 1, "d", 3.0), ("down", 2, "arrived", 2.5)],
        *[("up", 1, "b", 3.0), ("up", 2, "c", 2.0)],
        *[("zero", 1, "arrived", 0.0), ("zero", 2, "c", 0.0)],
    ]
