"""Test the pipeline from play counts to the imputed matrix on hand-checkable synthetic data."""

import pytest

from earshot.operators.ratings import rate_listens
from earshot.plans import matrix, profile, profile_sql, ratings
from earshot.sources.outputs import get_current_release
from earshot.sources.tables import read_listens
from tests.checks import assert_tables_equal, to_sorted_rows, run_sql
from tests.datasets import make_listen_row, write_tables

ROWS = [
    ("u1", "alpha", 50, 20.0, "Nov 2, 2009"),
    ("u1", "beta", 70, 20.0, "Nov 2, 2009"),
    ("u2", "beta", 70, 29.0, "Oct 29, 2002"),
    ("u2", "gamma", 100, 29.0, "Oct 29, 2002"),
    ("u2", "gamma", 80, 29.0, "Oct 29, 2002"),
    ("u3", "alpha", 1, 25.0, "Feb 1, 2007"),
    ("u3", "delta", 500, 25.0, "Feb 1, 2007"),
    ("u4", "beta", 120, 30.0, "Mar 15, 2006"),
    ("u5", "alpha", 40, None, "Feb 29, 2008"),
    ("u6", "zoë’s", 60, 100.0, "Jul 04, 2005"),
    ("u7", "gamma", 9, -1.0, "Dec 31, 2004"),
]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    listens = [
        make_listen_row(row_id, user, artist, plays, age=age, signup_date=signup_date)
        for row_id, (user, artist, plays, age, signup_date) in enumerate(ROWS)
    ]
    return write_tables(tmp_path_factory.mktemp("tiny"), listens=listens)


def test_ratings_round_half_to_even_after_tenure_penalty(spark, tiny_dir):
    rows = sorted(ratings.implicit_ratings(spark, tiny_dir).collect())
    assert [row.rating for row in rows] == [2, 4, 3, 5, 4, 1, None, 5, 2, 3, 1]
    unweighted_rows = sorted(
        ratings.implicit_ratings(spark, tiny_dir, tenure_weight=0).collect()
    )
    assert unweighted_rows[2].rating == 4


@pytest.mark.parametrize("plays", [[None, None], [-4, 1, 3], [7, 7]])
def test_ratings_are_null_when_play_counts_cannot_be_scaled(spark, tmp_path, plays):
    data_dir = write_tables(
        tmp_path, listens=[make_listen_row(n, "u", "a", p) for n, p in enumerate(plays)]
    )
    assert {
        row.rating for row in rate_listens(read_listens(spark, data_dir)).collect()
    } == {None}


def test_ratings_output_is_partitioned_by_age_group(spark, tiny_dir, output):
    ratings.implicit_ratings(spark, tiny_dir, output=output)
    release = get_current_release(spark, output)
    assert spark.read.parquet(f"{release.path('ratings')}/age_group=20-29").count() == 7
    assert release.read("ratings").filter("age_group IS NULL").count() == 3


def test_artist_fill_values(spark, tiny_dir):
    fill_values = [
        row.fill for row in sorted(matrix.artist_fill_values(spark, tiny_dir).collect())
    ]
    assert fill_values == pytest.approx([3.008772, 3.535088, 3.166667, 4.114035])


def test_wide_matrix_pads_four_artists_to_ten_columns(spark, tiny_dir):
    rows = to_sorted_rows(matrix.top_artist_wide_matrix(spark, tiny_dir))
    assert rows[2] == ("u3", None, None, 1, 0, *[None] * 6)


def test_leading_block_imputes_missing_cells_from_full_matrix(spark, tiny_dir):
    rows = sorted(matrix.leading_block_rows(spark, tiny_dir, size=2).collect())
    assert [row.ratings for row in rows] == [[2, pytest.approx(3.008772)], [4, 3]]
    assert [(row.n_missing, row.block_missing) for row in rows] == [(1, 1), (0, 1)]


def test_single_signup_date_is_both_first_and_last(spark, tmp_path):
    data_dir = write_tables(tmp_path, listens=[make_listen_row(1, "u", "a", 1)])
    rows = to_sorted_rows(profile.first_and_last_signups(spark, data_dir))
    assert [row[:2] for row in rows] == [("first", 1), ("last", 1)]


def test_profile_report_writes_preview_and_chart_tables(spark, tiny_dir, output):
    profile.listening_profile_report(spark, tiny_dir, output=output)
    report = get_current_release(spark, output)
    assert sorted(row.row_id for row in report.read("preview").collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]
    for name in ("top_play_rows", "plays_by_age_group", "plays_by_gender"):
        assert_tables_equal(
            report.read(name), run_sql(tiny_dir, getattr(profile_sql, name.upper()))
        )
