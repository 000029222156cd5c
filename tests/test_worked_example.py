"""Test jobs against hand-calculated results for eight synthetic listen records.

Plays sum to 800, so the mean is 100 and one rating point corresponds to 20 plays. The row with
400 plays is the outlier and is not rated. The rating matrix for ages 20 to 29 is:

           ann  bob  cy        mean  fill
    rock     3    4   5           4  3 + 4/9
    jazz     2    1             1.5  3 - 1.5/9
"""

from datetime import date, datetime
from math import sqrt

import pytest

from earshot.operators import matrix as matrix_operators
from earshot.plans import (
    backtests,
    clusters,
    ingest,
    matrix,
    pools,
    profile,
    ratings,
    recommendations,
    scoring,
    updates,
)
from earshot.sources.outputs import get_current_release
from earshot.sources.tables import create_literal_df
from tests.checks import assert_tables_equal, to_sorted_rows
from tests.datasets import make_listen_lines, csv_line, make_listen_row, write_tables

NOON = datetime(2024, 1, 1, 12)
JAZZ_FILL_VALUE = 3 - 1.5 / 9
LISTENS = [
    make_listen_row(1, "ann", "rock", 20),
    make_listen_row(2, "ann", "rock", 40),
    make_listen_row(3, "ann", "jazz", 40, country="Sudland"),
    make_listen_row(
        4, None, "rock", 400, age=120.0, gender="F", signup_date="Feb 30, 2006"
    ),
    make_listen_row(5, "bob", "rock", 80, gender="m", age=21.0),
    make_listen_row(6, "bob", "jazz", 20, gender="m", age=21.0),
    make_listen_row(7, "cy", "rock", 100, country=None, signup_date="Jan 1, 2009"),
    make_listen_row(8, "di", "folk", 100, age=60.0),
]
JAZZ_CELLS = [("jazz", "ann", 2.0), ("jazz", "bob", 1.0)]
ROCK_CELLS = [("rock", "ann", 3.0), ("rock", "bob", 4.0), ("rock", "cy", 5.0)]


def vectors(key_col: str, **first_factors: float) -> list[dict]:
    return [
        {key_col: key, "factors": [value] + [0.0] * 13}
        for key, value in first_factors.items()
    ]


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    probes = [(0, 2), (1, 0), (2, 1), (0, -1)]
    requests = [
        (1, "cy", "jazz"),
        (1, "cy", "jazz"),
        (2, "bob", "folk"),
        (3, "ann", "folk"),
    ]
    # Deliberately malformed lines: blank, truncated, invalid encoding and non-numeric plays.
    malformed_lines = [b"", b"9,eve", b"\x81", csv_line(LISTENS[0] | {"plays": "many"})]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        listens=LISTENS,
        # These updates lower the mean play count to 80, so one rating point is 16 plays.
        listen_updates=[
            {"update_id": 1, "counted_at": NOON, **LISTENS[6], "plays": 4},
            {
                "update_id": 2,
                "counted_at": NOON,
                **make_listen_row(9, "eve", "folk", 16),
            },
        ],
        new_users=[
            {"row_id": 1, "user_id": "ann", "age": 70.0, "requested_at": NOON},
            {"row_id": 2, "user_id": "cy", "age": 70.0, "requested_at": NOON},
            {"row_id": 3, "user_id": None, "age": 20.0, "requested_at": NOON},
        ],
        cell_probes=[
            {"probe_id": n, "artist_pos": artist_pos, "user_pos": user_pos}
            for n, (artist_pos, user_pos) in enumerate(probes)
        ],
        listen_lines=make_listen_lines(
            {
                "a": [b"names", *map(csv_line, LISTENS)],
                "b": [b"names", *malformed_lines],
            }
        ),
        score_requests=[
            {"request_id": n, "user_id": user, "artist": artist, "requested_at": NOON}
            for n, user, artist in requests
        ],
        watchlist=[
            {"entry_id": n, "artist": a} for n, a in enumerate(["jazz", "jazz", "folk"])
        ],
        user_factors=vectors("user_id", ann=1.0, cy=3.0),
        artist_factors=vectors("artist", rock=2.0, jazz=4.0),
        cluster_centers=[
            {"cluster_id": cluster_id, "feature": "age", "weight": age}
            for cluster_id, age in enumerate([20.0, 80.0, 900.0])
        ],
    )


EXPECTED_ROWS_BY_JOB = {
    ingest.csv_reject_counts: [
        ("a", "accepted", 7),
        ("a", "date", 1),
        ("a", "header", 1),
    ]
    + [
        ("b", outcome, 1)
        for outcome in ("blank", "encoding", "header", "number", "structure")
    ],
    profile.signup_date_keys: sorted(
        [(row_id, date(2006, 3, 7), 20060307) for row_id in (1, 2, 3, 5, 6, 8)]
        + [(4, None, None), (7, date(2009, 1, 1), 20090101)]
    ),
    profile.listen_null_counts: sorted(
        [
            (name, 0, 8)
            for name in ("row_id", "artist", "plays", "gender", "age", "signup_date")
        ]
        + [("user_id", 1, 7), ("artist_id", 8, 0), ("country", 1, 7)]
    ),
    profile.listens_without_outlier: [
        (1, "ann", "rock", 20),
        (2, "ann", "rock", 40),
        (3, "ann", "jazz", 40),
        (5, "bob", "rock", 80),
        (6, "bob", "jazz", 20),
        (7, "cy", "rock", 100),
        (8, "di", "folk", 100),
    ],
    profile.demographic_value_counts: [
        ("age_group", "20-29", 6, 3, 1),
        ("age_group", "60-69", 1, 1, 2),
        ("country", "Norland", 6, 3, 1),
        ("country", "Sudland", 1, 1, 2),
        ("gender", "F", 1, 0, 3),
        ("gender", "f", 5, 3, 1),
        ("gender", "m", 2, 1, 2),
    ],
    ratings.rating_distribution: [
        (1, 2, 2 / 7),
        (2, 2, 2 / 7),
        (4, 1, 1 / 7),
        (5, 2, 2 / 7),
    ],
    ratings.cohort_listens_sorted: [
        (1, 2, "ann", "rock", 1.0),
        (2, 3, "ann", "rock", 2.0),
        (3, 0, "ann", "jazz", 2.0),
        (5, 4, "bob", "rock", 4.0),
        (6, 1, "bob", "jazz", 1.0),
        (7, 5, "cy", "rock", 5.0),
    ],
    matrix.top_artists_per_age_group: [
        ("20-29", 1, "rock", 12.0, 3),
        ("20-29", 2, "jazz", 3.0, 2),
        ("60-69", 1, "folk", 5.0, 1),
    ],
    matrix.artists_per_user_histogram: [(1, 1), (2, 2)],
    matrix.multi_listener_cells: [(*cell, 2) for cell in JAZZ_CELLS]
    + [(*cell, 3) for cell in ROCK_CELLS],
    matrix.matrix_axis_positions: [
        ("artist", "jazz", 0),
        ("artist", "rock", 1),
        ("user", "ann", 0),
        ("user", "bob", 1),
        ("user", "cy", 2),
    ],
    matrix.artist_listeners: JAZZ_CELLS,
    matrix.top_artist_long_matrix: [
        ("jazz", "ann", 2, 2.0),
        ("jazz", "bob", 2, 1.0),
        ("rock", "ann", 1, 3.0),
        ("rock", "bob", 1, 4.0),
        ("rock", "cy", 1, 5.0),
    ],
    scoring.score_requested_pairs: [
        (1, "cy", "jazz", "scored", 12.0),
        (2, "bob", "folk", "unknown_user", None),
        (3, "ann", "folk", "unknown_artist", None),
    ],
    clusters.feature_vocabulary: [
        ("age", 0, 8),
        ("country=Norland", 4, 6),
        ("country=Sudland", 5, 1),
        ("gender=F", 1, 1),
        ("gender=f", 2, 5),
        ("gender=m", 3, 2),
    ],
    clusters.demographic_features: [
        (1, 25.0, False, 2, 4, 6),
        (2, 25.0, False, 2, 4, 6),
        (3, 25.0, False, 2, 5, 6),
        (4, 120.0, False, 1, 4, 6),
        (5, 21.0, False, 3, 4, 6),
        (6, 21.0, False, 3, 4, 6),
        (7, 25.0, False, 2, None, 6),
        (8, 60.0, False, 2, 4, 6),
    ],
    pools.cluster_rating_counts: [(0, "jazz", 1, 1), (0, "jazz", 2, 1)]
    + [(0, "rock", rating, 1) for rating in (1, 2, 4, 5)]
    + [(1, "folk", 5, 1)],
    recommendations.top_artists_per_user: [("cy", 1, "jazz", 12.0)],
    profile.listen_validation_counts: [
        ("age_implausible", 1, 4),
        ("gender_unknown", 1, 4),
        ("label_missing", 1, 4),
        ("pair_repeated", 1, 2),
        ("plays_invalid", 0, None),
        ("profile_conflict", 3, 1),
        ("signup_invalid", 1, 4),
    ],
    ratings.cohort_user_profiles: [
        ("ann", "f", 25.0, "Sudland"),
        ("bob", "m", 21.0, "Norland"),
        ("cy", "f", 25.0, None),
    ],
    ratings.signup_tenure_report: [
        (
            200603,
            *[date(2006, 3, 7)] * 2,
            6,
            3,
            50.0,
            2.5,
            0.05 * 29_794 / 20_090_101,
            0,
        ),
        (200901, *[date(2009, 1, 1)] * 2, 1, 1, 100.0, 5.0, 0.0, 0),
    ],
    matrix.matrix_summary_per_age_group: sorted(
        [("20-29", 2, 3, 5, 1, 3.0, 1 / 6), ("60-69", 1, 1, 1, 0, 5.0, 0.0)]
        + [
            (f"{age}-{age + 9}", 0, 0, 0, 0, None, None)
            for age in (0, 10, 30, 40, 50, 70, 80, 90)
        ]
    ),
    matrix.cells_at_positions: [
        (0, "jazz", "cy", None, JAZZ_FILL_VALUE),
        (1, "rock", "ann", 3.0, 3.0),
        (2, None, "bob", None, None),
        (3, "jazz", None, None, None),
    ],
    scoring.factor_rmse: [
        ("filled", 4, sqrt((1 + 4 + 1 + (12 - JAZZ_FILL_VALUE) ** 2) / 4)),
        ("observed", 3, sqrt((1 + 4 + 1) / 3)),
    ],
    scoring.prediction_error_by_country: [("Sudland", 2, 1, 0.5, 1.5, sqrt(2.5))],
    clusters.cluster_profiles: [
        (0, 6, 3, 142 / 6, "Norland"),
        (1, 2, 1, 90.0, "Norland"),
        (2, 0, 0, None, None),
    ],
    recommendations.hybrid_recommendations: [
        (1, 1, "ann", "demographic", "folk"),
        (2, 1, "cy", "history", "jazz"),
        (3, 1, None, "demographic", "rock"),
        (3, 2, None, "demographic", "jazz"),
    ],
    recommendations.similar_artists: [
        ("jazz", 1, "rock", 2, 10 / sqrt(50 * 5)),
        ("rock", 1, "jazz", 2, 10 / sqrt(50 * 5)),
    ],
    backtests.cold_start_backtest: [
        ("cluster", 0, 1, 1, 1, 1.0),
        ("popular", 0, 1, 1, 1, 1.0),
    ],
    backtests.recommendation_hit_rates: [
        ("factors", 2, 1, 0.5, 0.5, 1),
        ("popular", 2, 2, 1.0, 1.0, 1),
    ],
    updates.rating_shift_after_updates: [
        ("inserted", 0, 1, 1),
        ("kept", 0, 0, 1),
        ("kept", 1, 1, 2),
        ("kept", 2, 2, 2),
        ("kept", 4, 5, 1),
        ("kept", 5, 5, 1),
        ("updated", 5, 1, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_result(spark, example, job):
    assert to_sorted_rows(job(spark, example)) == [
        pytest.approx(row) for row in EXPECTED_ROWS_BY_JOB[job]
    ]


def test_candidates_are_cross_joined_with_history_using_profile_country(
    spark, tmp_path
):
    watchlist = [
        {"entry_id": n, "artist": name} for n, name in enumerate(["jazz", "folk"])
    ]
    data_dir = write_tables(tmp_path, listens=LISTENS, watchlist=watchlist)
    assert to_sorted_rows(matrix.candidate_history_pairs(spark, data_dir)) == [
        ("jazz", 1, "ann", "Sudland", "rock", 1.0),
        ("jazz", 2, "ann", "Sudland", "rock", 2.0),
        ("jazz", 3, "ann", "Sudland", "jazz", 2.0),
        ("jazz", 5, "bob", "Norland", "rock", 4.0),
        ("jazz", 6, "bob", "Norland", "jazz", 1.0),
        ("jazz", 7, "cy", None, "rock", 5.0),
    ]


def test_tenure_adjustment_lowers_only_boundary_ratings(spark, tmp_path):
    plays = [70, 50, 180]
    listens = [
        make_listen_row(n, "u", "a", play_count) for n, play_count in enumerate(plays)
    ]
    listens.append(make_listen_row(3, "v", "a", None, signup_date="Jan 1, 2009"))
    report_df = ratings.signup_tenure_report(
        spark, write_tables(tmp_path, listens=listens)
    )
    assert to_sorted_rows(report_df.select("signup_month", "n_lowered")) == [
        (200603, 1),
        (200901, 0),
    ]


def test_profile_report_previews_raw_dates_and_includes_chart_tables(
    spark, example, output
):
    profile.listening_profile_report(spark, example, output=output)
    release = get_current_release(spark, output)
    assert [
        row.asDict() for row in sorted(release.read("preview").collect())
    ] == LISTENS[:5]
    for chart_job in (
        profile.plays_by_age_group,
        profile.plays_by_gender,
        profile.top_play_rows,
    ):
        assert_tables_equal(release.read(chart_job.__name__), chart_job(spark, example))


def test_quantiles_preserve_input_values_beyond_double_precision(spark, tmp_path):
    plays = [3, 3, 3, 2**53 + 1, 2**53 + 1]
    listens = [
        make_listen_row(n, "u", "a", play_count) for n, play_count in enumerate(plays)
    ]
    quantiles_df = profile.approx_play_quantiles(
        spark, write_tables(tmp_path, listens=listens)
    )
    assert [row[3] for row in to_sorted_rows(quantiles_df)] == [3, 2**53 + 1, 2**53 + 1]


def test_missing_pair_count_is_null_not_zero_on_overflow(spark, example, monkeypatch):
    schema = (
        "age_group string, n_artists long, n_users long, n_cells long, n_missing long"
    )
    overflow_df = create_literal_df(
        spark, [("20-29", 4 * 10**9, 4 * 10**9, 10**10, None)], schema
    )
    monkeypatch.setattr(
        matrix_operators, "matrix_summary", lambda *_, **__: overflow_df
    )
    summary_df = matrix.matrix_summary_per_age_group(spark, example)
    missing_counts = dict(summary_df.select("age_group", "n_missing").collect())
    assert (missing_counts["20-29"], missing_counts["30-39"]) == (None, 0)
