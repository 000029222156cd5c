"""Accuracy tests for approximate aggregates on a table large enough to make every sketch lossy."""

import random

import pytest

from earshot.plans import profile, profile_sql
from tests.checks import to_sorted_rows, run_sql
from tests.datasets import (
    append_to_table,
    make_listen_row,
    make_messy_tables,
    write_tables,
)


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory) -> str:
    rng = random.Random(0)
    edge_cases = [
        make_listen_row(-1, None, "", 1, country="Lonely", age=95.0),
        *make_messy_tables()["listens"],
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("long_tail"), listens=edge_cases)
    for part in range(3):
        rows = [
            make_listen_row(
                10_000 + 3 * n + part,
                f"user {rng.randrange(60_000)}",
                f"band {int(10 ** rng.uniform(0, 9))}",
                int(rng.lognormvariate(6, 2)),
                country=f"land {int(rng.expovariate(1))}",
                age=rng.gauss(25, 8),
            )
            for n in range(40_000)
        ]
        append_to_table(data_dir, "listens", rows)
    return data_dir


def test_distinct_counts(spark, long_tail_dir):
    exact_rows = to_sorted_rows(
        run_sql(long_tail_dir, profile_sql.EXACT_DISTINCT_COUNTS)
    )
    approx_rows = to_sorted_rows(profile.approx_distinct_counts(spark, long_tail_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_percentiles(spark, long_tail_dir):
    plays = dict(
        to_sorted_rows(run_sql(long_tail_dir, profile_sql.SORTED_PLAYS_BY_AGE_GROUP))
    )
    rows = to_sorted_rows(profile.approx_play_quantiles(spark, long_tail_dir))
    assert [row[:2] for row in rows] == [
        (group, pct) for group in plays for pct in (50, 90, 99)
    ]
    for group, pct, n_rows, estimate in rows:
        assert n_rows == len(plays[group])
        ranks = [
            rank for rank, value in enumerate(plays[group], 1) if value == estimate
        ]
        assert (
            min(abs(rank - n_rows * pct / 100) for rank in ranks) <= 0.001 * n_rows + 1
        )


def test_frequent_artists(spark, long_tail_dir):
    exact_counts = dict(
        to_sorted_rows(run_sql(long_tail_dir, profile_sql.ROWS_PER_ARTIST))
    )
    total = sum(exact_counts.values())
    rows = profile.approx_frequent_artists(spark, long_tail_dir).collect()
    assert {row.artist for row in rows} >= {
        a for a, n in exact_counts.items() if n >= 0.002 * total
    }
    for artist, approx_count, total_rows in rows:
        assert total_rows == total
        assert exact_counts[artist] >= 0.0016 * total
        assert abs(approx_count - exact_counts[artist]) <= 0.0002 * total
