"""Test item-based (artist neighbour) recommendations against hand-computed results."""

import re

import pytest

from earshot.operators import joins
from earshot.operators.similarity import recommend_neighbours
from earshot.sources.tables import create_literal_df
from tests.checks import assert_tables_equal
from tests.datasets import make_cells_df, make_random_cells


def test_scores_explanations_tie_breaking_and_exclusions(spark):
    cells = [("a", "u", 4.0), ("b", "u", 2.0), ("zero", "u", 0.0), ("zero", "v", 0.0)]
    neighbours = [("a", "b", 0.9), ("a", "zero", 0.9), ("zero", "only via zero", 1.0)]
    neighbours += [
        ("a", "both", 0.1),
        ("b", "both", 0.5),
        ("a", "even", 0.2),
        ("b", "even", 0.4),
    ]
    neighbours += [("a", "tie 2", 0.1 + 1e-12), ("b", "tie 1", 0.2)]
    schema = "artist string, similar_artist string, similarity double"
    neighbours_df = create_literal_df(spark, neighbours, schema)
    assert sorted(
        recommend_neighbours(make_cells_df(spark, cells), neighbours_df, 3).collect()
    ) == [
        ("u", 1, "even", pytest.approx(1.6), 2, "a"),
        ("u", 2, "both", pytest.approx(1.4), 2, "b"),
        ("u", 3, "tie 1", pytest.approx(0.4), 1, "b"),
    ]


def test_contributions_are_shuffled_only_for_skewed_users(spark, monkeypatch, capsys):
    rows = make_random_cells(30, 20, 0.1)
    artists = sorted({artist for artist, *_ in rows})
    cells_df = make_cells_df(
        spark, rows + [(artist, "large", 2.0) for artist in artists[:20]]
    )
    neighbours = [
        (a, artists[n - k], 1 / k) for n, a in enumerate(artists) for k in (1, 2, 7)
    ]
    schema = "artist string, similar_artist string, similarity double"
    neighbours_df = create_literal_df(spark, neighbours, schema)

    def shuffles_contributions(df) -> bool:
        df.explain()
        return bool(
            re.search(r"hashpartitioning\(user_id#\d+, \w+#", capsys.readouterr().out)
        )

    baseline_df = recommend_neighbours(cells_df, neighbours_df, 3)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    skew_handled_df = recommend_neighbours(cells_df, neighbours_df, 3)
    assert shuffles_contributions(skew_handled_df) and not shuffles_contributions(
        baseline_df
    )
    assert_tables_equal(skew_handled_df, baseline_df)
