"""All test values, including the malformed dates, are synthetic."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from earshot.functions import ages, dates, missing, vectors
from earshot.functions.ratings import RATINGS, consensus_score, fill_value
from earshot.sources.tables import create_literal_df

COUNT_COLUMNS = {rating: f"n{rating}" for rating in RATINGS}
COUNT_SCHEMA = ", ".join(f"{column} bigint" for column in COUNT_COLUMNS.values())


def evaluate(spark, expression, schema: str, rows) -> list:
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_parse_signup_date_requires_valid_date_and_exact_format(spark):
    valid = {"Mar 7, 2006": date(2006, 3, 7), "fEB 09, 2008": date(2008, 2, 9)}
    valid |= {"Feb 29, 2000": date(2000, 2, 29), "Oct 10, 1582": date(1582, 10, 10)}
    invalid = [
        None,
        "",
        "Feb 29, 1900",
        "Apr 31, 2005",
        "Mar 0, 2006",
        "Mar 7, 0999",
        "Mar 7,2006",
    ]
    invalid += [
        "March 7, 2006",
        "Mar 7, 2006\n",
        " Mar 7, 2006",
        "Mar ７, 2006",
        "Mrz 7, 2006",
    ]
    rows = zip([*valid, *invalid])
    parsed = evaluate(spark, dates.parse_signup_date(col("x")), "x string", rows)
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@settings(max_examples=15, deadline=None)
@given(days=st.lists(st.dates(min_value=date(1000, 1, 1)), min_size=20, max_size=50))
def test_date_keys_round_trip_and_preserve_order(spark, days):
    keys = evaluate(spark, dates.date_key("x"), "x date", zip(sorted(days)))
    assert keys == sorted(keys)
    assert evaluate(spark, dates.date_from_key(col("x")), "x int", zip(keys)) == sorted(
        days
    )


def test_age_groups_include_their_lower_bound(spark):
    expected = {
        0.0: "0-9",
        math.nextafter(20, 0): "10-19",
        20.0: "20-29",
        29.5: "20-29",
    }
    expected |= {99.9: "90-99"} | dict.fromkeys(
        [100.0, -0.1, 1e300, math.inf, math.nan, None]
    )
    rows = list(zip(expected))
    assert evaluate(spark, ages.age_group(), "age double", rows) == list(
        expected.values()
    )
    in_group = evaluate(spark, ages.in_age_group("20-29"), "age double", rows)
    assert [age for age, is_member in zip(expected, in_group) if is_member] == [
        20.0,
        29.5,
    ]


def test_converts_nan_and_non_finite_values_to_null(spark):
    rows = list(zip([1.0, math.nan, -math.inf, None]))
    assert evaluate(spark, missing.nan_to_null("x"), "x double", rows) == [
        1,
        None,
        -math.inf,
        None,
    ]
    assert evaluate(spark, missing.finite_or_null("x"), "x double", rows) == [
        1,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("rank", [0, 1, 14, 300])
def test_dot_product(spark, rank):
    vector = [float(k) for k in range(rank)]
    schema = "u array<double>, v array<double>"
    rows = [(vector, vector), (vector, None)]
    products = evaluate(spark, vectors.dot("u", "v", rank), schema, rows)
    assert products == [sum(k * k for k in range(rank)), None]


def test_fill_value_shifts_global_mean_toward_artist_score(spark):
    rows = [(1.0, 3.0), (3.0, 3.0), (5.0, 3.0), (0.0, 0.0)]
    fill_values = evaluate(
        spark, fill_value(col("own"), col("all")), "own double, all double", rows
    )
    assert fill_values == pytest.approx([3 - 1 / 9, 3, 3 + 5 / 9, 0])


def test_consensus_score_matches_hand_computed_values(spark):
    expected = {
        (5,): 5,
        (5, 5): 6,
        (5, 5, 5): 6.5,
        (5, 1): 3,
        (5, 1, 1): 2,
        (2, 1): 0.5,
    }
    expected |= {(3, 3): 3, (5, 5, 5, 1, 1): 2.375, (): None}
    rows = [[ratings.count(rating) for rating in RATINGS] for ratings in expected]
    scores = evaluate(spark, consensus_score(COUNT_COLUMNS, 3.0), COUNT_SCHEMA, rows)
    assert scores == list(expected.values())


@settings(max_examples=25, deadline=None)
@given(
    groups=st.lists(
        st.tuples(*[st.integers(0, 3) | st.integers(0, 3000)] * 5),
        min_size=20,
        max_size=40,
    ),
    neutral=st.none()
    | st.floats(0, 6)
    | st.builds(math.nextafter, st.sampled_from(RATINGS), st.sampled_from([0, 9])),
)
def test_consensus_score_from_counts_exactly_matches_sequential_fold(
    spark, groups, neutral
):
    def fold_ratings(counts: tuple) -> float | None:
        ratings = [rating for rating, n in zip(RATINGS, counts) for _ in range(n)]
        score = ratings.pop() if ratings else None
        for rating in reversed(ratings):
            signs = [
                (x > neutral) - (x < neutral)
                for x in (score, rating)
                if neutral is not None
            ]
            score = (score + rating) / 2 + int(sum(signs) / 2)
        return score

    scores = evaluate(
        spark, consensus_score(COUNT_COLUMNS, neutral), COUNT_SCHEMA, groups
    )
    assert scores == [fold_ratings(counts) for counts in groups]
