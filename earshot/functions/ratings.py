"""Rating formulas: implicit ratings from plays, imputation of missing ones, and group consensus."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

MIN_RATING = 1
MAX_RATING = 5
RATINGS = range(MIN_RATING, MAX_RATING + 1)

# Default weights: how much an early signup lowers a rating, and how strongly an artist's own
# mean is damped when imputing missing ratings.
TENURE_WEIGHT = 0.05
FILL_BIAS = 3.0

# Each repeat of a rating halves the distance between the consensus score and its limit. A double
# has 53 bits of precision and the limit changes at most once per rating, so further repeats do not
# affect the result.
SATURATING_REPEATS = 128


def implicit_rating(
    plays: Column,
    signup_key: Column,
    mean_plays: float,
    last_signup_key: int,
    tenure_weight: float = TENURE_WEIGHT,
) -> Column:
    """Compute a whole-number rating from 1 to 5: plays relative to the mean, minus a tenure penalty.

    Uses half-to-even rounding. The rating is null if either column is null.
    """
    base_rating = least(lit(float(MAX_RATING)), plays / mean_plays * MAX_RATING)
    tenure_penalty = tenure_correction(signup_key, last_signup_key, tenure_weight)
    rating = rint(greatest(lit(float(MIN_RATING)), base_rating - tenure_penalty))
    return when(plays.isNotNull() & signup_key.isNotNull(), rating)


def tenure_correction(
    signup_key: Column, last_signup_key: int, tenure_weight: float
) -> Column:
    """Compute the rating penalty for older accounts, which have had longer to accumulate plays."""
    return tenure_weight * (last_signup_key - signup_key) / last_signup_key


def fill_value(
    artist_mean: Column, overall_mean: Column, bias: float = FILL_BIAS
) -> Column:
    """Impute an artist's missing ratings as the overall mean, shifted toward the artist's mean."""
    adjustment = coalesce(try_divide(artist_mean, overall_mean * bias), lit(0.0))
    return overall_mean + signum(artist_mean - overall_mean) * adjustment


def consensus_score(count_cols: Mapping[int, str], neutral: float | None) -> Column:
    """Reduce a group's ratings, in descending order, to a score that rewards agreement.

    Each rating is averaged with the running score. One is added if both are above ``neutral`` and
    subtracted if both are below it. Because the order is fixed, the result depends only on the
    count of each rating, which avoids collecting a group's ratings into a list.

    Args:
        count_cols: maps each rating to the name of the column that holds its count.
        neutral: the rating that is neither positive nor negative. If None, ratings are only
            averaged.
    """
    rating_arrays = ", ".join(
        f"array_repeat({rating}D, int(least({count_cols[rating]}, {SATURATING_REPEATS})))"
        for rating in sorted(count_cols, reverse=True)
    )
    neutral_rating = lit(neutral).cast("double")

    def update_score(score: Column, rating: Column) -> Column:
        agreement = (
            when(least(score, rating) > neutral_rating, 1.0)
            .when(greatest(score, rating) < neutral_rating, -1.0)
            .otherwise(0.0)
        )
        return coalesce((score + rating) / 2 + agreement, rating)

    return aggregate(
        expr(f"concat({rating_arrays})"), expr("double(NULL)"), update_score
    )
