"""Convert play counts to implicit ratings and aggregate them into rating matrix cells."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, floor

from earshot.functions import ages
from earshot.functions.dates import date_from_key, date_key
from earshot.functions.ratings import (
    RATINGS,
    TENURE_WEIGHT,
    implicit_rating,
    tenure_correction,
)


@dataclass(frozen=True)
class RatingScale:
    """Global statistics of the listens table, used to compute each row's rating."""

    mean_plays: float | None
    max_plays: int | None
    last_signup_key: int | None
    tenure_weight: float = TENURE_WEIGHT

    @classmethod
    def fit(
        cls, listens: DataFrame, tenure_weight: float = TENURE_WEIGHT
    ) -> RatingScale:
        """Fit the scale to ``listens`` in one pass over two columns."""
        stats = listens.agg(avg("plays"), F.max("plays"), date_key(F.max("signup_day")))
        return cls(*stats.first(), tenure_weight)

    def rate(self, listens: DataFrame, name: str = "rating") -> DataFrame:
        """Add a rating column to a batch or streaming DataFrame without a shuffle.

        The rating is null for rows with the maximum play count, which are treated as outliers, and
        for rows missing a play count or signup day.
        """
        if not self.mean_plays or self.last_signup_key is None:
            return listens.withColumn(name, expr("double(NULL)"))
        rating = implicit_rating(
            expr(f"nullif(plays, {self.max_plays}L)"),
            date_key("signup_day"),
            self.mean_plays,
            self.last_signup_key,
            self.tenure_weight,
        )
        return listens.withColumn(name, rating)


def rate_listens(listens: DataFrame, tenure_weight: float = TENURE_WEIGHT) -> DataFrame:
    """Add ``age_group`` and ``rating`` columns, using a scale fitted to ``listens``."""
    with_age_group = listens.withColumn("age_group", ages.age_group())
    return RatingScale.fit(listens, tenure_weight).rate(with_age_group)


def select_cohort(
    listens: DataFrame, age_group: str = ages.DEFAULT_COHORT
) -> DataFrame:
    """Filter to one age group. Compute ratings first so that the scale is fitted on all ages."""
    return listens.filter(ages.in_age_group(age_group))


def build_rating_cells(rated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a sparse rating matrix (one per ``by`` group) with a row per observed artist-user pair.

    Ratings for duplicate pairs are summed. A pair with only null ratings gets a rating of 0.
    """
    keys = [*by, "artist", "user_id"]
    valid_rows = rated.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return valid_rows.groupBy(*keys).agg(expr("coalesce(sum(rating), 0D) AS rating"))


def compute_rating_shares(rated: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``row_share`` for each observed ``rating``."""
    count_structs = ", ".join(
        f"named_struct('rating', {rating}, 'n_rows', count_if(rating = {rating}))"
        for rating in RATINGS
    )
    return (
        rated.selectExpr(
            f"array({count_structs}) AS tallies", "count(rating) AS n_rated"
        )
        .selectExpr("inline(tallies)", "n_rated")
        .filter("n_rows > 0")
        .selectExpr("rating", "n_rows", "n_rows / n_rated AS row_share")
    )


def ratings_by_signup_month(listens: DataFrame, scale: RatingScale) -> DataFrame:
    """Summarize plays, ratings and the effect of the tenure correction per ``signup_month``."""
    rated = replace(scale, tenure_weight=0.0).rate(scale.rate(listens), "uncorrected")
    signup_key = date_key("signup_day")
    correction = tenure_correction(
        signup_key, scale.last_signup_key or 1, scale.tenure_weight
    )
    return (
        rated.filter("signup_day IS NOT NULL")
        .groupBy(floor(signup_key / 100).cast("int").alias("signup_month"))
        .agg(
            date_from_key(F.min(signup_key)).alias("first_signup"),
            date_from_key(F.max(signup_key)).alias("last_signup"),
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            avg("plays").alias("mean_plays"),
            avg("rating").alias("mean_rating"),
            avg(correction).alias("mean_correction"),
            expr("count_if(uncorrected > rating) AS n_lowered"),
        )
    )
