"""Jobs that derive implicit ratings from listens and select an age cohort to model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from earshot.functions.ages import DEFAULT_COHORT
from earshot.functions.ratings import TENURE_WEIGHT
from earshot.operators.profile import user_profiles
from earshot.operators.ranking import number_rows
from earshot.operators.ratings import (
    RatingScale,
    rate_listens,
    compute_rating_shares,
    ratings_by_signup_month,
    select_cohort,
)
from earshot.plans.inputs import load_cohort_cells, load_rated_cohort
from earshot.sources.outputs import Release, publish
from earshot.sources.tables import read_listens


def implicit_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    tenure_weight: float = TENURE_WEIGHT,
    output: str | None = None,
) -> DataFrame:
    """Convert play counts to a 1-5 scale and write ``ratings`` partitioned by age group."""
    with publish(spark, output) as release:
        return write_ratings(
            release, rate_listens(read_listens(spark, data_dir), tenure_weight)
        )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and share of each rating value."""
    return compute_rating_shares(rate_listens(read_listens(spark, data_dir)))


def signup_tenure_report(
    spark: SparkSession, data_dir: str, *, tenure_weight: float = TENURE_WEIGHT
) -> DataFrame:
    """Summarize play counts and the tenure correction's effect on ratings by signup month."""
    listens = read_listens(spark, data_dir)
    return ratings_by_signup_month(listens, RatingScale.fit(listens, tenure_weight))


def cohort_listens_sorted(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Return the cohort's rated rows with a zero-based index ordered by artist, nulls last."""
    rated = load_rated_cohort(spark, data_dir, age_group).select(
        "row_id", "user_id", "artist", "rating"
    )
    numbered = number_rows(rated, [asc_nulls_last("artist"), "row_id"], "sort_pos")
    return numbered.select("row_id", "sort_pos", "user_id", "artist", "rating")


def cohort_user_profiles(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Return one profile (gender, age, country) per cohort user, even if their rows conflict."""
    return user_profiles(select_cohort(read_listens(spark, data_dir), age_group))


def cohort_rating_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    output: str | None = None,
) -> DataFrame:
    """Write the cohort's sparse rating matrix to ``cells``, one row per observed artist-user pair."""
    with publish(spark, output) as release:
        return release.write("cells", load_cohort_cells(spark, data_dir, age_group))


def write_ratings(release: Release, rated: DataFrame) -> DataFrame:
    """Write all rated rows, partitioned by age group to allow partition pruning."""
    ratings = rated.select("row_id", "user_id", "artist", "age_group", "rating")
    return release.write("ratings", ratings, partition_by=["age_group"])
