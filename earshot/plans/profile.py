"""Data profiling and validation jobs for the listens table, before ratings are computed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.ages import age_group
from earshot.functions.dates import date_key
from earshot.operators import profile, sketches, validation
from earshot.session import run_concurrently
from earshot.sources.outputs import Release, publish
from earshot.sources.tables import read_listens, read_table, with_signup_day
from earshot.sources.workspace import materialize

PLAY_COLUMNS = ("row_id", "user_id", "artist", "plays")


def listening_profile_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish a one-row summary, a preview and chart data for the listens table."""
    with publish(spark, output) as release:
        raw = read_table(spark, data_dir, "listens")
        return write_profile(release, with_signup_day(raw), as_given=raw)


def signup_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's signup date and ``yyyymmdd`` key; both are null if parsing fails."""
    listens = read_listens(spark, data_dir)
    return listens.select(
        "row_id", "signup_day", date_key("signup_day").alias("signup_key")
    )


def first_and_last_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with the earliest and latest signup dates."""
    return profile.get_signup_extremes(
        read_listens(spark, data_dir).select(*PLAY_COLUMNS, "signup_day")
    )


def listen_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw table."""
    return profile.null_counts(read_table(spark, data_dir, "listens"))


def listen_validation_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each row's ``failed_checks`` and count the rows that fail each check."""
    failures = validation.failed_checks(read_listens(spark, data_dir))
    with publish(spark, output) as release:
        return validation.count_failures(release.write("failed_checks", failures))


def listens_without_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the rows with the maximum play count."""
    return profile.drop_max_outlier(read_listens(spark, data_dir).select(*PLAY_COLUMNS))


def top_play_rows(spark: SparkSession, data_dir: str, *, n: int = 100) -> DataFrame:
    """Return the top ``n`` rows by play count."""
    return profile.top_plays(read_listens(spark, data_dir).select(*PLAY_COLUMNS), n)


def rows_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by their row count in the listens table."""
    return profile.value_counts(read_listens(spark, data_dir), "user_id")


def demographic_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct users for each gender, country and age group, ranked by row count."""
    listens = read_listens(spark, data_dir).withColumn("age_group", age_group())
    return profile.audience_counts(listens, ["gender", "country", "age_group"])


def plays_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean play count for each of the ten age groups."""
    return profile.mean_plays_by_age_group(read_listens(spark, data_dir))


def plays_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean play count for each non-null gender."""
    return profile.mean_plays_by(read_listens(spark, data_dir), "gender")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and artists in each country."""
    columns_by_alias = {"approx_users": "user_id", "approx_artists": "artist"}
    return sketches.estimate_distinct(
        read_listens(spark, data_dir), "country", columns_by_alias
    )


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 play counts per age group; these are robust to outliers."""
    listens = read_listens(spark, data_dir).withColumn("age_group", age_group())
    return sketches.estimate_percentiles(listens, "age_group", "plays", [50, 90, 99])


def approx_frequent_artists(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Return artists that appear in at least ``min_share`` of all rows, with estimated counts."""
    return sketches.estimate_frequent_values(
        read_listens(spark, data_dir), "artist", min_share
    )


def write_profile(
    release: Release, listens: DataFrame, as_given: DataFrame | None = None
) -> DataFrame:
    """Write the five tables of the profile report and return its ``summary``.

    The preview uses the raw table ``as_given`` if provided, otherwise the parsed ``listens``.
    """

    def write_aggregates() -> DataFrame:
        totals = materialize(profile.aggregate_play_totals(listens))
        by_age, by_gender = (
            profile.mean_plays_from_totals(totals, column)
            for column in ("age_group", "gender")
        )
        by_age = profile.fill_missing_age_groups(by_age, counts=["n_rows"])
        return run_concurrently(
            release.spark,
            lambda: release.write(
                "summary", profile.summarize_listens(listens, totals)
            ),
            lambda: release.write("plays_by_age_group", by_age),
            lambda: release.write("plays_by_gender", by_gender),
        )[0]

    preview = profile.preview_rows(listens if as_given is None else as_given)
    return run_concurrently(
        release.spark,
        write_aggregates,
        lambda: release.write("preview", preview),
        lambda: release.write(
            "top_play_rows", profile.top_plays(listens.select(*PLAY_COLUMNS))
        ),
    )[0]
