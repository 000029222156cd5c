"""Exact descriptive statistics for the listens table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    expr,
    grouping,
    lit,
    struct,
    when,
)

from earshot.functions.ages import AGE_GROUPS, age_group
from earshot.functions.dates import date_key
from earshot.functions.missing import nan_to_null
from earshot.operators.ranking import number_rows, top_n_rows
from earshot.sources.tables import create_literal_df

_MEAN_PLAYS_SQL = "try_divide(sum(total_plays), sum(n_counted)) AS mean_plays"


def aggregate_play_totals(listens: DataFrame) -> DataFrame:
    """Aggregate summary statistics and plays by age group and gender in a single pass.

    The result has one row per age group and gender, and one per distinct ``plays`` value;
    ``by_plays`` identifies the grouping set.
    """
    enriched = listens.withColumns({"age_group": age_group(), "amount": col("plays")})
    keys = ["age_group", "gender", "plays"]
    return enriched.groupingSets([keys[:2], keys[2:]], *keys).agg(
        (grouping("plays") == 0).alias("by_plays"),
        count("*").alias("n_rows"),
        count("amount").alias("n_counted"),
        F.sum(col("amount").cast("double")).alias("total_plays"),
        F.max(nan_to_null("age")).alias("max_age"),
        F.min("signup_day").alias("first_signup"),
        F.max("signup_day").alias("last_signup"),
    )


def mean_plays_from_totals(totals: DataFrame, column: str) -> DataFrame:
    """Derive :func:`mean_plays_by` 'age_group' or 'gender' from :func:`aggregate_play_totals`."""
    grouped = totals.filter(f"{column} IS NOT NULL").groupBy(column)
    return grouped.agg(F.sum("n_rows").alias("n_rows"), expr(_MEAN_PLAYS_SQL))


def summarize_listens(listens: DataFrame, totals: DataFrame) -> DataFrame:
    """Return a one-row summary of table shape, distinct counts and plays, age and signup ranges."""
    stats = totals.filter("by_plays").selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "min(plays) AS min_plays",
        "max(plays) AS max_plays",
        _MEAN_PLAYS_SQL,
        "coalesce(max_by(n_rows, plays), 0) AS n_outlier_rows",
        "max(max_age) AS max_age",
        "min(first_signup) AS first_signup",
        "max(last_signup) AS last_signup",
    )
    # Aggregate separately so the statistics above are not shuffled with every distinct value.
    distinct_counts = listens.agg(
        struct(
            count_distinct("user_id").alias("n_users"),
            count_distinct("artist").alias("n_artists"),
            count_distinct("country").alias("n_countries"),
            count_distinct(nan_to_null("age")).alias("n_ages"),
        )
    )
    return stats.withColumn("counts", distinct_counts.scalar()).select(
        "n_rows",
        lit(len(listens.columns)).alias("n_columns"),
        "counts.*",
        *stats.columns[1:],
    )


def preview_rows(listens: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``row_id``."""
    return listens.orderBy("row_id").limit(n)


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``n_missing`` and ``n_present`` per ``column_name``, counting NaN as missing."""
    non_null_counts = [
        count(nan_to_null(name) if dtype in ("float", "double") else name).alias(name)
        for name, dtype in df.dtypes
    ]
    return (
        df.agg(count("*").alias("_n_rows"), *non_null_counts)
        .unpivot("_n_rows", df.columns, "column_name", "n_present")
        .selectExpr("column_name", "_n_rows - n_present AS n_missing", "n_present")
    )


def get_signup_extremes(listens: DataFrame) -> DataFrame:
    """Return rows from the earliest and latest signup days, with ``edge`` 'first' or 'last'."""
    first, last = listens.agg(
        date_key(F.min("signup_day")), date_key(F.max("signup_day"))
    ).first()
    signup_key = date_key("signup_day")
    edges = array(when(signup_key == first, "first"), when(signup_key == last, "last"))
    return listens.select(explode(edges).alias("edge"), "*").filter("edge IS NOT NULL")


def drop_max_outlier(df: DataFrame, column: str = "plays") -> DataFrame:
    """Drop rows where ``column`` equals its maximum, keeping nulls."""
    value = col(column)
    return df.filter(value.isNull() | (value != _get_column_max(df, column)))


def top_plays(listens: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` rows by play count, with their rank in ``place``."""
    return top_n_rows(listens, [desc_nulls_last("plays"), "row_id"], n)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value's count (``n_rows``) and descending frequency rank (``place``)."""
    counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(count("*").alias("n_rows"))
    )
    return number_rows(counts, [desc("n_rows"), column], "place", start=1)


def audience_counts(listens: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count rows and distinct users per value (``label``) of several string columns in one scan."""
    counts = (
        listens.unpivot("user_id", list(attributes), "attribute", "label")
        .filter("label IS NOT NULL")
        .groupBy("attribute", "label")
        .agg(count("*").alias("n_rows"), count_distinct("user_id").alias("n_users"))
    )
    return number_rows(
        counts, [desc("n_rows"), "label"], "place", start=1, by=["attribute"]
    )


def mean_plays_by(listens: DataFrame, column: str) -> DataFrame:
    """Compute ``n_rows`` and ``mean_plays`` for each non-null value of a column."""
    return (
        listens.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(count("*").alias("n_rows"), avg("plays").alias("mean_plays"))
    )


def mean_plays_by_age_group(listens: DataFrame) -> DataFrame:
    """Compute :func:`mean_plays_by` for all ten age groups, including empty ones."""
    per_group = mean_plays_by(listens.withColumn("age_group", age_group()), "age_group")
    return fill_missing_age_groups(per_group, counts=["n_rows"])


def fill_missing_age_groups(per_group: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Add a row for each missing age group, with 0 in the ``counts`` columns and null elsewhere."""
    groups = create_literal_df(
        per_group.sparkSession, zip(AGE_GROUPS), "age_group string"
    )
    joined = groups.join(
        per_group.withColumn("_present", lit(True)), "age_group", "left"
    )
    filled_counts = {column: expr(f"if(_present, {column}, 0)") for column in counts}
    return joined.withColumns(filled_counts).drop("_present")


def user_profiles(listens: DataFrame) -> DataFrame:
    """Return each user's gender, age and country, all from their first row in artist order."""
    first_profile_sql = (
        "min_by(struct(gender, age, country), struct(artist IS NULL, artist, row_id))"
    )
    return (
        listens.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(expr(f"{first_profile_sql} AS profile"))
        .select("user_id", "profile.*")
    )


def _get_column_max(df: DataFrame, column: str):
    return df.agg(F.max(column)).first()[0]
