"""Data quality checks that validate the listens table against the models' assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from earshot.functions.ages import AGE_LIMIT
from earshot.functions.missing import nan_to_null
from earshot.operators.joins import join_dimensions
from earshot.session import get_shuffle_partitions
from earshot.sources.tables import create_literal_df

# Row-level checks, each mapped to the SQL predicate that matches failing rows.
ROW_CHECKS = {
    "label_missing": "user_id IS NULL OR artist IS NULL",
    "plays_invalid": "plays IS NULL OR plays < 0",
    "gender_unknown": "gender NOT IN ('f', 'm')",
    "age_implausible": f"age < 0 OR age >= {AGE_LIMIT}",
    "signup_invalid": "signup_day IS NULL",
}
CHECKS = (*ROW_CHECKS, "pair_repeated", "profile_conflict")


def failed_checks(listens: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``check_name`` for every check that a row fails."""
    normalized = listens.withColumn("age", nan_to_null("age"))
    check_exprs = ", ".join(
        f"if({cond}, '{name}', NULL)" for name, cond in ROW_CHECKS.items()
    )
    return (
        normalized.selectExpr("row_id", f"explode(array({check_exprs})) AS check_name")
        .filter("check_name IS NOT NULL")
        .union(find_duplicate_pairs(normalized).selectExpr("row_id", "'pair_repeated'"))
        .union(
            find_conflicting_profiles(normalized).selectExpr(
                "row_id", "'profile_conflict'"
            )
        )
    )


def find_duplicate_pairs(listens: DataFrame) -> DataFrame:
    """Return the ``row_id`` of every row that duplicates an earlier row's user-artist pair."""
    non_null = listens.dropna(subset=["user_id", "artist"])
    first_rows = non_null.groupBy("user_id", "artist").agg(
        F.min("row_id").alias("row_id")
    )
    # Repartition explicitly: id-only rows are so small that AQE would coalesce millions into one task.
    first_ids = first_rows.select("row_id").repartition(
        get_shuffle_partitions(listens.sparkSession), "row_id"
    )
    return non_null.select("row_id").join(first_ids, "row_id", "left_anti")


def find_conflicting_profiles(listens: DataFrame) -> DataFrame:
    """Return every ``row_id`` of users with inconsistent gender, age or country values."""
    conflicting_users = (
        listens.groupBy("user_id")
        .agg(count_distinct(struct("gender", "age", "country")).alias("n_profiles"))
        .filter("n_profiles > 1")
    )
    row_keys = listens.select("row_id", "user_id")
    return join_dimensions(
        row_keys, {"user_id": conflicting_users}, "left_semi"
    ).select("row_id")


def count_failures(failures: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``first_row_id`` per check, including checks with no failures."""
    checks = create_literal_df(failures.sparkSession, zip(CHECKS), "check_name string")
    return (
        failures.unionByName(checks, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(count("row_id").alias("n_rows"), F.min("row_id").alias("first_row_id"))
    )
