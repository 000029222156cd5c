"""Upserts into the listens table, handling late, duplicate and out-of-order updates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from earshot.functions.missing import nan_to_null
from earshot.operators.ratings import RatingScale
from earshot.session import run_concurrently
from earshot.sources.workspace import materialize

# Row versions are ordered by event time (counted_at), with update_id as the tiebreaker.
VERSION_EXPR = "struct(counted_at, update_id)"


def get_latest_versions(updates: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Return the latest version of each ``row_id`` in a batch or stream, plus ``extra`` aggregates.

    Uses an aggregation rather than a window, so each task keeps only one version per ``row_id``
    before the shuffle.
    """
    value_cols = ", ".join(column for column in updates.columns if column != "row_id")
    latest = expr(f"max_by(struct({value_cols}), {VERSION_EXPR}) AS newest")
    grouped = updates.groupBy("row_id").agg(latest, *extra)
    return grouped.select("row_id", "newest.*", *grouped.columns[2:])


def apply_updates(listens: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``listens`` with the latest version of each ``row_id`` in ``updates`` upserted."""
    unchanged = listens.join(updates.select("row_id"), "row_id", "left_anti")
    return unchanged.unionByName(get_latest_versions(updates).select(*listens.columns))


def to_upsert_target(listens: DataFrame) -> DataFrame:
    """Add the version and ``outcome`` tracking columns, and convert NaN ages to null."""
    return listens.withColumn("age", nan_to_null("age")).selectExpr(
        "*",
        "'kept' AS outcome",
        "CAST(NULL AS timestamp_ntz) AS counted_at",
        "bigint(NULL) AS update_id",
    )


def get_pending_changes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest updates that add or supersede a row in ``target``, in the target's schema.

    This makes the upsert idempotent: replaying the same or older updates is a no-op.
    """
    existing = target.selectExpr(
        "row_id", "outcome AS was", f"{VERSION_EXPR} AS stored_version"
    )
    outcome = expr("if(was IN ('kept', 'updated'), 'updated', 'inserted')")
    return (
        get_latest_versions(updates)
        .join(existing, "row_id", "left")
        .filter(f"stored_version IS NULL OR {VERSION_EXPR} > stored_version")
        .withColumns({"age": nan_to_null("age"), "outcome": outcome})
        .select(*target.columns)
    )


def compute_rating_shift(listens: DataFrame, updates: DataFrame) -> DataFrame:
    """Count rows by ``outcome``, ``old_rating`` and ``new_rating``, using 0 for a missing rating.

    The scale is refitted after the updates, so unchanged rows can also get a different rating.
    """
    rating_inputs = "struct(plays, signup_day)"
    latest = get_latest_versions(
        updates.select("row_id", "counted_at", "update_id", "plays", "signup_day")
    )
    versions = materialize(
        listens.selectExpr("row_id", f"{rating_inputs} AS old")
        .join(
            latest.selectExpr("row_id", f"{rating_inputs} AS changed"), "row_id", "full"
        )
        .selectExpr(
            "CASE WHEN changed IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted'"
            " ELSE 'updated' END AS outcome",
            "old",
            "coalesce(changed, old) AS new",
        )
    )
    old_scale, new_scale = run_concurrently(
        listens.sparkSession,
        partial(RatingScale.fit, versions.select("old.*")),
        partial(RatingScale.fit, versions.select("new.*")),
    )
    rated = old_scale.rate(versions.select("outcome", "new", "old.*"), "old_rating")
    rerated = new_scale.rate(
        rated.select("outcome", "old_rating", "new.*"), "new_rating"
    )
    return rerated.groupBy(
        "outcome",
        expr("int(coalesce(old_rating, 0)) AS old_rating"),
        expr("int(coalesce(new_rating, 0)) AS new_rating"),
    ).agg(count("*").alias("n_rows"))
