"""End-to-end batch pipeline from CSV files to recommendations, run as resumable stages."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.functions.ages import DEFAULT_COHORT, validate_age_group
from earshot.operators.ratings import rate_listens, build_rating_cells
from earshot.plans.ingest import write_ingested
from earshot.plans.profile import write_profile
from earshot.plans.ratings import write_ratings
from earshot.plans.recommendations import (
    write_cold_start_model,
    write_personal_recommendations,
    write_slates,
)
from earshot.session import run_concurrently
from earshot.sources.files import fingerprint
from earshot.sources.outputs import Release, get_current_release, publish
from earshot.sources.tables import read_new_users, table_path
from earshot.sources.workspace import new_temp_path


def full_batch_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    age_group: str = DEFAULT_COHORT,
    seed: int = 0,
    csv_folder: str | None = None,
) -> DataFrame:
    """Ingest, profile, rate, train both models and recommend; return the output row counts.

    Each stage publishes to its own subdirectory of ``output``. A rerun skips stages that already
    completed with the same inputs and settings, so an interrupted run resumes where it stopped.
    Input lines are read from ``csv_folder`` if given, otherwise from the ``listen_lines`` archive.
    """
    validate_age_group(age_group)
    run_stage = partial(_run_stage, spark, output or new_temp_path(spark))

    ingest_release = run_stage(
        "ingest",
        partial(write_ingested, data_dir=data_dir, csv_folder=csv_folder),
        lines=fingerprint(spark, csv_folder or table_path(data_dir, "listen_lines")),
    )
    listens = ingest_release.read("listens").drop("signup_key")

    def run_profile_stage() -> None:
        run_stage(
            "profile",
            partial(write_profile, listens=listens),
            ingest=ingest_release.notes["id"],
        )

    def run_personalized_stages() -> dict[str, DataFrame]:
        ratings_release = run_stage(
            "ratings",
            lambda release: write_ratings(release, rate_listens(listens)),
            ingest=ingest_release.notes["id"],
        )
        cohort = ratings_release.read("ratings").filter(col("age_group") == age_group)
        cells_release = run_stage(
            "cells",
            lambda release: release.write("cells", build_rating_cells(cohort)),
            ratings=ratings_release.notes["id"],
            age_group=age_group,
        )
        model_release = run_stage(
            "factor_model",
            partial(
                write_personal_recommendations,
                cells=cells_release.read("cells"),
                seed=seed,
            ),
            cells=cells_release.notes["id"],
            seed=seed,
        )
        return {
            "ratings": ratings_release.read("ratings").dropna(subset="rating"),
            "cells": cells_release.read("cells"),
            "user_factors": model_release.read("user_factors"),
            "artist_factors": model_release.read("artist_factors"),
            "recommendations": model_release.read("recommendations"),
        }

    def run_cold_start_stages() -> dict[str, DataFrame]:
        model_release = run_stage(
            "cluster_model",
            partial(write_cold_start_model, listens=listens, age_group=age_group),
            ingest=ingest_release.notes["id"],
            age_group=age_group,
        )
        slates_release = run_stage(
            "slates",
            partial(
                write_slates,
                model=model_release,
                requests=read_new_users(spark, data_dir),
                seed=seed,
            ),
            cluster_model=model_release.notes["id"],
            requests=fingerprint(spark, table_path(data_dir, "new_users")),
            seed=seed,
        )
        return {"new_user_clusters": slates_release.read("new_user_clusters")}

    _, personalized_tables, cold_start_tables = run_concurrently(
        spark, run_profile_stage, run_personalized_stages, run_cold_start_stages
    )
    ingest_tables = {
        "listens": listens,
        "quarantine": ingest_release.read("quarantine"),
    }
    row_counts = (
        table.selectExpr(f"'{name}' AS output_name", "count(*) AS n_rows")
        for name, table in (
            ingest_tables | personalized_tables | cold_start_tables
        ).items()
    )
    return reduce(DataFrame.union, row_counts)


def _run_stage(
    spark: SparkSession,
    output: str,
    name: str,
    write: Callable[[Release], Any],
    **inputs: Any,
) -> Release:
    """Return the stage's current release if it matches ``inputs``, otherwise publish a new one.

    Downstream stages include the release ``id`` in their inputs, so they rerun whenever this
    stage does.
    """
    current_release = get_current_release(spark, f"{output}/{name}")
    if current_release and current_release.notes.get("inputs") == inputs:
        return current_release
    with publish(spark, f"{output}/{name}") as release:
        write(release)
        release.notes.update(id=uuid.uuid4().hex, inputs=inputs)
    return release
