"""Predictions and error metrics for the stored factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.ages import DEFAULT_COHORT
from earshot.functions.errors import error_terms
from earshot.operators import scoring
from earshot.operators.matrix import cells_of
from earshot.plans.inputs import (
    load_cohort_cells,
    load_cohort_matrix,
    load_score_requests,
    load_factor_model,
)
from earshot.plans.ratings import cohort_user_profiles
from earshot.sources.tables import read_table
from earshot.sources.workspace import materialize


def score_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each request in ``score_requests``, or report why it is unscored."""
    model = load_factor_model(spark, data_dir)
    return scoring.score_requests(load_score_requests(spark, data_dir), model)


def watched_user_predictions(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Compare predictions with matrix entries for each ``watchlist`` user and every artist."""
    matrix = load_cohort_matrix(spark, data_dir, age_group)
    watched_users = cells_of(
        matrix.users, read_table(spark, data_dir, "watchlist"), "user_id"
    )
    return scoring.compare_predictions(
        matrix, load_factor_model(spark, data_dir), watched_users
    )


def factor_residuals(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Return the model's prediction and error for every observed rating."""
    cells = materialize(load_cohort_cells(spark, data_dir, age_group))
    return scoring.predict(cells, load_factor_model(spark, data_dir)).withColumns(
        error_terms()
    )


def factor_rmse(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Compute the model's RMSE on the observed ratings and on the full imputed matrix."""
    matrix = load_cohort_matrix(spark, data_dir, age_group)
    return scoring.model_rmse(matrix, load_factor_model(spark, data_dir))


def prediction_error_by_country(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Aggregate the prediction error on observed ratings by country."""
    residuals = factor_residuals(spark, data_dir, age_group=age_group)
    profiles = cohort_user_profiles(spark, data_dir, age_group=age_group)
    return scoring.errors_by_attribute(residuals, profiles, "country")
