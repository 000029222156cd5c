"""Loaders for the derived inputs shared across jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.clusters import ClusterModel
from earshot.operators.factors import FactorModel
from earshot.operators.features import DemographicEncoder, count_profiles
from earshot.operators.holdout import (
    held_out,
    holdout_pairs,
    split_cells,
    training_cells,
)
from earshot.operators.matrix import FilledMatrix, mean_rating
from earshot.operators.ratings import (
    RatingScale,
    rate_listens,
    build_rating_cells,
    select_cohort,
)
from earshot.sources.tables import read_listens, read_table
from earshot.sources.workspace import materialize, scratch_tables


def load_rated_cohort(spark: SparkSession, data_dir: str, age_group: str) -> DataFrame:
    """Return one age group's listens, rated on a scale fitted across all ages."""
    return select_cohort(rate_listens(read_listens(spark, data_dir)), age_group)


def load_cohort_cells(spark: SparkSession, data_dir: str, age_group: str) -> DataFrame:
    """Return one age group's rating cells without materializing them."""
    return build_rating_cells(load_rated_cohort(spark, data_dir, age_group))


def load_cohort_matrix(
    spark: SparkSession, data_dir: str, age_group: str
) -> FilledMatrix:
    """Return one age group's imputed rating matrix."""
    return FilledMatrix.impute(
        materialize(load_cohort_cells(spark, data_dir, age_group))
    )


def load_cohort_split(spark: SparkSession, data_dir: str, age_group: str) -> DataFrame:
    """Return one age group's rating cells, with ``subset`` set to 'train' or 'test'."""
    cells = materialize(load_cohort_cells(spark, data_dir, age_group))
    return materialize(split_cells(cells, holdout_pairs(cells)))


@contextmanager
def disposable_split(
    spark: SparkSession, data_dir: str, age_group: str
) -> Iterator[tuple[FilledMatrix, DataFrame]]:
    """Yield one age group's training matrix, valid for one training run, and its test cells."""
    with ExitStack() as stack:
        with scratch_tables(spark) as write_scratch:
            cells = write_scratch(load_cohort_cells(spark, data_dir, age_group))
            split = write_scratch(split_cells(cells, holdout_pairs(cells)))
            train_matrix = stack.enter_context(
                FilledMatrix.disposable(training_cells(split))
            )
            test_cells = materialize(held_out(split))
        yield train_matrix, test_cells


def load_cells_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating cells of all age groups, keyed by ``age_group``."""
    return build_rating_cells(
        rate_listens(read_listens(spark, data_dir)), by=["age_group"]
    )


def scale_and_neutral(
    listens: DataFrame, age_group: str
) -> tuple[RatingScale, float | None]:
    """Return the fitted rating scale and the neutral rating.

    The neutral rating is the cohort's mean cell rating, the threshold between good and bad ratings.
    """
    scale = RatingScale.fit(listens)
    return scale, mean_rating(
        build_rating_cells(scale.rate(select_cohort(listens, age_group)))
    )


def load_factor_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the factor model from the ``user_factors`` and ``artist_factors`` tables."""
    return FactorModel(
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "artist_factors"),
    )


def load_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``score_requests``, drop ``requested_at`` and deduplicate."""
    requests = read_table(spark, data_dir, "score_requests").drop("requested_at")
    return materialize(requests.distinct())


def fit_demographic_encoder(spark: SparkSession, data_dir: str) -> DemographicEncoder:
    """Fit a demographic encoder on the listens table."""
    return DemographicEncoder.fit(
        count_profiles(read_table(spark, data_dir, "listens"))
    )


def stored_cluster_model(spark: SparkSession, data_dir: str) -> ClusterModel:
    """Build a cluster model from ``cluster_centers`` and an encoder fitted on the listens table."""
    centers = read_table(spark, data_dir, "cluster_centers")
    return ClusterModel.from_centers(fit_demographic_encoder(spark, data_dir), centers)
