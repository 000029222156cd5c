"""Demographic cluster centers and nearest-center assignment of user profiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    lit,
)

from earshot.functions.vectors import build_vector
from earshot.operators.features import AGE, CATEGORIES, DemographicEncoder
from earshot.operators.ranking import top_n_per_group
from earshot.session import run_concurrently
from earshot.sources.outputs import Release
from earshot.sources.tables import create_literal_df
from earshot.sources.workspace import checkpoint_and_collect_if_small


@dataclass(frozen=True)
class ClusterModel:
    """An encoder and cluster centers in its feature space.

    Only three values per cluster are held on the driver. The coordinates grow with the
    vocabulary, so they stay in a DataFrame.

    Attributes:
        ids: the cluster ids in ascending order. The other attributes follow this order.
        weights: one row per encoder ``feature`` with its ``weights``, one per center.
        ages: each center's age.
        indicator_energy: the sum of each center's squared gender and country weights.
    """

    encoder: DemographicEncoder
    ids: Sequence[int]
    weights: DataFrame
    ages: Sequence[float]
    indicator_energy: Sequence[float]

    @classmethod
    def from_weights(
        cls, encoder: DemographicEncoder, ids: Sequence[int], weights: DataFrame
    ) -> ClusterModel:
        """Build a model from ``weights``, which should already be materialized."""
        if not encoder.salts:
            # The table is vocabulary-sized and already on the driver, so no Spark job is needed.
            by_feature = dict(weights.select("feature", "weights").collect())
            ages = by_feature.pop(AGE)
            squared_norms = sum(
                map(np.square, (by_feature[name] for name in sorted(by_feature))),
                np.zeros(len(ids)),
            )
            return cls(encoder, ids, weights, ages, squared_norms.tolist())
        center_indices = range(len(ids))
        ages, squared_norms = weights.agg(
            build_vector(
                f"sum(if(feature = '{AGE}', weights[{c}], 0))" for c in center_indices
            ),
            build_vector(
                f"sum(if(feature = '{AGE}', 0, pow(weights[{c}], 2)))"
                for c in center_indices
            ),
        ).first()
        return cls(encoder, ids, weights, ages, squared_norms)

    @classmethod
    def from_centers(
        cls, encoder: DemographicEncoder, centers: DataFrame
    ) -> ClusterModel:
        """Build a model from centers given as (``cluster_id``, ``feature``, ``weight``) rows.

        Features missing from a center default to 0. Features unknown to the encoder are ignored.
        """
        ids = sorted(centers.agg(collect_set("cluster_id")).first()[0])
        weight_vector = build_vector(
            f"coalesce(max(if(cluster_id = {cluster_id}, weight, NULL)), 0)"
            for cluster_id in ids
        )
        weights = (
            encoder.features.select("feature")
            .unionByName(centers, allowMissingColumns=True)
            .groupBy("feature")
            .agg(
                weight_vector.alias("weights"),
                expr("bool_or(cluster_id IS NULL) AS is_known"),
            )
            .filter("is_known")
            .drop("is_known")
        )
        return cls.from_weights(encoder, ids, checkpoint_and_collect_if_small(weights))

    def centers(self) -> DataFrame:
        """Return the centers as (``cluster_id``, ``feature``, ``weight``) rows, including zeros."""
        return self.weights.selectExpr("feature", "posexplode(weights)").selectExpr(
            f"{self._id_list()}[pos] AS cluster_id", "feature", "col AS weight"
        )

    def with_distances(self, profiles: DataFrame) -> DataFrame:
        """Add the squared ``distances`` to all centers. Requires an ``age_value`` column."""

        def build_distance_expr(center_index: int) -> str:
            # Setting an indicator changes its term from w^2 to (1 - w)^2, which adds 1 - 2w.
            deltas = (
                f"coalesce(1 - 2 * {name}_weights[{center_index}], 0)"
                for name in CATEGORIES
            )
            return (
                f"pow(age_value - double('{self.ages[center_index]}'), 2)"
                f" + greatest(double('{self.indicator_energy[center_index]}') + {' + '.join(deltas)}, 0)"
            )

        distances = build_vector(map(build_distance_expr, range(len(self.ids))))
        with_weights = self.encoder.look_up(profiles, self.weights, "weights")
        return with_weights.withColumn("distances", distances)

    def nearest_id(self) -> Column:
        """Return the nearest cluster's id by ``distances``: the lowest on ties, null if none."""
        nearest_index = "int(array_position(distances, array_min(distances))) - 1"
        return expr(f"get({self._id_list()}, {nearest_index})")

    def label(self, profiles: DataFrame) -> DataFrame:
        """Assign each batch or streaming row to its nearest center, breaking ties by lowest id.

        Adds ``cluster_id``, ``squared_distance``, ``age_value``, ``age_imputed`` and ``unseen``,
        which flags an out-of-vocabulary gender or country. Returns no rows if there are no centers.
        """
        is_unseen = " OR ".join(
            f"isnotnull({name}) AND isnull({name}_weights)" for name in CATEGORIES
        )
        imputed = self.encoder.impute_age(profiles)
        return (
            self.with_distances(imputed)
            .filter(lit(bool(self.ids)))
            .select(
                *imputed.columns,
                self.nearest_id().alias("cluster_id"),
                expr("array_min(distances) AS squared_distance"),
                expr(f"{is_unseen} AS unseen"),
            )
        )

    def save(self, release: Release) -> None:
        """Write ``vocabulary`` and ``cluster_centers``, and record the mean age as metadata."""
        run_concurrently(
            release.spark,
            lambda: release.write("vocabulary", self.encoder.vocabulary()),
            partial(release.write, "cluster_centers", self.centers()),
        )
        release.notes["mean_age"] = self.encoder.mean_age

    @classmethod
    def load(cls, release: Release) -> ClusterModel:
        """Load a model written by :meth:`save`."""
        encoder = DemographicEncoder.of(
            checkpoint_and_collect_if_small(release.read("vocabulary")),
            release.notes["mean_age"],
        )
        return cls.from_centers(encoder, release.read("cluster_centers"))

    def _id_list(self) -> str:
        return f"CAST(array({', '.join(map(str, self.ids))}) AS array<bigint>)"


def describe_clusters(model: ClusterModel, listens: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_users``, ``mean_age`` and the modal ``top_country`` per cluster."""
    assignments = model.label(listens)
    cluster_stats = assignments.groupBy("cluster_id").agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        avg("age_value").alias("mean_age"),
    )
    country_counts = (
        assignments.filter("country IS NOT NULL")
        .groupBy("cluster_id", "country")
        .count()
    )
    top_countries = top_n_per_group(
        country_counts, ["cluster_id"], [desc("count"), "country"], 1
    )
    return (
        create_literal_df(listens.sparkSession, zip(model.ids), "cluster_id bigint")
        .join(cluster_stats, "cluster_id", "left")
        .join(
            top_countries.selectExpr("cluster_id", "country AS top_country"),
            "cluster_id",
            "left",
        )
        .fillna(0, ["n_rows", "n_users"])
    )
