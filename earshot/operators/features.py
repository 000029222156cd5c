"""Demographic feature vectors: age, followed by one-hot encoded gender and country.

Features are named 'age', 'gender=<value>' and 'country=<value>'. A vector has at most three
non-zero entries, so it is stored sparsely as three columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    xxhash64,
)

from earshot.functions.missing import finite_or_null
from earshot.operators.joins import HOT_FILL, salt_count_sql, salted_join
from earshot.operators.ranking import number_rows
from earshot.session import get_shuffle_partitions
from earshot.sources.tables import create_literal_df
from earshot.sources.workspace import fits_broadcast, checkpoint_and_collect_if_small

AGE = "age"
CATEGORIES = ("gender", "country")


def feature_of(category: str) -> str:
    """Build SQL for a row's one-hot feature name in ``category``; null if the value is null."""
    return f"concat('{category}=', {category})"


def count_profiles(listens: DataFrame) -> DataFrame:
    """Count the rows (``n_rows``) for each distinct combination of age, gender and country.

    All models of the feature vectors are fitted on this much smaller table.
    """
    return listens.groupBy(finite_or_null("age").alias("age"), *CATEGORIES).agg(
        count("*").alias("n_rows")
    )


def dense_vector() -> Column:
    """Build a dense vector from :meth:`DemographicEncoder.encode` output, for tools needing one."""
    return expr(
        "transform(sequence(0, n_features - 1), pos ->"
        " CASE WHEN pos = 0 THEN age_value WHEN pos IN (gender_pos, country_pos) THEN 1 ELSE 0 END)"
    )


@dataclass(frozen=True)
class DemographicEncoder:
    """The feature vocabulary of a listens table, and the mean age used to impute missing ages.

    Attributes:
        features: each ``feature`` and its row count, ``n_rows``.
        mean_age: the mean over rows, not users, of all finite ages; 0 if there are none.
        salts: for each category with too many values to broadcast, SQL for the number of salts
            per value in a join.
    """

    features: DataFrame
    mean_age: float
    salts: Mapping[str, str]

    @classmethod
    def of(cls, features: DataFrame, mean_age: float) -> DemographicEncoder:
        """Build an encoder from ``features`` returned by :func:`checkpoint_and_collect_if_small`."""
        salts = {} if features.isLocal() else _get_category_salts(features)
        return cls(features.select("feature", "n_rows"), mean_age, salts)

    @classmethod
    def fit(cls, profiles: DataFrame) -> DemographicEncoder:
        """Fit an encoder on the output of :func:`count_profiles`."""
        stack_exprs = [f"'{AGE}', if(age IS NULL, 0, n_rows)"]
        stack_exprs += [f"{feature_of(category)}, n_rows" for category in CATEGORIES]
        age_placeholder = create_literal_df(
            profiles.sparkSession, [(AGE, 0)], "feature string, n_rows bigint"
        )
        features = checkpoint_and_collect_if_small(
            profiles.selectExpr(
                "age",
                f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS (feature, n_rows)",
            )
            .filter("feature IS NOT NULL")
            .unionByName(age_placeholder, allowMissingColumns=True)
            .groupBy("feature")
            .agg(expr("sum(n_rows) AS n_rows"), expr("sum(age * n_rows) AS years"))
        )
        _, age_count, age_sum = features.filter(f"feature = '{AGE}'").first()
        return cls.of(features, age_sum / age_count if age_count else 0.0)

    def vocabulary(self) -> DataFrame:
        """Return ``feature``, ``feature_pos`` and ``n_rows``, indexed as age, genders, countries."""
        category_order = expr(
            f"array_position(array{CATEGORIES}, substring_index(feature, '=', 1))"
        )
        indexed = number_rows(self.features, [category_order, "feature"], "feature_pos")
        return indexed.selectExpr(
            "feature", "int(feature_pos) AS feature_pos", "n_rows"
        )

    def impute_age(self, df: DataFrame) -> DataFrame:
        """Add the mean-imputed ``age_value`` and an ``age_imputed`` flag."""
        age = finite_or_null("age")
        return df.withColumns(
            {"age_value": coalesce(age, lit(self.mean_age)), "age_imputed": isnull(age)}
        )

    def look_up(
        self, df: DataFrame, feature_table: DataFrame, column: str
    ) -> DataFrame:
        """Add ``gender_<column>`` and ``country_<column>`` from a table keyed by ``feature``.

        Uses a broadcast join for low-cardinality categories and a salted join for the others.
        """
        input_columns = df.columns
        for category in CATEGORIES:
            lookup = _filter_by_category(feature_table, category).select(
                "feature", column
            )
            lookup = lookup.toDF("_key", f"{category}_{column}")
            df = df.withColumn("_key", expr(feature_of(category)))
            if category in self.salts:
                df = salted_join(
                    df, lookup, ["_key"], self.salts[category], input_columns
                )
            else:
                df = df.join(broadcast(lookup), "_key", "left")
        return df.drop("_key")

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector: the age, ``gender_pos``, ``country_pos`` and ``n_features``.

        A position is null if the value is null or was not seen during fitting.
        """
        positions = checkpoint_and_collect_if_small(
            self.vocabulary().withColumnRenamed("feature_pos", "pos")
        )
        encoded = self.look_up(self.impute_age(df), positions, "pos")
        return encoded.withColumn("n_features", lit(self.features.count()))


def _filter_by_category(feature_table: DataFrame, category: str) -> DataFrame:
    return feature_table.filter(f"startswith(feature, '{category}=')")


def _get_category_salts(features: DataFrame) -> dict[str, str]:
    salts = {}
    for category in CATEGORIES:
        category_features = _filter_by_category(features, category)
        n_values, n_bytes, n_rows, null_hash = category_features.selectExpr(
            "count(*)", "sum(octet_length(feature))", "sum(n_rows)", "xxhash64(NULL)"
        ).first()
        if n_values and not fits_broadcast(n_values, n_bytes):
            rows_per_partition = n_rows / get_shuffle_partitions(features.sparkSession)
            hot_features = category_features.filter(
                col("n_rows") > HOT_FILL * rows_per_partition
            )
            # Nulls are not in the vocabulary, and may be as frequent as all other values combined.
            counts = [
                *hot_features.select(xxhash64("feature"), "n_rows").collect(),
                (null_hash, n_rows),
            ]
            salts[category] = salt_count_sql(["_key"], counts, rows_per_partition)
    return salts
