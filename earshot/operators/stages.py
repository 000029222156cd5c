"""Age imputation, demographic encoding and cluster assignment as Spark ML stages.

The stages can be combined with each other and with built-in MLlib stages in a ``Pipeline``, and a
fitted ``PipelineModel`` is saved and loaded as usual. Unlike MLlib's indexers, they store the
vocabulary and centers in DataFrames, so neither has to fit in driver memory. Fitted stages also
support streaming DataFrames.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasPredictionCol,
    HasSeed,
    HasWeightCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from earshot.functions.missing import finite_or_null
from earshot.operators import kmeans
from earshot.operators.clusters import ClusterModel
from earshot.operators.features import CATEGORIES, DemographicEncoder
from earshot.sources.workspace import checkpoint_and_collect_if_small, materialize


class _ProfileEstimator(
    Estimator, HasWeightCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base estimator over ``age``, ``gender`` and ``country``, weighted by ``weightCol`` if set."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _profiles(self, dataset: DataFrame) -> DataFrame:
        weight = col(self.getWeightCol()) if self.isSet("weightCol") else lit(1)
        grouped = dataset.groupBy(finite_or_null("age").alias("age"), *CATEGORIES)
        return grouped.agg(F.sum(weight).alias("n_rows"))


class _TableModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base model whose ``tables`` are saved as Parquet alongside its parameters."""

    TABLES: tuple[str, ...] = ()

    def with_tables(self, **tables: DataFrame) -> _TableModel:
        self.tables = {
            name: checkpoint_and_collect_if_small(tables[name]) for name in self.TABLES
        }
        self._prepare(**self.tables)
        return self

    @abstractmethod
    def _prepare(self, **tables: DataFrame) -> None:
        """Initialize the state that ``_transform`` needs from the model's tables."""

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name, table in self.instance.tables.items():
            table.write.parquet(f"{path}/{name}")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> _TableModel:
        model = super().load(path)
        reader = self.sparkSession.read
        return model.with_tables(
            **{name: reader.parquet(f"{path}/{name}") for name in model.TABLES}
        )


class AgeImputerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``age_value``: the age, with null, NaN and infinite values replaced by ``meanAge``."""

    meanAge = Param(
        Params._dummy(), "meanAge", "stands in for an age", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mean_age = lit(self.getOrDefault(self.meanAge))
        return dataset.withColumn(
            "age_value", coalesce(finite_or_null("age"), mean_age)
        )


class AgeImputer(_ProfileEstimator):
    """Computes the mean of all finite ages for imputation, or 0 if there are none."""

    def _fit(self, dataset: DataFrame) -> AgeImputerModel:
        with_age = self._profiles(dataset).filter("age IS NOT NULL")
        (mean_age,) = with_age.selectExpr(
            "try_divide(sum(age * n_rows), sum(n_rows))"
        ).first()
        return AgeImputerModel()._set(meanAge=mean_age or 0.0)


class ProfileEncoderModel(_TableModel, HasFeaturesCol):
    """Adds a sparse feature vector: ``age_value``, then one-hot encoded gender and country.

    The age is always stored explicitly, even if it is 0. Null or unseen categories are encoded as
    all zeros.
    """

    TABLES = ("vocabulary",)

    def _prepare(self, vocabulary: DataFrame) -> None:
        self.n_features, self._encoder = vocabulary.count(), DemographicEncoder.of(
            vocabulary, mean_age=0.0
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed = self._encoder.look_up(
            dataset, self.tables["vocabulary"], "feature_pos"
        )
        indices = array_compact(array(*(f"{name}_feature_pos" for name in CATEGORIES)))
        values = array_prepend(
            array_repeat(lit(1.0), F.size(indices)), col("age_value")
        )
        vector = build_sparse_vector(self.n_features, array_prepend(indices, 0), values)
        metadata = {"ml_attr": {"num_attrs": self.n_features}}
        return indexed.select(
            *dataset.columns, vector.alias(self.getFeaturesCol(), metadata=metadata)
        )


class ProfileEncoder(_ProfileEstimator, HasFeaturesCol):
    """Fits the feature ``vocabulary``: age, then genders, then countries, in code point order."""

    def _fit(self, dataset: DataFrame) -> ProfileEncoderModel:
        vocabulary = DemographicEncoder.fit(self._profiles(dataset)).vocabulary()
        return self._copyValues(
            ProfileEncoderModel().with_tables(vocabulary=vocabulary)
        )


class ClusterAssignerModel(_TableModel, HasPredictionCol):
    """Adds the id of the center nearest to each row's features, breaking ties by lowest id."""

    TABLES = ("features", "centers")

    def _prepare(self, features: DataFrame, centers: DataFrame) -> None:
        self._clusters = ClusterModel.from_centers(
            DemographicEncoder.of(features, mean_age=0.0), centers
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = self._clusters.nearest_id().alias(self.getPredictionCol())
        return self._clusters.with_distances(dataset).select(
            *dataset.columns, prediction
        )


class ClusterAssigner(_ProfileEstimator, HasPredictionCol, HasSeed):
    """Uses the given ``centers`` (``cluster_id``, ``feature``, ``weight``) or fits ``k`` by k-means.

    ``centers`` is a DataFrame rather than a ``Param``, so it is saved with the fitted model but
    not with this estimator.
    """

    k = Param(
        Params._dummy(), "k", "the number of clusters to fit", TypeConverters.toInt
    )

    def __init__(self, centers: DataFrame | None = None, **params):
        super().__init__(**params)
        self._setDefault(k=kmeans.DEFAULT_CLUSTERS, seed=kmeans.DEFAULT_SEED)
        self._setDefault(predictionCol="cluster_id")
        self.centers = centers

    def _fit(self, dataset: DataFrame) -> ClusterAssignerModel:
        profiles = materialize(self._profiles(dataset))
        centers = self.centers
        encoder = DemographicEncoder.fit(profiles)
        if centers is None:
            k = self.getOrDefault(self.k)
            seed = self.getSeed()
            centers = kmeans.fit_clusters(profiles, encoder, k, seed).centers()
        model = ClusterAssignerModel().with_tables(
            features=encoder.features, centers=centers
        )
        return self._copyValues(model)


def demographic_pipeline(centers: DataFrame | None = None, **params) -> Pipeline:
    """Build a pipeline that adds ``features`` and ``cluster_id``; all stages receive ``params``."""
    stages = [
        AgeImputer(**params),
        ProfileEncoder(**params),
        ClusterAssigner(centers, **params),
    ]
    return Pipeline(stages=stages)


def build_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector column from ascending ``indices`` and their ``values``.

    A JSON round trip is the only way to do this without a Python UDF.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def explode_sparse_vector(vector_col: str) -> Column:
    """Explode a sparse MLlib vector into one (``indices``, ``values``) row per stored entry."""
    fields = unwrap_udt(vector_col)
    return inline(
        arrays_zip(*(fields[name].alias(name) for name in ("indices", "values")))
    )
