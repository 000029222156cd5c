"""Tests for the Spark ML stages: feature vectors, persistence and MLlib integration."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import SparseVector

from earshot.operators.stages import (
    AgeImputer,
    ClusterAssigner,
    ProfileEncoder,
    demographic_pipeline,
)
from earshot.plans import clusters
from earshot.sources import workspace
from earshot.sources.outputs import get_current_release
from earshot.sources.tables import SCHEMAS, create_literal_df, read_table, stream_table
from tests.checks import assert_tables_equal

PROFILES_SCHEMA = "row_id bigint, gender string, age double, country string"


@pytest.mark.parametrize("broadcast_rows", [workspace.BROADCAST_ROWS, 2])
def test_reloaded_pipeline_produces_expected_output(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", broadcast_rows)
    train_rows = [
        (1, "m", 20.0, "\U0001f3b8"),
        (2, "f", 41.0, "～"),
        (3, None, math.nan, ""),
    ]
    centers = [
        (7, "age", 30.0),
        (7, "gender=f", 1.0),
        (9, "age", 30.0),
        (9, "gender=m", 1.0),
    ]
    centers += [(2**40, "age", 1.0), (9, "country=unknown", 50.0)]
    pipeline = demographic_pipeline(
        create_literal_df(spark, centers, SCHEMAS["cluster_centers"])
    )
    pipeline.fit(create_literal_df(spark, train_rows, PROFILES_SCHEMA)).save(
        str(tmp_path / "model")
    )

    test_rows = [
        (1, "m", 0.1 + 0.2, ""),
        (2, "M", math.inf, "～"),
        (3, "m", None, "unknown"),
    ]
    profiles_df = create_literal_df(
        spark, [*test_rows, (4, None, 0.0, "\U0001f3b8")], PROFILES_SCHEMA
    )
    result_df = PipelineModel.load(str(tmp_path / "model")).transform(profiles_df)
    assert result_df.columns == [
        *profiles_df.columns,
        "age_value",
        "features",
        "cluster_id",
    ]
    assert [
        (repr(row.features), row.cluster_id) for row in sorted(result_df.collect())
    ] == [
        (repr(SparseVector(6, {0: 0.3, 2: 1, 3: 1})), 2**40),
        (repr(SparseVector(6, {0: 30.5, 4: 1})), 7),
        (repr(SparseVector(6, {0: 30.5, 2: 1})), 9),
        (repr(SparseVector(6, {0: 0, 5: 1})), 2**40),
    ]
    assert min(result_df.collect()).features[0] == 0.1 + 0.2
    assert "EvalPython" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_stages_chain_with_mllib_and_fit_cluster_centers(spark, messy_dir, tmp_path):
    assembler = VectorAssembler(inputCols=["profile", "group"], outputCol="features")
    custom_stages = [AgeImputer(), ProfileEncoder(featuresCol="profile")]
    custom_stages.append(ClusterAssigner(k=3, predictionCol="group"))
    Pipeline(stages=[*custom_stages, assembler]).save(f"{tmp_path}/p")
    listens_df = read_table(spark, messy_dir, "listens")
    result_df = Pipeline.load(f"{tmp_path}/p").fit(listens_df).transform(listens_df)
    expected_df = clusters.demographic_clusters(spark, messy_dir, n_clusters=3)
    assert_tables_equal(
        result_df.selectExpr("row_id", "group AS cluster_id"), expected_df
    )
    assert all(
        [*r.features.toArray()] == [*r.profile.toArray(), r.group]
        for r in result_df.take(50)
    )


def test_saved_model_streaming_output_matches_batch(spark, messy_dir, output, tmp_path):
    clusters.saved_demographic_model(spark, messy_dir, output=output)
    release = get_current_release(spark, output)
    batch_df = release.read("vectors")
    assert isinstance(batch_df.first().features, SparseVector)

    model = PipelineModel.load(release.path("pipeline"))
    stream_df = model.transform(stream_table(spark, messy_dir, "new_users")).select(
        batch_df.columns
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/served", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert set(spark.read.parquet(f"{tmp_path}/served").collect()) == set(
        batch_df.collect()
    )
