import pytest

from earshot.plans import batch
from earshot.plans.batch_sql import FULL_BATCH_RUN
from earshot.sources.outputs import get_current_release
from tests.checks import to_sorted_rows, run_sql
from tests.datasets import append_to_table, make_messy_tables, write_tables

STAGES = (
    "ingest",
    "profile",
    "ratings",
    "cells",
    "factor_model",
    "cluster_model",
    "slates",
)


def get_release_versions(spark, output: str) -> dict[str, str]:
    releases = {
        stage: get_current_release(spark, f"{output}/{stage}") for stage in STAGES
    }
    return {stage: release.version for stage, release in releases.items() if release}


def test_failed_run_resumes_and_recomputes_only_changed_stages(
    spark, tmp_path, output, monkeypatch
):
    data_dir = write_tables(tmp_path / "input", **make_messy_tables())

    def fail_after_partial_write(release, cells, seed):
        release.write("user_factors", cells)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(batch, "write_personal_recommendations", fail_after_partial_write)
        batch.full_batch_run(spark, data_dir, output=output)
    versions_after_failure = get_release_versions(spark, output)
    assert set(STAGES) - set(versions_after_failure) == {"factor_model"}

    manifest = to_sorted_rows(batch.full_batch_run(spark, data_dir, output=output))
    assert manifest == to_sorted_rows(run_sql(data_dir, FULL_BATCH_RUN))
    versions_after_resume = get_release_versions(spark, output)
    assert versions_after_resume == versions_after_failure | {"factor_model": "v000002"}

    assert (
        to_sorted_rows(batch.full_batch_run(spark, data_dir, output=output)) == manifest
    )
    assert get_release_versions(spark, output) == versions_after_resume

    append_to_table(data_dir, "new_users", [{"row_id": 9999}])
    manifest = to_sorted_rows(batch.full_batch_run(spark, data_dir, output=output))
    assert manifest == to_sorted_rows(run_sql(data_dir, FULL_BATCH_RUN))
    assert get_release_versions(spark, output) == versions_after_resume | {
        "slates": "v000002"
    }


def test_outputs_are_empty_without_accepted_lines(spark, tmp_path):
    data_dir = write_tables(tmp_path, new_users=make_messy_tables()["new_users"])
    manifest = batch.full_batch_run(spark, data_dir).collect()
    assert [row.n_rows for row in manifest] == [0] * 8


def test_invalid_age_group_fails_fast(spark, messy_dir, output):
    with pytest.raises(ValueError, match="unknown age group"):
        batch.full_batch_run(spark, messy_dir, output=output, age_group="20-30")
    assert get_release_versions(spark, output) == {}
