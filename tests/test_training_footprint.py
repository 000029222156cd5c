"""Test that training keeps data on disk only while it is still needed."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from earshot.operators.factorization import alternating, layout, resident
from earshot.plans import svd
from earshot.sources.workspace import shared_folder


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(alternating, "MAX_CHAINED_LOAD", 0)


@pytest.fixture
def new_files(spark, tmp_path, monkeypatch):
    """Return a function that globs the shared and local directories for files the test created."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    directories = [
        tmp_path / "shared",
        *(Path(str(local_dir)) for local_dir in local_dirs),
    ]
    shared_folder(spark)
    monkeypatch.setattr(
        "earshot.sources.workspace.shared_folder", lambda _: str(directories[0])
    )

    def list_files(pattern: str) -> set[Path]:
        return {file for directory in directories for file in directory.rglob(pattern)}

    existing_files = list_files("*")
    return lambda pattern: list_files(pattern) - existing_files


def record_after_each_checkpoint(monkeypatch, callback) -> list:
    """Return a list that collects ``callback(rdd)`` after each checkpoint of blocks or vectors."""
    checkpoint, results = resident._stored, []
    monkeypatch.setattr(
        resident,
        "_stored",
        lambda rdd: results.append(callback(checkpoint(rdd))) or rdd,
    )
    return results


def is_on_disk(rdd) -> bool:
    return Path(urlparse(rdd.getCheckpointFile()).path).exists()


def test_threshold_sweep_cleans_up_matrix_and_vector_files(
    spark, messy_dir, as_if_large, monkeypatch, new_files
):
    checkpoints = record_after_each_checkpoint(monkeypatch, lambda rdd: rdd)
    assert svd.svd_threshold_sweep(spark, messy_dir, max_rank=2).count() == 39
    assert (
        checkpoints
        and not any(map(is_on_disk, checkpoints))
        and not new_files("*.parquet")
    )


@pytest.fixture
def checkpoint_counts(monkeypatch):
    """Return a list that records how many training checkpoints are on disk after each new one."""
    checkpoints = []
    return record_after_each_checkpoint(
        monkeypatch,
        lambda rdd: checkpoints.append(rdd) or sum(map(is_on_disk, checkpoints)),
    )
