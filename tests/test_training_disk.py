"""Test that large training runs free shuffles and vectors incrementally without changing results."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from earshot.operators.factorization import alternating, layout, resident
from earshot.plans import recommendations, svd


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(alternating, "MAX_CHAINED_LOAD", 0)


@pytest.fixture
def exchanges_on_disk(spark, monkeypatch):
    """Return a function that counts the training shuffles so far as (still on disk, total)."""
    original_exchange = resident.TrainingState._exchange
    shuffles = {}
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def record_exchange(training_state, messages):
        shuffled_rdd = original_exchange(training_state, messages)
        # Keep a reference to the RDD so Spark's ContextCleaner does not affect the count.
        shuffles[shuffled_rdd._jrdd.rdd().prev().dependencies().head().shuffleId()] = (
            shuffled_rdd
        )
        return shuffled_rdd

    def count_shuffles() -> tuple[int, int]:
        files = (
            file
            for directory in local_dirs
            for file in Path(str(directory)).glob("*/shuffle_*")
        )
        return len({int(file.name.split("_")[1]) for file in files} & {*shuffles}), len(
            shuffles
        )

    monkeypatch.setattr(resident.TrainingState, "_exchange", record_exchange)
    return count_shuffles


def list_checkpoints(spark) -> set[Path]:
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).iterdir())


@pytest.fixture
def dropped(monkeypatch):
    """Return a list that records each ``TrainingState`` as it is dropped."""
    original_drop = resident.TrainingState.drop
    states = []
    monkeypatch.setattr(
        resident.TrainingState,
        "drop",
        lambda state: states.append(state) or original_drop(state),
    )
    return states


def stop(*_, **__):
    raise ConnectionError("stopped")


def test_training_state_is_dropped_before_retrieval(
    spark, messy_dir, monkeypatch, dropped
):
    monkeypatch.setattr(recommendations.retrieval, "recommend_unheard", stop)
    with pytest.raises(ConnectionError):
        recommendations.known_user_recommendations(spark, messy_dir)
    assert len(dropped) == 1
