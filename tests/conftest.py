from __future__ import annotations

import os
from pathlib import Path

import pytest

from earshot.session import create_local_session
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    """Create a four-core local session that retries failed tasks, as a cluster would."""
    session = create_local_session(
        4,
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "3g",
            # Test tables are tiny, so reuse a small heap and disable the optimizing JIT compiler.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest generated dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Return a directory of small input tables containing edge-case values."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("messy"), **datasets.make_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty input tables."""
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the two non-empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "output")
