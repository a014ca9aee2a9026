"""Shared fixtures: one local Spark session and the sample table folders.

Sample tables live under the folder named by TEST_DATA_DIR, which holds the
sf0.001, sf0.01 and sf0.1 scales.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stockflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="stockflow-tests-")
    session = build_session(
        "local[4]", shuffle_partitions=4, app_name="stockflow-tests",
        **{"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
