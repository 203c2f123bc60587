"""Shared fixtures: one local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from geoharbor.session import get_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="geoharbor-test-")
    session = get_session("local[8]", "geoharbor-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="geoharbor-case-")
