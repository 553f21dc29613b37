"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidemark.session import checkpoint_root, get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("tidemark-tests", master="local[*]",
                          conf={"spark.sql.shuffle.partitions": "8",
                                "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session, fallback=tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-run-")
