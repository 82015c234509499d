"""Shared fixtures: one local Spark session per test run and the data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from nowcast.session import build_session
from table_checks import data_root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "nowcast-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nowcast-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def smoke_dir() -> str:
    return os.path.join(data_root(), "sf0.001")
