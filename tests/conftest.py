"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from lendpulse.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_folder(name: str) -> str:
    """A data folder below ``TEST_DATA_DIR``; tests needing a missing one are skipped."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder below TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lendpulse-tests-")
    session = build_session(
        "lendpulse-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
