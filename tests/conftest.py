"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from souk.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Path of one table set under TEST_DATA_DIR, such as 'sf0.01' or 'odd'."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="souk-tests-")
    session = build_session(
        "local[4]", "souk-tests", 8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "6g"})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="souk-test-")
