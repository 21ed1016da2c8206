"""Shared fixtures: one local session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from gatelog.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "gatelog-tests", master="local[8]",
        extra={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
