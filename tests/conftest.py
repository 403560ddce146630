"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01, sf0.1 and odd
table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from eventloom.session import build_session


def tables(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("eventloom-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventloom-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    """A fresh folder for one test's tables and checkpoints."""
    return tempfile.mkdtemp(prefix="eventloom-test-")


@pytest.fixture(scope="session")
def sf001():
    return tables("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return tables("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return tables("odd")
