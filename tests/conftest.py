"""Shared fixtures: one local session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from earnings_panel.session import local_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="earnings-panel-tests-")
    session = local_session(
        cores=4,
        shuffle_partitions=4,
        driver_memory="4g",
        extra_conf={"spark.checkpoint.dir": checkpoints},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")
