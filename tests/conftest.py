"""Shared fixtures: one local session for the whole run, test-data folders
from TEST_DATA_DIR (the folder holding sf0.001, sf0.01 and sf0.1)."""

from __future__ import annotations

import os
import tempfile

import pytest

from repolens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="repolens-test-")
    session = build_session(
        "local[4]", app_name="repolens-tests", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": os.path.join(work, "checkpoints"),
                    "spark.sql.warehouse.dir": os.path.join(work, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to TEST_DATA_DIR")
    return path
