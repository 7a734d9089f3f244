"""Shared fixtures: one local Spark session, the stored test tables, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

os.environ["TZ"] = "UTC"


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    from careflow.session import build_session
    ckpt = tempfile.mkdtemp(prefix="careflow-ckpt-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=ckpt,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="careflow-test-", dir="/tmp")
