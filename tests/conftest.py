"""Shared fixtures: one local Spark session and the folder of sample tables."""

from __future__ import annotations

import os

import pytest

from hubsight.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="hubsight-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"
