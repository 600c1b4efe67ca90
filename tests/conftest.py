from __future__ import annotations

import os
from pathlib import Path

import pytest

from showledger.session import local_session
from showledger.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_TABLE_CONF, settings, write_dataset


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def large_tables(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dataset() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})
