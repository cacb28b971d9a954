"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from shardlearn.session import create_local_session
from shardlearn.sources.tables import SCHEMAS
from tests import awkward
from tests.support import read_rows, write_table


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def make_data(tmp_path_factory, tiny_dir):
    """Return a factory for input directories with the saved models and given tables; other tables are empty."""

    def create_data_dir(**tables: list[dict]) -> str:
        data_dir = str(tmp_path_factory.mktemp("data"))
        for name in SCHEMAS:
            default_rows = (
                read_rows(tiny_dir, name) if name.startswith("model_") else []
            )
            write_table(data_dir, name, tables.get(name, default_rows))
        return data_dir

    return create_data_dir


@pytest.fixture(scope="session")
def awkward_dir(make_data) -> str:
    return make_data(**awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(make_data) -> str:
    return make_data()
