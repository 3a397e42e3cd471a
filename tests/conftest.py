"""Pytest fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from tests.support import odd_tables
from tests.support.session import start_session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Edge-case tables with nulls, non-finite values, duplicates, ties and a heavily skewed key."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty tables alongside a populated model catalog."""
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), odd_tables.build_model_catalog()
    )


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
