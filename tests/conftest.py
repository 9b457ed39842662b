import os

import pytest

from tickwright.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", "tickwright-tests", shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(params=["sf0.01", "odd"], scope="session")
def any_dir(request) -> str:
    return f"{data_root()}/{request.param}"
