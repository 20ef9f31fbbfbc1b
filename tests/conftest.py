import pytest

from duck_tables import data_root
from wardflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8, app="wardflow-tests")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"
