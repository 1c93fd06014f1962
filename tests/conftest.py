import os
import pytest

from tessera.session import build_session, shared_dir


def data_root(scale: str = "sf0.01") -> str:
    """Folder of the Parquet tables at one scale, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="tessera-tests", driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "..", "odd") if not os.path.isdir(
        os.path.join(os.environ["TEST_DATA_DIR"], "odd")) else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
