import os

import pytest

from tidepool.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tidepool-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")
