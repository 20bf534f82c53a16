import os
import tempfile

import pytest

from hydroroll.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("hydroroll-tests", cores=4, shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
