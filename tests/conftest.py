import os

import pytest

from keyflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("keyflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
