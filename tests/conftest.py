import os
import tempfile

import pytest

from tidewater.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, partitions=8, app="tidewater-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidewater-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tidewater-case-")
