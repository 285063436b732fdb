import os

import pytest

from flowseq.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="flowseq-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
