import os
import tempfile

import pytest

from dispensary.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="dispensary-test-")
    session = build_session("local[8]", 8, folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="dispensary-out-")
