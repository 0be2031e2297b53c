import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from lakeshore.session import build_session
    session = build_session("local[4]", "lakeshore-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    path = data_dir("odd")
    if not os.path.isdir(path):
        path = data_dir("sf0.001")
    return path
