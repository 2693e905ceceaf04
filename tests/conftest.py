import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
build_session = __import__("tidemark.session", fromlist=["build_session"]).build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[2]", shuffle_partitions=4, extra={"spark.driver.memory": "6g"})
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
