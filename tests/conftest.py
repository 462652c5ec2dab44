import os
import tempfile

import pytest

from fillwise.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4)
    if not s.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="fillwise-tests-")
        s.conf.set("spark.checkpoint.dir", root)
        s.sparkContext.setCheckpointDir(root)
    yield s
    s.stop()
