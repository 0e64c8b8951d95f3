import os
import tempfile

import pytest

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ledgerflow-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ledgerflow-run-")
