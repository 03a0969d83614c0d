import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tesoro.session import build_session

    session = build_session(
        "local[4]",
        app_name="tesoro-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tesoro-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    from oracle import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
