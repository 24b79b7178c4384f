import os
import tempfile

import pytest

from plateboard.session import local_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="plateboard-tests-")
    s = local_session("local[4]", checkpoint_dir=f"{scratch}/checkpoints", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def tables_mid() -> str:
    return f"{data_dir()}/sf0.01"
