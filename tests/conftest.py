import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from clickwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("clickwise-tests", master="local[4]", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="clickwise-test-")
