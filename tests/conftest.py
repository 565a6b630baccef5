import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from roadpulse.session import build_session

    checkpoint = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "local[4]",
        "roadpulse-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": str(checkpoint), "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny(data_root):
    return f"{data_root}/sf0.001"
