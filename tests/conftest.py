import os
import tempfile
from pathlib import Path

import pytest

from pathlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pathlens-tests-")
    session = build_session(
        "local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="pathlens-run-")
