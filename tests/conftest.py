import os
import tempfile

import pytest

from hourfold.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hourfold-tests-")
    session = build_session(
        "local[4]", "hourfold-tests", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.sql.warehouse.dir": f"{scratch}/wh"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables_root():
    return lambda name: os.path.join(data_dir(), name)
