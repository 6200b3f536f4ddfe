import os
import tempfile

import pytest

from costlens.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.session.timeZone": "UTC"}
    session = build_session(master="local[4]", shuffle_partitions=8, conf=conf)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="costlens-test-"))
    yield session
