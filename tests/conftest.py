import os
import uuid

import pytest

from barsight.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        app_name="barsight-tests",
        shuffle_partitions=4,
        conf={"spark.ui.showConsoleProgress": "false", "spark.sql.adaptive.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their checkpoint folder only when the session names none.
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / f"warehouse-{uuid.uuid4().hex[:8]}")
