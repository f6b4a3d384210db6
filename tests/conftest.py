import os
import tempfile

import pytest

from driftline.session import get_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="driftline-test-")
    session = get_session("local[4]", app_name="driftline-tests", shuffle_partitions=8,
                          extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                      "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="driftline-run-")
