import os
import tempfile

import pytest

from flowstats.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="flowstats-tests-")
    session = build_session("local[*]", shuffle_partitions=8, **{"spark.checkpoint.dir": folder})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-data folder beside the scale folders")
    return path


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint root."""
    from flowstats.session import new_run_dir
    return new_run_dir(spark, "test").replace("file:", "")
