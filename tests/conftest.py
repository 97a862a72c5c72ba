import os
import tempfile

import pytest

from stratum.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        app_name="stratum-tests",
        master="local[8]",
        shuffle_partitions=8,
        checkpoint_dir=f"{scratch}/shared",
        extra_conf={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def sf_tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck_odd(odd_tables):
    from tests.compare import duck

    return duck(odd_tables)


@pytest.fixture(scope="session")
def duck_sf(sf_tables):
    from tests.compare import duck

    return duck(sf_tables)


@pytest.fixture()
def scratch(spark):
    """A fresh folder below the session's shared folder."""
    from stratum.session import new_work_dir

    return new_work_dir(spark, "test")
