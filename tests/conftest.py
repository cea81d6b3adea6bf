import os
import tempfile

import pytest

from blotter.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="blotter-test-")
    session = build_session("local[4]", 4, "blotter-tests", extra={
        "spark.checkpoint.dir": work + "/checkpoints",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": work + "/warehouse",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="blotter-case-")
