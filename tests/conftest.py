import os

import pytest

from recolake.session import build_session, session_settings
from tests import made_up
from tests.support import LARGE_DATA_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_data_plans(spark):
    """Force the large-data plans on small inputs: no broadcasts, hot-key handling, many tiles."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small data", "large data"])
def either_plan(request):
    if request.param == "large data":
        request.getfixturevalue("large_data_plans")


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory):
    """Separate edge-case tables, so that their lake is built only with the large-data plans."""
    return write_tables(
        tmp_path_factory.mktemp("skewed"), **made_up.generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
