import os
from pathlib import Path

import pytest

from termflock.plans.joins import BROADCAST_LIMIT_KEY
from termflock.session import create_session
from tests.warehouse import Warehouse, write_edge_case_warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--warehouse", help="check the queries on this folder of tables instead"
    )
    parser.addoption(
        "--broadcast-bytes", help="run every test under this broadcast limit"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    settings = {
        "spark.master": "local[3]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "3",
        # A large UTC offset exposes any date that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # On tiny tables the JVM's optimising JIT compiler takes more time than it saves.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    os.environ.setdefault("JAVA_TOOL_OPTIONS", jvm_options)
    if limit := pytestconfig.getoption("--broadcast-bytes"):
        settings[BROADCAST_LIMIT_KEY] = limit
    session = create_session("termflock-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def warehouse(spark, tmp_path_factory, pytestconfig):
    """A warehouse of small tables covering edge cases."""
    folder = pytestconfig.getoption("--warehouse")
    return Warehouse(
        spark, folder or write_edge_case_warehouse(tmp_path_factory.mktemp("warehouse"))
    )


@pytest.fixture(scope="session")
def sample(spark):
    """The smallest sample dataset, whose texts have realistic word statistics."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001")
    return Warehouse(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def beyond_broadcast(configure):
    """Lower the broadcast limit so that even tiny models and lookup tables exceed it."""
    configure(BROADCAST_LIMIT_KEY, 16)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_plan(request):
    """Run a test with both the broadcast plan and the shuffle plan."""
    if request.param == "shuffle":
        request.getfixturevalue("beyond_broadcast")
