import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from msgsift.limits import BROADCAST_BYTES, COLLECTED_BYTES, HEAD_BYTES
from tests import odd_rows
from tests.support import Tables, session_settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="Check the queries on this folder of TEST_DATA_DIR, as it is."
    )


@pytest.fixture(scope="session")
def spark():
    """A local Spark session with a time zone far from UTC, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory) -> Tables:
    """The smallest tables with edge-case rows appended, unless `--tables` selects a dataset."""
    if tables_dir := request.config.getoption("--tables", None):
        return Tables(data_root / tables_dir)
    return Tables(data_root / "sf0.001").extended(
        tmp_path_factory.mktemp("tables"), odd_rows.ROWS_BY_TABLE
    )


@pytest.fixture
def little_room(spark):
    """Lower the size limits so that small tables exercise the code paths for tables too large to broadcast."""
    limits = {
        BROADCAST_BYTES.setting: 2_000,
        COLLECTED_BYTES.setting: 0,
        HEAD_BYTES.setting: 9_000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 700,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, limits):
        yield


@pytest.fixture(params=["roomy", "little_room"])
def any_room(request):
    if request.param == "little_room":
        request.getfixturevalue("little_room")
