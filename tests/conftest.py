import os
from pathlib import Path

import pytest

from signalyard.session import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST and a half-hour offset to expose code that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    session = build_session("signalyard-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    """Path to the directory of sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Path to sample tables with enough incidents for model tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
