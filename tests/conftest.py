"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def tables(scale: str) -> str:
    """Folder of the Parquet tables at one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("tabforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabforge-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables("odd")
