"""Shared fixtures. TEST_DATA_DIR must point to the directory containing the sample datasets."""

import os
from pathlib import Path

import pytest

from leadloom.runtime import build_session
from tests.helpers import settings, make_sql_runner


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "leadloom-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path of the sample dataset selected by TEST_TABLES (default: sf0.01)."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs DuckDB SQL on the sample tables and returns rows as dicts."""
    return make_sql_runner(data_dir)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    with settings(
        spark,
        autoBroadcastJoinThreshold="-1",
        **{"adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
