import os
import time

import pytest
from pyspark.sql import SparkSession

from stationlens.session import (
    BROADCAST_BYTES_KEY,
    BROADCAST_TARGETS_KEY,
    GROUP_ROWS_KEY,
    SESSION_DEFAULTS,
)
from tests import awkward
from tests.support import sample_folder, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_DEFAULTS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Use a time zone with DST and a half-hour offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Write the smallest sample tables plus the edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        base=sample_folder("sf0.001"),
        **awkward.tables()
    )


@pytest.fixture
def beyond_limits(spark):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    with settings(
        spark, {BROADCAST_BYTES_KEY: 0, BROADCAST_TARGETS_KEY: 100, GROUP_ROWS_KEY: 30}
    ):
        yield


@pytest.fixture(params=["within_limits", "beyond_limits"])
def either_size(request):
    if request.param == "beyond_limits":
        request.getfixturevalue("beyond_limits")
