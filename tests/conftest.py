"""Shared pytest fixtures for the Spark session and test table directories."""

import pytest

from funnelcast.operators.skew import BROADCAST_BYTES_SETTING, HEAVY_ROWS_SETTING
from funnelcast.runtime import SHARED_DIR_SETTING, build_session
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    if not session.conf.get(SHARED_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd():
    """Return edge-case rows keyed by table name."""
    return generate_edge_case_rows()


@pytest.fixture(scope="session")
def odd_folder(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def heavy_routes(spark):
    """Set the hot-key threshold to 30 rows and the lookup broadcast limit to 0, so tiny tables use the large-table plans."""
    with settings(spark, {HEAVY_ROWS_SETTING: "30", BROADCAST_BYTES_SETTING: "0"}):
        yield


@pytest.fixture
def large_inputs(spark):
    """Simulate large-table plans by disabling automatic broadcast joins and AQE, so partitions are not coalesced."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield
