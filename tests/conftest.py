"""Shared fixtures: a local Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from peerscreen import build_session
from tests import awkward
from tests.helpers import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    assert_plan_scales,
    before_storing,
    settings,
    write_market,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions as they do at scale."""
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Treat every table as too large to broadcast or to process in a single task."""
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="module")
def plans_checked():
    """Fail any test that writes or checkpoints a DataFrame whose query plan does not scale."""
    with before_storing(assert_plan_scales):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_market(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=7)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("empty"))
