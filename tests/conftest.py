"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from starsift.session import build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that small inputs exercise the large-table code paths."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the standard tables with 10,000 reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small standard tables with nulls, duplicates, ties and skewed keys."""
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.generate_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of the standard tables with no rows."""
    return tables.write_tables(tmp_path_factory.mktemp("empty"), {})
