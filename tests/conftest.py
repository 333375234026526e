"""Shared fixtures for the Spark session and telemetry data directories."""

import os
import shutil

import pytest

from fleetmetrics.cli import QUERIES
from fleetmetrics.session import local_session
from fleetmetrics.sources.tables import SCHEMAS, table_path
from tests.awkward_fleet import EdgeCaseFleet
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a non-UTC time zone, since no result may depend on the time zone."""
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_dir():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def fleet_dir(spark, samples_dir, tmp_path_factory):
    """Return a directory that combines the small sample tables with generated edge-case rows."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("fleet"), **EdgeCaseFleet(seed=2).tables()
    )
    sf_dir = os.path.join(samples_dir, "sf0.01")
    for table in SCHEMAS:
        shutil.copyfile(
            table_path(sf_dir, table), f"{table_path(data_dir, table)}/sample.parquet"
        )
    return data_dir


@pytest.fixture(scope="session")
def large_sample_dir(samples_dir):
    """Return a directory of sample tables large enough for model evaluation."""
    return os.path.join(samples_dir, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of tables with frequent ties, nulls, duplicates and malformed text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseFleet(seed=1).tables()
    )


@pytest.fixture
def worked(spark, tmp_path):
    """Return a function that runs a built-in query on tables given as literal rows."""
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))
