"""Shared fixtures for the Spark session and the input datasets used in query tests."""

import os

import pytest

from starsift.session import create_session
from starsift.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import read_rows, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        # Dates must be computed in UTC regardless of session time zone, so test far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Retry failed tasks, as a cluster would.
    return create_session("local[*,2]", conf)


@pytest.fixture
def large_cluster(spark):
    """Return a session with automatic broadcast joins disabled and an 8 KB skew threshold."""
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, which are large enough for training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, ties, duplicates and corrupt records."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, sample_dir):
    """Combine the sample and edge-case rows, offsetting the sample IDs to avoid collisions."""
    tables = generate_edge_case_tables()
    for name, rows in tables.items():
        for row in read_rows(sample_dir, name):
            rows.append(
                row | {key: row[key] + 10**6 for key in row if key.endswith("_id")}
            )
    return write_inputs(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
