"""Shared fixtures: the Spark session, test datasets and an empty ingestion environment."""

import json
import os
from pathlib import Path

import pytest

from gaugebook.plans.ingestion import Ingestion
from gaugebook.schema import ARRIVAL_EVENTS_SCHEMA
from gaugebook.session import build_session
from gaugebook.sinks.tables import ParquetTable
from gaugebook.sources.bucket import Bucket
from gaugebook.sources.lab import SCHEMAS
from tests.support import odd_lab
from tests.support.lab_data import LabData


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry failed tasks once, to mimic a cluster.
            "spark.master": "local[4, 2]",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # Test queries are too short to benefit from the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Split even small inputs into several partitions to exercise cross-partition merging.
            "spark.sql.files.openCostInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> LabData:
    """Return the sample tables for TEST_SCALE, defaulting to the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return LabData(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.001")
    )


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> LabData:
    tables = {name: getattr(odd_lab, name)() for name in SCHEMAS}
    return LabData.write(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> LabData:
    return LabData.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_data", "odd_data"])
def data(request) -> LabData:
    return request.getfixturevalue(request.param)


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "the bucket"


@pytest.fixture
def ingestion(spark, tmp_path, root) -> Ingestion:
    results = ParquetTable(spark, str(tmp_path / "results"))
    return Ingestion(spark, Bucket(str(root)), results, str(tmp_path / "journal"))
