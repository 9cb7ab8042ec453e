"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.support.builders import write_tables
from tests.support.odd_league import generate_edge_case_league
from tumbleturn import build_session
from tumbleturn.scratch import materialise
from tumbleturn.views.results import v_race_results


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Small jobs run faster with low parallelism and no checksum files.
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Results must not depend on the session time zone, even one with a 45-minute offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample leagues sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample leagues", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small league dataset with many invalid rows and return its directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_league())


@pytest.fixture(scope="session")
def odd_results(spark, odd_dir):
    return materialise(v_race_results(spark, odd_dir))


@pytest.fixture(scope="session")
def league_results(spark, data_dir):
    """Return race results for a league large enough to test the accuracy of estimates."""
    return materialise(v_race_results(spark, str(data_dir / "sf0.01")))


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs span multiple tasks, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
