import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from strikeline.session import build_session
from strikeline.sources.tables import Tables
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a non-UTC time zone to expose any dependence on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides session config values."""

    @contextmanager
    def override_conf(overrides):
        original_values = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_values.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the smallest sample of the raw tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Tables(spark, sample_dir)


@pytest.fixture(scope="session")
def history_dir(sample_dir, tmp_path_factory):
    """Return a directory containing the sample data, over a year of synthetic history and edge-case rows."""
    return made_up.write_history(sample_dir, tmp_path_factory.mktemp("history"))


@pytest.fixture(scope="session")
def history(spark, history_dir):
    return Tables(spark, history_dir)
