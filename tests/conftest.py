"""Shared pytest fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapeloom.operators.slices import MIN_ROWS_SETTING
from tapeloom.runtime import BROADCAST_ROWS_SETTING, build_session
from tests import awkward_market

# Split keys into slices, disable broadcast joins, and make order books span Arrow batch boundaries.
LARGE_SCALE_SETTINGS = {
    MIN_ROWS_SETTING: 8,
    BROADCAST_ROWS_SETTING: 0,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session with a large, fractional-hour UTC offset, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample market data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a small market dataset dominated by ties, nulls, duplicates and boundary values."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_market.write(output_dir, seed=7)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over both datasets, applying the large-scale settings to the edge-case data."""
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets a Spark config value for the duration of one test."""
    overridden_keys = []

    def set_conf(name: str, value: object) -> None:
        overridden_keys.append(name)
        spark.conf.set(name, str(value))

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Force the large-scale code paths for one test."""
    for name, value in LARGE_SCALE_SETTINGS.items():
        configure(name, value)
