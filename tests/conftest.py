"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from probewatch.operators.skew import SKEW_THRESHOLD_SETTING
from probewatch.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession in an unusual time zone to catch time-zone-dependent results."""
    session = build_session(
        "probewatch-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Test queries are too short to amortize the cost of the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_settings(spark, {name: str(value)})
        )


@pytest.fixture
def small_pieces(configure: Callable[[str, object], None]) -> None:
    """Split even small inputs across multiple partitions and Arrow batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


@pytest.fixture(params=["ordinary", "crowded"])
def either_group_size(
    request: pytest.FixtureRequest, configure: Callable[[str, object], None]
) -> None:
    """Run the test with default settings, then with all but tiny groups treated as skewed."""
    if request.param == "crowded":
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
        configure(SKEW_THRESHOLD_SETTING, 3)
