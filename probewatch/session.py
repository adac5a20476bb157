"""Spark session setup and performance tuning. None of these settings affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

TUNING_CONF = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has column statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Store the state of open windows off-heap.
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

# An isolated session compiles its own code and starts its own long-lived Python workers. Every
# streaming query start creates a session, so isolation would cost seconds and gigabytes each time.
SHARED_WORKER_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

# These must be set before the session starts.
_STARTUP_CONF = {
    **SHARED_WORKER_CONF,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Larger streaming queries generate more classes per micro-batch than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "probewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override ``TUNING_CONF``."""
    conf = {**_STARTUP_CONF, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    for key, value in get_unset_defaults(spark, TUNING_CONF).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the block keep them."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
