"""Streaming upserts that merge each batch's aggregates into a table's existing rows.

Late data is never dropped, since the table itself is the only state. Each batch writes only the
affected keys, together with its token, so retries are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probewatch.functions.columns import finite_or_null
from probewatch.functions.moments import TEMPERATURE_ALIASES, merge_moments
from probewatch.operators.messages import parse_readings, parse_well_formed_alerts
from probewatch.operators.scoring import (
    DEFAULT_DETECTION_RULES,
    WINDOW_KEYS,
    DetectionRules,
    filter_usable_readings,
)
from probewatch.sources.tables import MergeOnReadTable
from probewatch.streaming.runner import Runner

_WINDOWS_SCHEMA = (
    "sensor_id string, window_start timestamp, reading_count bigint, mean_temp double, "
    "stddev_temp double, min_temp double, max_temp double, last_arrived_at timestamp"
)
_STATUS_SCHEMA = (
    "sensor_id string, first_time timestamp, last_time timestamp, temperature double, "
    "humidity double"
)
_COUNTS_SCHEMA = (
    "sensor_id string, severity string, alert_count bigint, last_alert_time timestamp, "
    "max_abs_z double"
)


def get_or_create_windows_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the target table for ``start_window_upserts``, creating it at ``path`` if needed."""
    return MergeOnReadTable(spark, path, _WINDOWS_SCHEMA, _merge_windows)


def get_or_create_status_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the target table for ``start_status_upserts``, creating it at ``path`` if needed."""
    return MergeOnReadTable(spark, path, _STATUS_SCHEMA, _merge_status)


def get_or_create_counts_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the target table for ``start_severity_counts``, creating it at ``path`` if needed."""
    return MergeOnReadTable(spark, path, _COUNTS_SCHEMA, _merge_counts)


def start_window_upserts(
    messages: DataFrame,
    table: MergeOnReadTable,
    runner: Runner,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
) -> StreamingQuery:
    """Upsert temperature statistics per sensor and window."""
    per_reading_stats = filter_usable_readings(parse_readings(messages)).select(
        "sensor_id",
        rules.own_window(),
        F.lit(1).alias("reading_count"),
        F.lit(0.0).alias("stddev_temp"),
        *(
            F.col("temperature").alias(name)
            for name in ("mean_temp", "min_temp", "max_temp")
        ),
        F.col("arrived_at").alias("last_arrived_at"),
    )
    return runner.append("window_upserts", per_reading_stats, table)


def start_status_upserts(
    messages: DataFrame,
    table: MergeOnReadTable,
    runner: Runner,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert each sensor's first event time and latest reading. Backfill a new table from ``history``."""
    if history is not None and not table.count_commits("*"):
        table.append(_to_status_rows(history))
    return runner.append(
        "status_upserts", _to_status_rows(parse_readings(messages)), table
    )


def start_severity_counts(
    messages: DataFrame, table: MergeOnReadTable, runner: Runner
) -> StreamingQuery:
    """Maintain running alert counts per sensor and severity from an alert topic."""
    alerts = parse_well_formed_alerts(messages).select(
        "sensor_id",
        "severity",
        F.lit(1).alias("alert_count"),
        F.col("event_time").alias("last_alert_time"),
        F.abs("z_score").alias("max_abs_z"),
    )
    return runner.append("severity_counts", alerts, table)


def _to_status_rows(readings: DataFrame) -> DataFrame:
    return filter_usable_readings(readings).select(
        "sensor_id",
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        "temperature",
        finite_or_null("humidity").alias("humidity"),
    )


def _merge_windows(rows: DataFrame) -> DataFrame:
    generic_names = {stored: generic for generic, stored in TEMPERATURE_ALIASES.items()}
    windows = rows.withColumnsRenamed(generic_names).groupBy(*WINDOW_KEYS)
    merged = windows.agg(
        *merge_moments(), F.max("last_arrived_at").alias("last_arrived_at")
    )
    return merged.withColumnsRenamed(TEMPERATURE_ALIASES)


def _merge_status(rows: DataFrame) -> DataFrame:
    """Return each sensor's first event time and latest reading.

    Ties are broken by highest temperature, then humidity, so the result is independent of row order.
    """
    merged = rows.groupBy("sensor_id").agg(
        F.min("first_time").alias("first_time"),
        F.max(F.struct("last_time", "temperature", "humidity")).alias("latest"),
    )
    return merged.select("sensor_id", "first_time", "latest.*")


def _merge_counts(rows: DataFrame) -> DataFrame:
    max_exprs = [F.max(name).alias(name) for name in ("last_alert_time", "max_abs_z")]
    groups = rows.groupBy("sensor_id", "severity")
    return groups.agg(F.sum("alert_count").alias("alert_count"), *max_exprs)
