"""Jobs that restate candidate alerts from live detection to account for late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.functions.columns import TOLERANCE
from probewatch.jobs.readings import DATE_COLUMN, with_date
from probewatch.operators.scoring import (
    DEFAULT_DETECTION_RULES,
    DetectionRules,
    detect,
    detect_on_time,
)
from probewatch.sources.scratch import stage
from probewatch.sources.tables import ParquetTable, Sink

_ALERT_KEY = ["message_id", "window_start", "sensor_id", "event_time"]


def candidates_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the candidate alerts table at ``path``, partitioned by reading date."""
    return ParquetTable(spark, path, partition_by=DATE_COLUMN)


def store_live_alerts(
    readings: DataFrame,
    candidates: ParquetTable,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
) -> None:
    """Run live detection on a topic's parsed messages and append the resulting alerts."""
    candidates.append(_as_candidates(detect_on_time(readings, rules)))


def restate_alerts(
    readings: DataFrame,
    candidates: ParquetTable,
    corrections: Sink,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
) -> None:
    """Recompute alerts from all readings, including late arrivals, and update the table to match.

    Added, withdrawn and regraded alerts are logged first, with an idempotency token derived from
    the table version, so retrying a partial run logs no duplicates. Only date partitions with
    changes are overwritten, and a second run is a no-op.
    """
    version = candidates.version()
    final_alerts = stage(_as_candidates(detect(readings, rules)))
    live_z = F.col("live_z")
    final_z = F.col("final_z")
    severity_changed = ~F.col("live_severity").eqNullSafe(F.col("final_severity"))
    changes = stage(
        _select_comparison_columns(candidates.read(version), "live")
        .join(_select_comparison_columns(final_alerts, "final"), _ALERT_KEY, "full")
        .filter(
            severity_changed
            | (F.abs(live_z - final_z) > TOLERANCE * (1 + F.abs(final_z)))
        )
    )
    correction_type = F.when(live_z.isNull(), "added").when(
        final_z.isNull(), "withdrawn"
    )
    comparison_cols = changes.drop(*_ALERT_KEY).columns
    correction_log = changes.filter(severity_changed).select(
        *_ALERT_KEY,
        correction_type.otherwise("regraded").alias("correction"),
        *comparison_cols,
    )
    corrections.create(correction_log.schema)
    if dates := [
        row[DATE_COLUMN]
        for row in with_date(changes).select(DATE_COLUMN).distinct().collect()
    ]:
        corrections.append(correction_log, f"restated_{version.replace('.', '_')}")
        affected = final_alerts.filter(F.col(DATE_COLUMN).isin(dates))
        candidates.replace_partitions(
            affected, also_empty=map(str, dates), version=version
        )


def _as_candidates(alerts: DataFrame) -> DataFrame:
    return with_date(alerts.select(*_ALERT_KEY, "temperature", "z_score", "severity"))


def _select_comparison_columns(alerts: DataFrame, prefix: str) -> DataFrame:
    return alerts.select(
        *_ALERT_KEY,
        F.col("z_score").alias(f"{prefix}_z"),
        F.col("severity").alias(f"{prefix}_severity"),
    )
