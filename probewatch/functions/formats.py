"""Alert formatting for topics, chat notifications and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from probewatch.functions.columns import ColumnOrName, as_column, is_finite
from probewatch.functions.times import format_utc

# Chat message template. Placeholders: severity, sensor, temperature and z-score.
NOTIFICATION_TEMPLATE = "\n🚨 ALERT [%s]\n\nSensor: %s\nTemperature: %s\nZ-score: %s\n"

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}


def format_alert_json() -> Column:
    """Serialize the five alert columns as the JSON payload for the alert topic."""
    time_col = F.col("event_time").alias("time")
    alert = F.struct("sensor_id", "temperature", "z_score", "severity", time_col)
    return F.to_json(alert, _JSON_OPTIONS)


def format_notification() -> Column:
    """Format an alert as a chat message, rounding the z-score to two decimals."""
    return F.format_string(
        NOTIFICATION_TEMPLATE,
        "severity",
        "sensor_id",
        "temperature",
        F.round("z_score", 2),
    )


def format_z_score(z: ColumnOrName) -> Column:
    """Format a z-score with exactly two decimals, or return null if it is not finite."""
    return F.when(is_finite(z), F.format_string("%.2f", z))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for display in UTC with second precision. Null becomes ``"None"``."""
    return F.coalesce(format_utc(timestamp), F.lit("None"))


def prediction_label(is_anomaly: ColumnOrName) -> Column:
    """Return the display label for a prediction, treating null as normal."""
    return F.when(as_column(is_anomaly), "Anomaly Detected").otherwise("Normal")
