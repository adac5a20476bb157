"""Anomaly detection queries over stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.functions.moments import TEMPERATURE_ALIASES
from probewatch.jobs.alerts import store_anomalies
from probewatch.operators import baselines, scoring
from probewatch.operators.scoring import DEFAULT_DETECTION_RULES, DetectionRules
from probewatch.plans.inputs import (
    make_scratch_table,
    read_stored_readings,
    read_topic_readings,
)

_SCORE_COLUMNS = ("z_score", "severity")


def detect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous readings in each sensor's 30-second windows and assign a severity."""
    alerts = scoring.detect(read_stored_readings(spark, data_dir))
    return alerts.select(
        "sensor_id", "event_time", "window_start", "temperature", *_SCORE_COLUMNS
    )


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample stddev of temperature per sensor and 30-second window."""
    statistics = scoring.compute_window_statistics(
        read_stored_readings(spark, data_dir)
    )
    return statistics.select(
        *scoring.WINDOW_KEYS,
        DEFAULT_DETECTION_RULES.window_end(),
        "reading_count",
        "mean",
        "stddev",
    ).withColumnsRenamed(TEMPERATURE_ALIASES)


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, including normal ones, with window statistics, z-score and severity."""
    scored = scoring.score(read_stored_readings(spark, data_dir))
    return scored.select(
        "sensor_id",
        "event_time",
        "window_start",
        "temperature",
        "mean",
        "stddev",
        *_SCORE_COLUMNS,
    ).withColumnsRenamed(TEMPERATURE_ALIASES)


def detect_alerts_own_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies, scoring each reading only in its own window to avoid duplicate alerts."""
    alerts = scoring.detect(
        read_stored_readings(spark, data_dir),
        DetectionRules(score_boundary_twice=False),
    )
    reading_count = F.col("reading_count").alias("window_readings")
    return alerts.select(
        "sensor_id", "event_time", "temperature", reading_count, *_SCORE_COLUMNS
    )


def detect_humidity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect humidity anomalies in each sensor's 30-second windows."""
    alerts = scoring.detect(
        read_stored_readings(spark, data_dir), DetectionRules(measure="humidity")
    )
    return alerts.select(
        "sensor_id", "event_time", "window_start", "humidity", *_SCORE_COLUMNS
    )


def store_threshold_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return readings more than two standard deviations from their window mean."""
    anomalies = make_scratch_table(spark, "anomalies")
    store_anomalies(read_stored_readings(spark, data_dir), anomalies)
    return anomalies.read()


def score_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings too late for streaming detection against their window's final statistics."""
    scored = scoring.score_late(read_topic_readings(spark, data_dir))
    on_time_count = F.col("reading_count").alias("on_time_readings")
    return scored.select(
        "message_id",
        "sensor_id",
        "event_time",
        "temperature",
        on_time_count,
        *_SCORE_COLUMNS,
    )


def rolling_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies against a rolling baseline of each sensor's preceding 30 seconds."""
    readings = read_stored_readings(spark, data_dir).select(
        "sensor_id", "event_time", "temperature"
    )
    alerts = baselines.detect_rolling(readings)
    baseline_count = F.col("reading_count").alias("baseline_count")
    return alerts.select(
        "sensor_id", "event_time", "temperature", baseline_count, *_SCORE_COLUMNS
    )


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against a ten-minute median-based baseline that is robust to outliers."""
    return baselines.detect_robust(read_stored_readings(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iterative three-sigma clipping."""
    return baselines.clip_baselines(read_stored_readings(spark, data_dir))
