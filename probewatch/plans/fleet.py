"""Fleet monitoring queries: charts, sensor health, payload audits and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probewatch.operators import health, payload_audit, series, sketches
from probewatch.plans.inputs import (
    read_candidate_alerts,
    read_stored_readings,
    read_topic_readings,
)
from probewatch.sources.datasets import read_table


def sensor_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's ordered 30-second means, breaking the chart line at data gaps."""
    return series.build_chart_series(read_stored_readings(spark, data_dir))


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's 30-second means, interpolating gaps of up to five minutes."""
    return series.fill_gaps(
        series.compute_window_means(read_stored_readings(spark, data_dir))
    )


def reading_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and humidity per sensor by minute, hour and day."""
    return series.compute_rollups(read_stored_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more readings in which a sensor reports the same temperature."""
    return health.stuck_runs(read_stored_readings(spark, data_dir))


def oscillation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in device logs that reverse direction at every reading, as with faulty firmware."""
    return health.detect_oscillations(read_table(spark, data_dir, "logged_readings"))


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's duplicates, missing values, outages and typical reporting interval."""
    return health.health_report(read_stored_readings(spark, data_dir))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily temperature trend in degrees per hour."""
    return health.compute_daily_drift(read_stored_readings(spark, data_dir))


def sensor_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that detection misses due to missing timestamps or clock skew over an hour."""
    return health.detect_clock_faults(read_topic_readings(spark, data_dir))


def rejects_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's invalid messages and report the rejection reasons."""
    return payload_audit.count_rejects_per_sensor(
        read_table(spark, data_dir, "device_messages")
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and frequency of each JSON payload key to detect schema drift."""
    return payload_audit.profile_payload_fields(
        read_table(spark, data_dir, "device_messages")
    )


def approx_temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's typical temperature range per hour."""
    return sketches.estimate_temperature_bands(read_stored_readings(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active sensors per minute, hour and day."""
    return sketches.active_sensors(read_stored_readings(spark, data_dir))


def approx_flooding_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sensor IDs that account for more than about 1% of the reading topic."""
    return sketches.find_heavy_hitter_sensors(read_topic_readings(spark, data_dir))


def approx_alert_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency of alerts reaching their topic, by hour and severity."""
    return sketches.estimate_alert_delays(read_candidate_alerts(spark, data_dir))
