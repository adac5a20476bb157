"""Dashboard and API queries over stored alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probewatch.functions.formats import format_timestamp, format_z_score
from probewatch.operators import incidents, page_requests, pages
from probewatch.plans.inputs import (
    make_scratch_table,
    read_stored_alerts,
    read_stored_readings,
)
from probewatch.schemas import ALERT_FIELDS
from probewatch.sources.datasets import read_table


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest stored alerts."""
    page = pages.get_alert_page(read_stored_alerts(spark, data_dir))
    return page.select("page_position", "alert_id", *ALERT_FIELDS)


def critical_alert_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest critical alerts, formatted for the dashboard."""
    page = pages.get_alert_page(
        read_stored_alerts(spark, data_dir), "CRITICAL", "", pages.DASHBOARD_PAGE_LENGTH
    )
    display_columns = [
        format_z_score("z_score").alias("z_text"),
        format_timestamp("event_time").alias("time_text"),
    ]
    return page.select(
        "page_position", "alert_id", "sensor_id", "temperature", *display_columns
    )


def latest_alerts_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest alerts for each sensor."""
    return pages.get_pages_by_sensor(read_stored_alerts(spark, data_dir)).select(
        "sensor_id",
        "page_position",
        "alert_id",
        "temperature",
        "z_score",
        "severity",
        "event_time",
    )


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts by severity."""
    return pages.count_by_severity(read_stored_alerts(spark, data_dir))


def severity_counts_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert counts by severity as a single map, along with the total."""
    return pages.count_by_severity_as_map(read_stored_alerts(spark, data_dir))


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard metrics for each severity filter option."""
    return pages.build_dashboard_summary(read_stored_alerts(spark, data_dir))


def answer_alert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alerts for each request, applying its filters and page size."""
    requests = read_table(spark, data_dir, "alert_requests")
    rejects = make_scratch_table(spark, "refusals")
    responses = page_requests.answer_requests(
        requests, read_stored_alerts(spark, data_dir), rejects
    )
    return responses.withColumn("time_text", format_timestamp("event_time")).drop(
        "event_time"
    )


def refused_alert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected alert requests with their rejection reasons."""
    return page_requests.get_rejected_requests(
        read_table(spark, data_dir, "alert_requests")
    )


def replay_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the dashboard as of each past request, and whether its critical alarm fired."""
    requests = read_table(spark, data_dir, "alert_requests")
    return page_requests.replay_requests(requests, read_stored_alerts(spark, data_dir))


def reconcile_alerts_with_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored alert to its source reading and add that reading's humidity."""
    return incidents.reconcile_alerts(
        read_stored_alerts(spark, data_dir), read_stored_readings(spark, data_dir)
    )


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sensor's measurements in the minute before and after each alert."""
    return incidents.compute_alert_context(
        read_stored_alerts(spark, data_dir), read_stored_readings(spark, data_dir)
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's alerts into incidents, with peak severity and escalations."""
    return incidents.sessionize_alerts(read_stored_alerts(spark, data_dir))


def noisiest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sensors by stored alert count for each hour."""
    return incidents.rank_noisiest_sensors(read_stored_alerts(spark, data_dir))
