"""Table maintenance jobs, run against scratch copies of the data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from probewatch.jobs import alerts as alert_jobs
from probewatch.jobs import readings as reading_jobs
from probewatch.jobs import restatement
from probewatch.plans.inputs import (
    make_scratch_readings_table,
    make_scratch_table,
    read_stored_alerts,
    read_stored_readings,
    read_topic_readings,
)
from probewatch.schemas import ALERT_FIELDS, READING_FIELDS
from probewatch.sources.datasets import read_table
from probewatch.sources.scratch import create_scratch_folder, stage
from probewatch.sources.tables import ParquetTable

RETENTION_CUTOFF = datetime(2025, 3, 4, tzinfo=UTC)


def backfill_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived device messages twice to exercise idempotency, and return the readings."""
    messages = read_table(spark, data_dir, "device_messages")
    readings_table = make_scratch_readings_table(spark)
    quarantine_table = make_scratch_table(spark, "quarantine")
    reading_jobs.backfill(messages, readings_table, quarantine_table)
    reading_jobs.backfill(messages, readings_table, quarantine_table)
    return readings_table.read().drop("source")


def merge_replayed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the replayed topic into the readings table and return the inserted readings."""
    messages = read_table(spark, data_dir, "reading_messages")
    return reading_jobs.merge_replay(
        messages, _copy_readings_to_scratch(spark, data_dir)
    )


def compact_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact readings into date partitions, dropping duplicates and rows with no sensor or time."""
    compacted_table = make_scratch_readings_table(spark)
    reading_jobs.compact(
        read_stored_readings(spark, data_dir),
        compacted_table,
        make_scratch_table(spark, "quarantine"),
    )
    return compacted_table.read().select(
        *READING_FIELDS, reading_jobs.DATE_COLUMN, "copies"
    )


def expire_old_readings(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Expire old readings and report the raw readings and hourly summaries retained per sensor."""
    raw_table = _copy_readings_to_scratch(spark, data_dir)
    hourly_table = reading_jobs.hourly_table(
        spark, create_scratch_folder(spark, "hourly")
    )
    reading_jobs.expire_readings(raw_table, hourly_table, cutoff)
    return reading_jobs.retention_report(raw_table.read(), hourly_table.read())


def dedupe_stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the alerts table, keeping the first occurrence of each alert."""
    deduplicated_table = make_scratch_table(spark, "alerts")
    alert_jobs.dedupe_alerts(read_stored_alerts(spark, data_dir), deduplicated_table)
    return deduplicated_table.read()


def resume_consumer_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts a consumer sends after restoring cooldown state from the alerts table."""
    alerts_table = make_scratch_table(spark, "alerts")
    alerts_table.append(read_stored_alerts(spark, data_dir))
    sent_alerts = alert_jobs.resume_from_store(
        read_table(spark, data_dir, "alert_messages"), alerts_table
    )
    return sent_alerts.select("message_id", *ALERT_FIELDS)


def restate_alerts_after_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live alerts to add, withdraw or regrade once all late readings have arrived."""
    readings = stage(
        read_topic_readings(spark, data_dir).drop("message_key", "payload")
    )
    candidates_table = restatement.candidates_table(
        spark, create_scratch_folder(spark, "candidates")
    )
    corrections_table = make_scratch_table(spark, "corrections")
    restatement.store_live_alerts(readings, candidates_table)
    restatement.restate_alerts(readings, candidates_table, corrections_table)
    return corrections_table.read()


def _copy_readings_to_scratch(spark: SparkSession, data_dir: str) -> ParquetTable:
    table = make_scratch_readings_table(spark)
    table.append(reading_jobs.with_date(read_stored_readings(spark, data_dir)))
    return table
