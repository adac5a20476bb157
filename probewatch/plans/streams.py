"""Queries that replay archived topics through the streaming jobs until every window has closed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.functions.severity import is_critical
from probewatch.functions.times import seconds_between
from probewatch.jobs.readings import DATE_COLUMN, backfill, merge_small_files
from probewatch.models.forest import Forest, load_forest
from probewatch.operators.messages import decode_alerts
from probewatch.operators.scoring import DetectionRules
from probewatch.plans.inputs import (
    CHAT_ID,
    load_deployed_model,
    make_scratch_readings_table,
    make_scratch_table,
    read_stored_readings,
)
from probewatch.schemas import ALERT_FIELDS
from probewatch.sources.datasets import read_table, table_path
from probewatch.sources.scratch import create_scratch_folder
from probewatch.sources.topics import FileTopic
from probewatch.streaming import (
    consumer,
    detection,
    enrichment,
    ingest,
    upserts,
    watchers,
)
from probewatch.streaming.deduplication import start_deduplicating
from probewatch.streaming.replay import Job, replay, replay_unordered
from probewatch.streaming.runner import Runner

_DEVICES = "device_messages"
_READINGS = "reading_messages"
_ALERTS = "alert_messages"


def validate_and_forward_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw device messages and report each as forwarded, or rejected with a reason."""
    topic = _make_scratch_topic(spark)
    rejects = make_scratch_table(spark, "rejects")
    _replay_job_unordered(
        spark, data_dir, _DEVICES, ingest.start_forwarding, topic=topic, rejects=rejects
    )
    forwarded = topic.read().select("message_id", F.lit(True).alias("forwarded"))
    rejected = rejects.read().select(
        "message_id", F.lit(False).alias("forwarded"), "reject_reason"
    )
    return forwarded.unionByName(rejected, allowMissingColumns=True)


def ingest_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the reading topic, including late messages, and return the readings table."""
    readings = make_scratch_readings_table(spark)
    _replay_job_unordered(
        spark, data_dir, _READINGS, ingest.start_storing, readings=readings
    )
    return readings.read().drop("source", DATE_COLUMN)


def preview_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the first readings of each micro-batch and return all processed readings."""
    table = make_scratch_table(spark, "preview")
    _replay_job_unordered(spark, data_dir, _READINGS, ingest.start_preview, copy=table)
    return table.read()


def dedupe_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reading topic, dropping readings redelivered within an hour."""
    readings = make_scratch_readings_table(spark)
    _replay_job(spark, data_dir, _READINGS, start_deduplicating, readings=readings)
    return readings.read().drop("source", DATE_COLUMN)


def unify_reading_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and a device archive into one readings table, compacting it mid-replay."""
    readings = make_scratch_readings_table(spark)
    quarantine = make_scratch_table(spark, "quarantine")
    archive = read_table(spark, data_dir, _DEVICES)

    def backfill_and_compact() -> None:
        backfill(archive, readings, quarantine)
        merge_small_files(readings)

    _replay_job(
        spark,
        data_dir,
        _READINGS,
        ingest.start_storing,
        pause=backfill_and_compact,
        readings=readings,
    )
    backfill(archive, readings, quarantine)
    return readings.read().drop(DATE_COLUMN)


def store_anomalies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return readings more than two standard deviations from a closed window's mean."""
    table = make_scratch_table(spark, "anomalies")
    _replay_job(
        spark, data_dir, _READINGS, detection.start_storing_anomalies, anomalies=table
    )
    anomalies = table.read()
    key_columns = ["message_id", "window_start"]
    return anomalies.select(*key_columns, *anomalies.drop(*key_columns).columns)


def publish_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published by streaming detection, allowing one minute of lateness."""
    topic = _make_scratch_topic(spark)
    _replay_job(spark, data_dir, _READINGS, detection.start_publishing, topic=topic)
    return decode_alerts(topic.read()).select("message_key", *ALERT_FIELDS)


def monitor_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored readings and published alerts per sensor, restarting the job halfway through."""
    readings = make_scratch_readings_table(spark)
    topic = _make_scratch_topic(spark)
    outputs = {"readings": readings, "topic": topic}
    _replay_job(
        spark,
        data_dir,
        _READINGS,
        detection.start_monitor,
        pause=lambda: None,
        **outputs,
    )
    stored = readings.read().select("sensor_id")
    published = decode_alerts(topic.read()).select(
        "sensor_id", "severity", "event_time"
    )
    return (
        stored.unionByName(published, allowMissingColumns=True)
        .groupBy("sensor_id")
        .agg(
            F.count_if(F.col("severity").isNull()).alias("stored_readings"),
            F.count("severity").alias("published_alerts"),
            F.count_if(is_critical()).alias("critical_alerts"),
            F.max("event_time").alias("last_alert_time"),
        )
    )


def store_window_aggregates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's final 30-second window statistics, allowing one minute of lateness."""
    table = make_scratch_table(spark, "aggregates")
    _replay_job(
        spark, data_dir, _READINGS, detection.start_aggregating, aggregates=table
    )
    return table.read().drop("min_temp", "max_temp")


def sliding_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's statistics over five-minute windows that slide every minute."""
    table = make_scratch_table(spark, "aggregates")
    window_options = {"rules": DetectionRules(window_seconds=300), "slide_seconds": 60}
    _replay_job(
        spark,
        data_dir,
        _READINGS,
        detection.start_aggregating,
        aggregates=table,
        **window_options,
    )
    return table.read().drop("min_temp")


def consume_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that the consumer stores and sends after model filtering and cooldown."""
    return _run_consumer(spark, data_dir, load_deployed_model(spark, data_dir))


def consume_alerts_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that the consumer sends when no model can be loaded."""
    return _run_consumer(
        spark, data_dir, load_forest(spark, create_scratch_folder(spark, "model"))
    )


def record_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the consumer's outcome for each message: malformed, ml_filtered, throttled or sent."""
    delivery = _make_scratch_delivery_config(
        spark, load_deployed_model(spark, data_dir)
    )
    outcomes = make_scratch_table(spark, "outcomes")
    _replay_job(
        spark,
        data_dir,
        _ALERTS,
        consumer.start_consumer,
        delivery=delivery,
        outcomes=outcomes,
    )
    return outcomes.read()


def device_to_notification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw device payloads to notifications and return sent alerts."""
    delivery = _make_scratch_delivery_config(
        spark, load_deployed_model(spark, data_dir)
    )
    outputs = {
        "rejects": make_scratch_table(spark, "rejects"),
        "readings": make_scratch_readings_table(spark),
        "candidates": _make_scratch_topic(spark),
    }
    _replay_job(
        spark, data_dir, _DEVICES, consumer.start_system, delivery=delivery, **outputs
    )
    return delivery.alerts.read().select("message_id", "window_start", *ALERT_FIELDS)


def upsert_window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 30-second window statistics on each micro-batch, with no lateness limit."""
    table = upserts.get_or_create_windows_table(
        spark, create_scratch_folder(spark, "windows")
    )
    _replay_job(spark, data_dir, _READINGS, upserts.start_window_upserts, table=table)
    return table.read().select(
        "sensor_id",
        "window_start",
        "reading_count",
        "mean_temp",
        "stddev_temp",
        "last_arrived_at",
    )


def upsert_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest reading from the topic into a table seeded from history."""
    table = upserts.get_or_create_status_table(
        spark, create_scratch_folder(spark, "status")
    )
    history = read_stored_readings(spark, data_dir)
    _replay_job_unordered(
        spark,
        data_dir,
        _READINGS,
        upserts.start_status_upserts,
        table=table,
        history=history,
    )
    return table.read()


def live_severity_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of candidate alerts by sensor and severity."""
    table = upserts.get_or_create_counts_table(
        spark, create_scratch_folder(spark, "counts")
    )
    _replay_job_unordered(
        spark, data_dir, _ALERTS, upserts.start_severity_counts, table=table
    )
    return table.read()


def silent_sensors_stream(
    spark: SparkSession, data_dir: str, seconds: int = 60
) -> DataFrame:
    """Find periods of sensor inactivity longer than ``seconds``, and when reporting resumed."""
    notices = make_scratch_table(spark, "notices")
    job = partial(watchers.start_silence_watch, silence_seconds=seconds)
    _replay_job(spark, data_dir, _READINGS, job, notices=notices)
    # The replay clock advances past the end of the archive, which must not count as inactivity.
    archive_end = (
        read_table(spark, data_dir, _READINGS).select(F.max("arrived_at")).scalar()
    )
    return watchers.get_silence_periods(notices.read()).filter(
        seconds_between("last_heard", archive_end) > seconds
    )


def smoothed_baseline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its sensor's smoothed temperature and a spike flag."""
    table = make_scratch_table(spark, "verdicts")
    _replay_job(spark, data_dir, _READINGS, watchers.start_spike_watch, verdicts=table)
    return table.read()


def alert_humidity_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed alert with the humidity of its source reading, if there is a match."""
    enriched = make_scratch_table(spark, "enriched")
    has_readings = not read_table(spark, data_dir, "reading_messages").isEmpty()
    job = _bind_job(
        spark,
        enrichment.start_humidity_join,
        enriched=enriched,
        wait_for_readings=has_readings,
    )
    replay(spark, [table_path(data_dir, _ALERTS), table_path(data_dir, _READINGS)], job)
    return enriched.read()


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    source: str,
    job: Job,
    pause: Callable[[], None] | None = None,
    **arguments: Any,
) -> None:
    replay(
        spark, [table_path(data_dir, source)], _bind_job(spark, job, **arguments), pause
    )


def _replay_job_unordered(
    spark: SparkSession, data_dir: str, source: str, job: Job, **arguments: Any
) -> None:
    replay_unordered(
        spark, table_path(data_dir, source), _bind_job(spark, job, **arguments)
    )


def _bind_job(spark: SparkSession, job: Job, **arguments: Any) -> Job:
    """Bind the job's outputs and a fresh checkpoint, leaving only its input streams unbound."""
    return partial(
        job, runner=Runner(create_scratch_folder(spark, "progress")), **arguments
    )


def _run_consumer(
    spark: SparkSession, data_dir: str, model: Forest | None
) -> DataFrame:
    delivery = _make_scratch_delivery_config(spark, model)
    _replay_job(spark, data_dir, _ALERTS, consumer.start_consumer, delivery=delivery)
    return delivery.alerts.read().select("message_id", *ALERT_FIELDS)


def _make_scratch_topic(spark: SparkSession) -> FileTopic:
    return FileTopic(spark, create_scratch_folder(spark, "topic"))


def _make_scratch_delivery_config(
    spark: SparkSession, model: Forest | None
) -> consumer.DeliveryConfig:
    alerts = make_scratch_table(spark, "alerts")
    outbox = make_scratch_table(spark, "outbox")
    return consumer.DeliveryConfig(alerts, model, outbox, CHAT_ID)
