"""Alerting queries: message serialization, model filtering, throttling and chat notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probewatch.jobs.alerts import enqueue_notifications
from probewatch.models.forest import filter_confirmed_alerts
from probewatch.operators import triage
from probewatch.operators.cooldown import explain_cooldown
from probewatch.operators.messages import decode_alerts, encode_alerts
from probewatch.plans.inputs import (
    CHAT_ID,
    read_candidate_alerts,
    load_deployed_model,
    make_scratch_table,
    read_stored_alerts,
    read_stored_readings,
)
from probewatch.schemas import ALERT_FIELDS
from probewatch.sources.datasets import read_table


def encode_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored alerts as keyed JSON messages for republishing."""
    return encode_alerts(read_stored_alerts(spark, data_dir))


def decode_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the alert topic into typed columns and flag malformed messages."""
    decoded = decode_alerts(read_table(spark, data_dir, "alert_messages"))
    return decoded.select("message_id", "well_formed", *ALERT_FIELDS, "severity_rank")


def throttle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each candidate passes the event-time cooldown, or which alert suppresses it."""
    columns = ("message_id", "sensor_id", "event_time", "severity")
    return explain_cooldown(read_candidate_alerts(spark, data_dir).select(*columns))


def gate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates that the deployed model classifies as outliers, with their scores."""
    return filter_confirmed_alerts(
        read_candidate_alerts(spark, data_dir), load_deployed_model(spark, data_dir)
    ).drop("arrived_at")


def triage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alert topic message as malformed, ml_filtered, throttled or sent."""
    messages = read_table(spark, data_dir, "alert_messages")
    return triage.compute_message_outcomes(
        messages, load_deployed_model(spark, data_dir)
    )


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue a chat notification for each complete stored alert and return the outbox."""
    outbox = make_scratch_table(spark, "outbox")
    enqueue_notifications(read_stored_alerts(spark, data_dir), outbox, CHAT_ID)
    return outbox.read()


def replay_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest detection, model filtering and cooldown on stored readings; return sent alerts."""
    sent = triage.backtest(
        read_stored_readings(spark, data_dir), load_deployed_model(spark, data_dir)
    )
    return sent.select(
        "sensor_id", "event_time", "severity", "window_start", "temperature", "z_score"
    )


def alert_funnel_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's readings at every pipeline stage from storage to notification."""
    return triage.compute_alert_funnel(
        read_stored_readings(spark, data_dir), load_deployed_model(spark, data_dir)
    )
