"""Jobs that write the alert and anomaly tables, the outbox and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch import schemas
from probewatch.functions.moments import TEMPERATURE_ALIASES
from probewatch.models.sensor_forests import fit_sensor_forests
from probewatch.models.training import (
    DEFAULT_TRAINING_CONFIG,
    TrainingConfig,
    fit_forest,
)
from probewatch.operators.cooldown import COOLDOWN_SECONDS
from probewatch.operators.messages import build_notifications, parse_well_formed_alerts
from probewatch.operators.scoring import (
    score_usable_readings,
    filter_anomalies_by_threshold,
)
from probewatch.operators.triage import (
    get_max_alert_id,
    apply_restored_cooldowns,
    with_alert_ids,
)
from probewatch.sources.layouts import align_to_stored_schema
from probewatch.sources.scratch import stage
from probewatch.sources.tables import ParquetTable, Sink, Table


def build_anomaly_rows(
    scored: DataFrame, threshold: float, *lineage_cols: str
) -> DataFrame:
    """Return scored readings beyond ``threshold`` standard deviations as anomaly table rows."""
    key_cols = (*lineage_cols, "sensor_id", "event_time", "window_start")
    metric_cols = ("temperature", "mean", "stddev", "z_score")
    anomalies = filter_anomalies_by_threshold(scored, threshold).select(
        *key_cols, *metric_cols
    )
    return anomalies.withColumnsRenamed(TEMPERATURE_ALIASES)


def store_anomalies(
    readings: DataFrame,
    anomalies: Sink,
    threshold: float = 2.0,
    token: str | None = None,
) -> None:
    """Append readings beyond ``threshold`` standard deviations, with their window statistics.

    Pass an idempotency ``token``, such as the date the run covers, so that reruns append nothing.
    """
    anomaly_rows = build_anomaly_rows(score_usable_readings(readings), threshold)
    anomalies.create(anomaly_rows.schema)
    anomalies.append(anomaly_rows, token)


def enqueue_notifications(
    alerts: DataFrame, outbox: Sink, chat_id: str | None, token: str | None = None
) -> None:
    """Append one notification per complete alert to the outbox, for a relay to deliver.

    Without a ``chat_id``, the outbox is created but nothing is appended.
    """
    notifications = build_notifications(alerts, chat_id)
    outbox.create(notifications.schema)
    if chat_id:
        outbox.append(notifications, token)


def dedupe_alerts(alerts: DataFrame, target: ParquetTable) -> None:
    """Overwrite ``target`` with deduplicated alerts, each with its minimum id and ``copies`` count."""
    deduped = alerts.groupBy(*schemas.ALERT_FIELDS).agg(
        F.min("alert_id").alias("alert_id"), F.count("*").alias("copies")
    )
    target.replace(deduped.select("alert_id", *schemas.ALERT_FIELDS, "copies"))


def resume_from_store(
    messages: DataFrame, alerts: Table, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Replay an alert topic with cooldowns restored from the table, and append unsuppressed alerts.

    Returns the new rows, each with its ``message_id`` and new ``alert_id``.
    """
    stored = alerts.read()
    emitted = apply_restored_cooldowns(
        parse_well_formed_alerts(messages), stored, cooldown_seconds
    )
    new_alerts = stage(
        with_alert_ids(emitted, ["event_time", "message_id"], get_max_alert_id(stored))
    )
    alerts.append(align_to_stored_schema(stored, new_alerts))
    return new_alerts


def retrain(
    alerts: DataFrame, model_path: str, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Fit a forest on all alerts, overwrite the saved model and return its predictions."""
    forest, predictions = fit_forest(alerts, config)
    forest.save(alerts.sparkSession, model_path)
    return predictions


def retrain_per_sensor(
    alerts: DataFrame,
    models: ParquetTable,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Fit one forest per sensor, overwrite all saved models and return their predictions."""
    forests, predictions = fit_sensor_forests(alerts, config)
    models.replace(forests)
    return predictions
