"""Select which candidate alerts to send by applying model confirmation, then the cooldown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.columns import is_finite
from probewatch.functions.severity import severity_rank
from probewatch.models.forest import Forest, filter_confirmed_alerts, with_confirmation
from probewatch.operators.cooldown import COOLDOWN_SECONDS, THROTTLED, apply_cooldown
from probewatch.operators.messages import decode_alerts
from probewatch.operators.scoring import DEFAULT_DETECTION_RULES, DetectionRules, detect
from probewatch.operators.skew import join_summary
from probewatch.schemas import ALERT_FIELDS
from probewatch.sources.scratch import stage

# Stored readings have no ID, so these columns break ties between a sensor's same-timestamp alerts.
HISTORY_TIEBREAKERS = ("window_start", "temperature")


def compute_message_outcomes(
    messages: DataFrame, model: Forest | None, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Compute each alert message's ``outcome``: malformed, ml_filtered, throttled or sent.

    Cooldowns use arrival time, matching the live consumer.
    """
    alert_cols = ["message_id", "arrived_at", "sensor_id", "severity"]
    checked = stage(
        with_confirmation(decode_alerts(messages), model).select(
            *alert_cols, "well_formed", "confirmed"
        )
    )
    confirmed = checked.filter(F.col("well_formed") & F.col("confirmed")).select(
        *alert_cols
    )
    sent_alerts = apply_cooldown(
        confirmed,
        "arrived_at",
        cooldown_seconds=cooldown_seconds,
        at_most=checked.count(),
    )
    return with_outcomes(checked, sent_alerts).select(
        "message_id", "sensor_id", "severity", "outcome"
    )


def with_outcomes(messages: DataFrame, sent_alerts: DataFrame) -> DataFrame:
    """Add ``outcome`` to messages that have the ``well_formed`` and ``confirmed`` flag columns."""
    outcome = (
        F.when(~F.col("well_formed"), "malformed")
        .when(~F.col("confirmed"), "ml_filtered")
        .otherwise(F.coalesce("outcome", F.lit(THROTTLED)))
    )
    sent_outcomes = sent_alerts.select("message_id", F.lit("sent").alias("outcome"))
    return messages.join(sent_outcomes, "message_id", "left").withColumn(
        "outcome", outcome
    )


def backtest(
    readings: DataFrame,
    model: Forest | None,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Return the alerts that would have been sent for these readings, using event-time cooldowns."""
    confirmed = filter_confirmed_alerts(
        _detect_candidates(readings, rules), model
    ).drop("anomaly_score")
    return apply_cooldown(
        confirmed, "event_time", HISTORY_TIEBREAKERS, cooldown_seconds
    )


def compute_alert_funnel(
    readings: DataFrame,
    model: Forest | None,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Count the stored, usable, candidate, confirmed and sent rows per sensor."""
    # Derive three counts from one scoring pass by keeping confirmed alerts as individual rows and
    # aggregating the unconfirmed ones into a count.
    confirmed_alert = F.when(
        F.col("confirmed"), F.struct("event_time", "severity", *HISTORY_TIEBREAKERS)
    )
    candidates = with_confirmation(_detect_candidates(readings, rules), model)
    alert_counts = stage(
        candidates.groupBy("sensor_id", confirmed_alert.alias("alert")).count()
    )
    is_confirmed = F.col("alert").isNotNull()
    confirmed = alert_counts.filter(is_confirmed).select("sensor_id", "alert.*")

    stored_counts = (
        readings.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("stored"),
            F.count_if(
                F.col("event_time").isNotNull() & is_finite(rules.measure)
            ).alias("usable"),
        )
    )
    detected_counts = alert_counts.groupBy("sensor_id").agg(
        F.sum("count").alias("candidates"),
        F.sum(F.when(is_confirmed, F.col("count"))).alias("confirmed"),
    )
    sent_alerts = apply_cooldown(
        confirmed,
        "event_time",
        HISTORY_TIEBREAKERS,
        cooldown_seconds,
        at_most=alert_counts.count(),
    )
    sent_counts = sent_alerts.groupBy("sensor_id").agg(F.count("*").alias("sent"))
    return (
        stored_counts.join(detected_counts, "sensor_id", "left")
        .join(sent_counts, "sensor_id", "left")
        .fillna(0)
    )


def restore_cooldowns(stored_alerts: DataFrame) -> DataFrame:
    """Return each sensor's latest stored alert with a known severity, as ``last_sent`` cooldown state."""
    valid_alerts = stored_alerts.dropna(subset=["sensor_id", "event_time"]).filter(
        severity_rank().isNotNull()
    )
    latest_alert = F.max(F.struct("event_time", "alert_id", "severity")).alias("newest")
    latest_per_sensor = valid_alerts.groupBy("sensor_id").agg(latest_alert)
    return latest_per_sensor.select("sensor_id", "newest.event_time", "newest.severity")


def apply_restored_cooldowns(
    alerts: DataFrame,
    stored_alerts: DataFrame,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Return the alerts still to send, restoring cooldowns from the already sent ``stored_alerts``."""
    last_sent = restore_cooldowns(stored_alerts)
    last_sent_times = last_sent.select(
        "sensor_id", F.col("event_time").alias("_restored")
    )
    is_new = F.col("_restored").isNull() | (F.col("event_time") > F.col("_restored"))
    new_alerts = (
        join_summary(alerts, last_sent_times, ["sensor_id"])
        .filter(is_new)
        .drop("_restored")
    )
    return apply_cooldown(
        new_alerts, cooldown_seconds=cooldown_seconds, last_sent=last_sent
    )


def with_alert_ids(
    sent_alerts: DataFrame, order_by: Sequence[str], after: int, num_buckets: int = 4096
) -> DataFrame:
    """Add a unique ``alert_id`` above ``after`` that increases with ``order_by`` within each sensor.

    Sensors are hashed into buckets with interleaved IDs, so no single task numbers all the alerts.
    Like a database sequence, this leaves gaps; fewer buckets give smaller gaps.
    """
    bucket = F.pmod(F.xxhash64("sensor_id"), F.lit(num_buckets))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*order_by)).cast("long")
        - 1
    )
    return sent_alerts.withColumn(
        "alert_id", row_index * num_buckets + bucket + (after + 1)
    )


def get_max_alert_id(alerts: DataFrame) -> int:
    """Return the maximum ``alert_id``, or 0 if there is none."""
    return alerts.agg(F.max("alert_id")).first()[0] or 0


def _detect_candidates(readings: DataFrame, rules: DetectionRules) -> DataFrame:
    return detect(readings, rules).select("window_start", *ALERT_FIELDS)
