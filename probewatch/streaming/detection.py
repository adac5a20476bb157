"""Streaming detection: emit window statistics and candidate alerts as windows close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from probewatch import schemas
from probewatch.functions.moments import TEMPERATURE_ALIASES, merge_moments
from probewatch.jobs.alerts import build_anomaly_rows
from probewatch.operators.messages import encode_alerts, parse_readings
from probewatch.operators.scoring import (
    DEFAULT_DETECTION_RULES,
    WINDOW_KEYS,
    DetectionRules,
    filter_abnormal_readings,
    score_within_windows,
)
from probewatch.sources.tables import Sink, empty_dataframe
from probewatch.streaming.clock import with_watermark
from probewatch.streaming.ingest import start_storing
from probewatch.streaming.runner import Batch, Runner, start_all
from probewatch.streaming.windows import (
    aggregate_closed_windows,
    buffer_until_window_close,
    start_closed_window_query,
)


def detect_candidate_alerts(
    windowed_readings: DataFrame, rules: DetectionRules
) -> DataFrame:
    """Return candidate alerts for a batch of complete windows from ``buffer_until_window_close``."""
    return filter_abnormal_readings(score_within_windows(windowed_readings, rules))


def to_alert_messages(alerts: DataFrame, rules: DetectionRules) -> DataFrame:
    """Encode candidate alerts as keyed JSON messages, timestamped with their window's close time.

    A reading raises at most two alerts, so appending one bit to its message ID gives a unique ID.
    """
    in_own_window = (F.col("event_time") < rules.window_end()).cast("long")
    return encode_alerts(
        alerts.select(
            (F.shiftleft("message_id", 1) + in_own_window).alias("message_id"),
            rules.closing_time().alias("arrived_at"),
            *schemas.ALERT_FIELDS,
        )
    )


def start_publishing(
    messages: DataFrame,
    topic: Sink,
    runner: Runner,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
) -> StreamingQuery:
    """Score the reading topic, and publish each window's alerts once, after it closes."""
    topic.create(StructType.fromDDL(schemas.MESSAGE_SCHEMA))

    def publish(batch: Batch) -> None:
        alerts = detect_candidate_alerts(batch.rows, rules)
        topic.append(to_alert_messages(alerts, rules), batch.token)

    buffered = buffer_until_window_close(
        parse_readings(with_watermark(messages)), rules
    )
    return start_closed_window_query(
        "alerts", messages, buffered, publish, runner, rules
    )


def start_storing_anomalies(
    messages: DataFrame,
    anomalies: Sink,
    runner: Runner,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
    threshold: float = 2.0,
) -> StreamingQuery:
    """Append readings beyond ``threshold`` standard deviations, once per closed window."""

    def detect_anomalies(windowed_readings: DataFrame) -> DataFrame:
        return build_anomaly_rows(
            score_within_windows(windowed_readings, rules), threshold, "message_id"
        )

    def write_batch(batch: Batch) -> None:
        anomalies.append(detect_anomalies(batch.rows), batch.token)

    buffered = buffer_until_window_close(
        parse_readings(with_watermark(messages)), rules
    )
    anomalies.create(
        detect_anomalies(empty_dataframe(messages.sparkSession, buffered.schema)).schema
    )
    return start_closed_window_query(
        "anomalies", messages, buffered, write_batch, runner, rules
    )


def start_monitor(
    messages: DataFrame,
    readings: Sink,
    topic: Sink,
    runner: Runner,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
) -> list[StreamingQuery]:
    """Store readings and publish alerts. Each query recovers independently; see ``await_all``."""
    return start_all(
        lambda: start_storing(messages, readings, runner),
        lambda: start_publishing(messages, topic, runner, rules),
    )


def start_aggregating(
    messages: DataFrame,
    aggregates: Sink,
    runner: Runner,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
    slide_seconds: int | None = None,
) -> StreamingQuery:
    """Append the final temperature statistics of each sensor's tumbling or sliding windows."""

    def merge_partials(partial_aggregates: DataFrame) -> DataFrame:
        merged = partial_aggregates.groupBy(*WINDOW_KEYS, "window_end").agg(
            *merge_moments()
        )
        return merged.withColumnsRenamed(TEMPERATURE_ALIASES)

    def write_batch(batch: Batch) -> None:
        aggregates.append(merge_partials(batch.rows), batch.token)

    statistics = aggregate_closed_windows(
        parse_readings(with_watermark(messages)), rules, slide_seconds
    )
    aggregates.create(merge_partials(statistics).schema)
    return start_closed_window_query(
        "aggregates", messages, statistics, write_batch, runner, rules
    )
