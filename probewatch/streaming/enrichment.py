"""Join streaming alerts to their source readings to recover humidity, which alerts omit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probewatch.functions.columns import finite_or_null
from probewatch.operators.messages import decode_alerts, parse_readings
from probewatch.operators.scoring import filter_usable_readings
from probewatch.session import temporary_settings
from probewatch.sources.tables import Sink
from probewatch.streaming.clock import (
    buffer_until_watermark,
    just_after_arrival,
    with_deadline,
    with_watermark,
)
from probewatch.streaming.runner import Runner

_JOIN_KEYS = ["sensor_id", "event_time", "temperature"]


def start_humidity_join(
    alert_messages: DataFrame,
    reading_messages: DataFrame,
    enriched: Sink,
    runner: Runner,
    lookback_seconds: int = 600,
    wait_for_readings: bool = True,
) -> StreamingQuery:
    """Enrich each alert with the first matching reading that arrived within its lookback period.

    An alert is buffered until both topics' watermarks pass it, so the stream-stream join emits all
    its matches in one batch. A reading is evicted from state once both watermarks are
    ``lookback_seconds`` past it. After a restart, the watermark advances only once both topics have
    received a message. If ``wait_for_readings`` is False, only the later watermark is used, which
    suits topics that may go idle but never lag.
    """
    alerts = decode_alerts(with_watermark(alert_messages)).filter("well_formed")
    alerts = buffer_until_watermark(
        alerts.select("message_id", "arrived_at", *_JOIN_KEYS, "clock")
    )
    readings = filter_usable_readings(parse_readings(with_watermark(reading_messages)))
    readings = with_deadline(readings, just_after_arrival(), "read_by").select(
        *(F.col(name).alias(f"read_{name}") for name in _JOIN_KEYS),
        F.struct("arrived_at", "message_id", "humidity").alias("reading"),
        "read_by",
    )
    keys_match = " AND ".join(f"{name} = read_{name}" for name in _JOIN_KEYS)
    in_range = f"read_by <= deadline AND read_by >= deadline - INTERVAL {lookback_seconds} SECONDS"
    matches = alerts.join(readings, F.expr(f"{keys_match} AND {in_range}"), "left")

    def get_first_matches(joined_df: DataFrame) -> DataFrame:
        first_reading = F.min("reading")
        return joined_df.groupBy("message_id", "sensor_id", "event_time").agg(
            first_reading["message_id"].alias("reading_message_id"),
            finite_or_null(first_reading["humidity"]).alias("humidity"),
        )

    watermark_conf = {
        "spark.sql.streaming.multipleWatermarkPolicy": (
            "min" if wait_for_readings else "max"
        )
    }
    with temporary_settings(alert_messages.sparkSession, watermark_conf):
        return runner.append_by_clock(
            "humidity_join",
            matches.select("message_id", "sensor_id", "event_time", "reading"),
            enriched,
            alert_messages,
            reading_messages,
            finish=get_first_matches,
        )
