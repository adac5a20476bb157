"""Parse, validate and serialize topic payloads. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.functions.columns import evaluate_once, is_finite
from probewatch.functions.formats import format_alert_json, format_notification
from probewatch.functions.severity import SEVERITIES, severity_rank
from probewatch.functions.strict_json import (
    ABSENT,
    BOOLEAN,
    NUMBER,
    STRING,
    parse_json_fields,
)
from probewatch.functions.times import from_epoch, from_iso
from probewatch.schemas import ALERT_FIELDS

# Expected JSON keys and types for readings (in validation order) and for alerts.
READING_JSON_TYPES = {
    "sensor_id": STRING,
    "temperature": NUMBER,
    "humidity": NUMBER,
    "timestamp": NUMBER,
}
ALERT_JSON_TYPES = {
    "sensor_id": STRING,
    "temperature": NUMBER,
    "z_score": NUMBER,
    "severity": STRING,
    "time": STRING,
}


def parse_readings(messages: DataFrame) -> DataFrame:
    """Add ``event_time``, ``sensor_id``, ``temperature`` and ``humidity`` parsed from the payload.

    A missing key, or a non-numeric value in a numeric field, yields null in that column. All four
    columns are null if the payload is not exactly one JSON object.
    """
    return _with_json_fields(messages, READING_JSON_TYPES, _reading_fields())


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse like ``parse_readings`` and add a ``reject_reason``, which is null for valid messages.

    The reason is ``malformed`` if the payload is not a single JSON value, else ``missing:KEY`` for
    the first missing key, else ``type:KEY`` for the first type mismatch. Devices report a failed
    measurement as ``false``, so booleans are accepted in numeric fields. Values are not
    range-checked. A non-string ``sensor_id`` is set to null.
    """
    reason = F.when(~F.col("_json.is_json"), "malformed")
    for key in READING_JSON_TYPES:
        reason = reason.when(_json_field_type(key) == ABSENT, f"missing:{key}")
    for key, expected_type in READING_JSON_TYPES.items():
        allowed_types = (
            [NUMBER, BOOLEAN] if expected_type == NUMBER else [expected_type]
        )
        reason = reason.when(~_json_field_type(key).isin(allowed_types), f"type:{key}")
    sensor_id = F.when(
        _json_field_type("sensor_id") == STRING, _json_field_value("sensor_id")
    )
    fields = {**_reading_fields(), "sensor_id": sensor_id, "reject_reason": reason}
    return _with_json_fields(messages, READING_JSON_TYPES, fields)


def filter_valid_messages(validated: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate_messages``."""
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return rows that failed ``validate_messages``, with payload and reason, for quarantine."""
    rejected = validated.filter(F.col("reject_reason").isNotNull())
    return rejected.select("message_id", "arrived_at", "payload", "reject_reason")


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Add ``well_formed``, the five alert fields and ``severity_rank`` to alert messages.

    An alert is well-formed if it has a sensor, a finite temperature and z-score, a known severity
    and a timezone-aware timestamp. For any other message, the fields and the rank are null.
    """
    well_formed = F.col("event_time").isNotNull()
    return (
        _with_alert_fields(messages)
        .withColumns({name: F.when(well_formed, F.col(name)) for name in ALERT_FIELDS})
        .withColumns({"well_formed": well_formed, "severity_rank": severity_rank()})
    )


def parse_well_formed_alerts(messages: DataFrame) -> DataFrame:
    """Return ``message_id``, ``arrived_at`` and the five alert fields of each well-formed alert."""
    alerts = _with_alert_fields(messages).filter(F.col("event_time").isNotNull())
    return alerts.select("message_id", "arrived_at", *ALERT_FIELDS)


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Replace the five alert fields with a ``message_key`` (sensor id) and a JSON ``payload``."""
    encoded = alerts.withColumns(
        {"message_key": F.col("sensor_id"), "payload": format_alert_json()}
    )
    return encoded.drop(*ALERT_FIELDS)


def build_notifications(alerts: DataFrame, chat_id: str | None) -> DataFrame:
    """Build one ``(alert_id, chat_id, message_text)`` row per complete alert.

    The result is empty if ``chat_id`` is None or empty.
    """
    complete_alerts = alerts.dropna(subset=["sensor_id", "severity"]).filter(
        is_finite("temperature") & is_finite("z_score") & F.lit(bool(chat_id))
    )
    return complete_alerts.select(
        "alert_id",
        F.lit(chat_id).cast("string").alias("chat_id"),
        format_notification().alias("message_text"),
    )


def _with_json_fields(
    messages: DataFrame, json_types: Mapping[str, str], fields: dict[str, Column]
) -> DataFrame:
    parsed = messages.withColumn(
        "_json", evaluate_once(parse_json_fields("payload", json_types))
    )
    return parsed.withColumns(fields).drop("_json")


def _json_field_type(key: str) -> Column:
    return F.col(f"_json.{key}.type")


def _json_field_value(key: str) -> Column:
    return F.col(f"_json.{key}.value")


def _reading_fields() -> dict[str, Column]:
    fields = {
        key: _json_field_value(key) for key in ("sensor_id", "temperature", "humidity")
    }
    return {"event_time": from_epoch(_json_field_value("timestamp")), **fields}


def _with_alert_fields(messages: DataFrame) -> DataFrame:
    """Add the five alert fields; ``event_time`` is null unless all of them are valid."""
    is_valid = (
        (_json_field_type("sensor_id") == STRING)
        & is_finite(_json_field_value("temperature"))
        & is_finite(_json_field_value("z_score"))
        & _json_field_value("severity").isin(*SEVERITIES)
    )
    fields = {key: _json_field_value(key) for key in ALERT_JSON_TYPES if key != "time"}
    event_time = evaluate_once(F.when(is_valid, from_iso(_json_field_value("time"))))
    return _with_json_fields(
        messages, ALERT_JSON_TYPES, {**fields, "event_time": event_time}
    )
