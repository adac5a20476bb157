"""Data quality and schema profiling reports for raw device payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.strict_json import normalize_json_values, key_types
from probewatch.operators.messages import READING_JSON_TYPES, validate_messages


def count_rejects_per_sensor(messages: DataFrame) -> DataFrame:
    """Count rejected messages by sensor and reason, with their share of the sensor's messages.

    Messages without a string ``sensor_id`` are grouped under null.
    """
    sensor_total = F.sum("rejected").over(Window.partitionBy("sensor_id"))
    return (
        validate_messages(messages)
        .groupBy("sensor_id", "reject_reason")
        .agg(F.count("*").alias("rejected"), *_first_and_last_arrival())
        .withColumn("rejected_share", F.col("rejected") / sensor_total)
        .filter(F.col("reject_reason").isNotNull())
        .select(
            "sensor_id",
            "reject_reason",
            "rejected",
            "rejected_share",
            "first_at",
            "last_at",
        )
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last arrival per top-level key and JSON type.

    Messages are aggregated by payload shape first, so only the distinct shapes are parsed.
    """
    shapes = messages.groupBy(normalize_json_values("payload").alias("shape")).agg(
        F.count("*").alias("messages"), *_first_and_last_arrival()
    )
    fields = shapes.select("*", F.inline_outer(key_types("shape"))).dropna(
        subset=["key"]
    )
    return fields.groupBy(
        F.col("key").alias("field_name"),
        F.col("type").alias("json_type"),
        F.col("key").isin(*READING_JSON_TYPES).alias("in_schema"),
    ).agg(
        F.sum("messages").alias("message_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def _first_and_last_arrival() -> list[Column]:
    return [F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at")]
