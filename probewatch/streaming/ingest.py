"""Streaming ingestion of raw device messages into the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probewatch.jobs.readings import to_readings_schema
from probewatch.operators.messages import (
    parse_readings,
    rejected_messages,
    filter_valid_messages,
    validate_messages,
)
from probewatch.schemas import READING_FIELDS
from probewatch.sources.tables import Sink
from probewatch.streaming.runner import Runner


def start_forwarding(
    messages: DataFrame, topic: Sink, rejects: Sink, runner: Runner
) -> StreamingQuery:
    """Publish valid payloads unchanged with a null key, and record reject reasons for the rest."""
    validated = validate_messages(messages).select(
        "message_id", "arrived_at", "payload", "reject_reason"
    )

    def to_unkeyed_messages(batch_df: DataFrame) -> DataFrame:
        return filter_valid_messages(batch_df).withColumn(
            "message_key", F.lit(None).cast("string")
        )

    return runner.fan_out(
        "forward",
        validated,
        [(to_unkeyed_messages, topic), (rejected_messages, rejects)],
    )


def start_storing(
    messages: DataFrame, readings: Sink, runner: Runner
) -> StreamingQuery:
    """Append the reading from every message, including late and incomplete ones."""
    return runner.append(
        "readings", to_readings_schema(parse_readings(messages)), readings
    )


def start_direct_ingest(
    messages: DataFrame, readings: Sink, rejects: Sink, runner: Runner
) -> StreamingQuery:
    """Validate raw messages and store valid readings directly, without an intermediate topic."""

    def get_valid_readings(batch_df: DataFrame) -> DataFrame:
        return to_readings_schema(filter_valid_messages(batch_df))

    outputs = [(get_valid_readings, readings), (rejected_messages, rejects)]
    return runner.fan_out("valid_readings", validate_messages(messages), outputs)


def start_preview(
    messages: DataFrame, runner: Runner, shown_rows: int = 20, copy: Sink | None = None
) -> StreamingQuery:
    """Print each batch's size and first readings. If set, ``copy`` receives all rows for inspection."""
    readings = parse_readings(messages).select(
        "message_id", "arrived_at", *READING_FIELDS
    )
    if copy is not None:
        copy.create(readings.schema)

    def show_batch(batch_df: DataFrame, token: str) -> None:
        print(f"Batch of {batch_df.count()} readings")
        batch_df.orderBy("arrived_at", "message_id").show(shown_rows, truncate=40)
        if copy is not None:
            copy.append(batch_df, token)

    return runner.each_batch("preview", readings, show_batch)
