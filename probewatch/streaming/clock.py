"""Watermark helpers that make streaming results independent of micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from probewatch.functions.times import MICROS_PER_SECOND
from probewatch.sources.topics import is_arrival_ordered

# Epoch seconds in the year 2255, close to the maximum pandas timestamp.
_FAR_FUTURE_EPOCH_SECONDS = 9_000_000_000


def with_watermark(messages: DataFrame) -> DataFrame:
    """Set the watermark on ``clock``. Apply before filtering so that every message can advance it."""
    return messages.withWatermark("clock", "0 seconds")


def with_deadline(df: DataFrame, deadline: Column, name: str = "deadline") -> DataFrame:
    """Replace ``clock`` with ``deadline`` as the event-time column.

    State grouped by this column is evicted when the watermark reaches it. Spark identifies the
    watermarked column by its metadata, which is propagated here as in the ``window`` function.
    """
    deadline_col = deadline.alias(name, metadata=df.schema["clock"].metadata)
    return df.select(*df.drop("clock").columns, deadline_col)


def buffer_until_watermark(df: DataFrame) -> DataFrame:
    """Buffer each message until the watermark passes its arrival time, which is its ``deadline``.

    Output batches never overlap in time. State holds one row per message, so it is evenly
    distributed even when senders are skewed.
    """
    pending = with_deadline(df, just_after_arrival())
    passthrough_struct = F.struct(*pending.drop("message_id", "deadline").columns)
    buffered = pending.groupBy(
        "message_id", "deadline", passthrough_struct.alias("carried")
    ).count()
    return buffered.select("message_id", "carried.*", "deadline")


def ensure_arrival_order(df: DataFrame) -> DataFrame:
    """Return a stream whose batches are in arrival order, buffering only if the topic is unordered."""
    return (
        df.drop("clock")
        if is_arrival_ordered(df)
        else buffer_until_watermark(df).drop("deadline")
    )


def just_after_arrival() -> Column:
    """Return ``arrived_at`` plus one microsecond, when no new message can precede this one."""
    return F.timestamp_micros(F.unix_micros("arrived_at") + 1)


def get_period_boundary_arrivals(arrivals: DataFrame, period_seconds: int) -> DataFrame:
    """Downsample each ``key``'s arrivals, preserving all gaps longer than ``period_seconds``.

    Such a gap cannot fit within one period, so only the first and last arrival of each period are
    needed. The rest are dropped map-side before any shuffle, even for hot keys. The ``at`` column
    is the arrival time in epoch microseconds.
    """

    def keep_period_boundaries(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pdf = batch.sort_values(["at", "message_id"])
            periods = pd.DataFrame(
                {
                    "key": pdf["key"],
                    "period": pdf["at"] // (period_seconds * MICROS_PER_SECOND),
                }
            )
            yield pdf[
                ~(periods.duplicated(keep="first") & periods.duplicated(keep="last"))
            ]

    watermark_metadata = arrivals.schema["clock"].metadata
    unwatermarked = arrivals.withColumn("passed", F.unix_micros("clock")).drop("clock")
    # Keyed state needs a watermarked column. A far-future value keeps rows from being dropped as late.
    far_future = F.timestamp_seconds(F.lit(_FAR_FUTURE_EPOCH_SECONDS)).alias(
        "never", metadata=watermark_metadata
    )
    return unwatermarked.mapInPandas(
        keep_period_boundaries, unwatermarked.schema
    ).select("*", far_future)


def set_event_time_timeout(state: GroupState, timeout_micros: int) -> None:
    """Set the group's state to time out once the watermark passes ``timeout_micros``."""
    state.setTimeoutTimestamp(
        max(int(timeout_micros) // 1000, state.getCurrentWatermarkMs(), 1)
    )
