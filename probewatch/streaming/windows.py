"""Event-time windows that close based on topic arrival time.

Whether a window accepts a message depends only on its arrival time, never on its micro-batch.
The watermark only tells Spark when a window is complete, so it can be emitted and its state evicted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probewatch.functions.moments import aggregate_moments
from probewatch.functions.times import DAY, HOUR, add_seconds, floor_time
from probewatch.operators.scoring import (
    DEFAULT_DETECTION_RULES,
    WINDOW_KEYS,
    DetectionRules,
    filter_usable_readings,
)
from probewatch.sources.tables import ParquetTable
from probewatch.streaming.clock import with_deadline
from probewatch.streaming.runner import Batch, Runner

# Approximate limit on state retention beyond the window duration and allowed lateness.
_HORIZON_SECONDS = HOUR
_CLOSING_DAY = "closing_day"


def start_closed_window_query(
    name: str,
    messages: DataFrame,
    windowed_df: DataFrame,
    batch_handler: Callable[[Batch], None],
    runner: Runner,
    rules: DetectionRules,
) -> StreamingQuery:
    """Call ``batch_handler`` with the rows of complete windows whenever a micro-batch closes any.

    ``windowed_df`` comes from ``aggregate_closed_windows`` or ``buffer_until_window_close``. Both
    emit a window early if device clock skew puts it far in the future. Those rows are staged in a
    table partitioned by closing day, and no batch reads a partition before that day.
    """
    path = f"{runner.checkpoint}/{name}_future"
    staging_table = ParquetTable(messages.sparkSession, path, _CLOSING_DAY)
    closing_millis = F.unix_millis(rules.closing_time())

    def process_closed_windows(batch: Batch) -> None:
        df, n_rows = batch.rows, batch.size
        early_df = df.filter(closing_millis > batch.until_millis)
        if n_rows and (n_early := early_df.count()):
            closing_day = F.floor(closing_millis / (1000 * DAY))
            staging_table.append(
                early_df.withColumn(_CLOSING_DAY, closing_day), batch.token
            )
            df = df.filter(closing_millis <= batch.until_millis)
            n_rows = n_rows - n_early
        if staging_table.exists():
            days = (
                millis // (1000 * DAY)
                for millis in (batch.since_millis, batch.until_millis)
            )
            is_due = closing_millis.between(batch.since_millis + 1, batch.until_millis)
            due_df = staging_table.read().filter(
                F.col(_CLOSING_DAY).between(*days) & is_due
            )
            df = df.unionByName(due_df.drop(_CLOSING_DAY))
            n_rows = n_rows + due_df.count()
        if n_rows:
            batch_handler(replace(batch, rows=df, size=n_rows))

    return runner.by_clock(name, windowed_df, process_closed_windows, messages)


def aggregate_closed_windows(
    readings: DataFrame,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Compute ``aggregate_moments`` per sensor and window, emitting each window when it closes.

    A far-future window may be emitted as several partial aggregates. ``slide_seconds`` enables
    sliding windows with that interval, so a reading can contribute to several windows.
    """
    slide = slide_seconds or rules.window_seconds
    if slide <= 0 or rules.window_seconds % slide:
        raise ValueError(
            f"Windows of {rules.window_seconds} seconds cannot slide by {slide}"
        )
    latest_start = floor_time("event_time", slide)
    starts = [
        add_seconds(latest_start, -offset)
        for offset in range(0, rules.window_seconds, slide)
    ]
    return (
        _filter_to_open_windows(
            readings, F.explode(F.array(*starts)).alias("window_start"), rules
        )
        .groupBy(*WINDOW_KEYS, "deadline")
        .agg(rules.window_end(), *aggregate_moments(rules.measure))
        .drop("deadline")
    )


def buffer_until_window_close(
    readings: DataFrame, rules: DetectionRules = DEFAULT_DETECTION_RULES
) -> DataFrame:
    """Emit one row per reading and scoring window, in the micro-batch that closes the window.

    The state store holds a row per reading rather than a list per window, so state is evenly
    distributed and written only once, regardless of how many readings one sensor sends.
    """
    columns = ["message_id", "sensor_id", "event_time", rules.measure, "window_start"]
    on_time_df = _filter_to_open_windows(readings, rules.scoring_window(), rules)
    return on_time_df.groupBy(*columns, "deadline").count().select(*columns)


def _filter_to_open_windows(
    readings: DataFrame, window_start: Column, rules: DetectionRules
) -> DataFrame:
    windowed_df = filter_usable_readings(readings, rules.measure).select(
        "*", window_start
    )
    on_time_df = windowed_df.filter(F.col("arrived_at") < rules.closing_time())
    retention_seconds = (
        2 * _HORIZON_SECONDS + rules.window_seconds + rules.lateness_seconds
    )
    max_deadline = add_seconds(
        floor_time("arrived_at", _HORIZON_SECONDS), retention_seconds
    )
    return with_deadline(on_time_df, F.least(rules.closing_time(), max_deadline))
