"""Per-sensor monitors that process messages on arrival, without waiting for a window to close."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from probewatch.functions.times import MICROS_PER_SECOND
from probewatch.operators.messages import parse_readings
from probewatch.operators.smoothing import smooth_readings
from probewatch.sources.tables import MergeOnReadTable, Sink
from probewatch.streaming.clock import (
    ensure_arrival_order,
    get_period_boundary_arrivals,
    set_event_time_timeout,
    with_watermark,
)
from probewatch.streaming.runner import Batch, Runner

_SPIKE_RESULTS_SCHEMA = "message_id bigint, sensor_id string, temperature double, smoothed_temp double, spike boolean"
_BASELINES_SCHEMA = "sensor_id string, smoothed_temp double, version string"


def start_silence_watch(
    messages: DataFrame, notices: Sink, runner: Runner, silence_seconds: int = 60
) -> StreamingQuery:
    """Append a notice when a sensor exceeds the silence threshold, and another when it resumes.

    The first notice has a null ``resumed_at`` and is skipped if both events are confirmed at once.
    ``get_silence_periods`` aggregates the notices into one row per silence period. Each sensor's
    state holds its last finalized arrival and the few arrivals still ahead of the watermark.
    """
    threshold_micros = silence_seconds * MICROS_PER_SECOND

    def detect_gaps(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_times, last_reported = state.get if state.exists else ([], None)
        arrival_times, watermark = (
            set(stored_times),
            1000 * state.getCurrentWatermarkMs(),
        )
        cutoff = min([watermark, *stored_times])
        for pdf in filter(len, pdf_iter):
            arrival_times.update(
                ts for ts in pdf["at"].tolist() if ts >= cutoff or not stored_times
            )
            watermark = max(watermark, int(pdf["passed"].max()))
        finalized = sorted(ts for ts in arrival_times if ts <= watermark)
        gaps = [
            (prev, ts, True)
            for prev, ts in pairwise(finalized)
            if ts - prev > threshold_micros
        ]
        pending = sorted(arrival_times.difference(finalized))
        timeouts = pending[:1]
        if finalized and (last_arrival := finalized[-1]) != last_reported:
            if watermark - last_arrival > threshold_micros:
                last_reported = last_arrival
                gaps.append((last_arrival, last_arrival, False))
            else:
                timeouts.append(last_arrival + threshold_micros)
        state.update((finalized[-1:] + pending, last_reported))
        if timeouts:
            set_event_time_timeout(state, min(timeouts))
        if gaps:
            yield pd.DataFrame(gaps, columns=["last", "next", "returned"]).assign(
                key=key[0]
            )

    readings = parse_readings(with_watermark(messages)).where(
        F.col("sensor_id").isNotNull()
    )
    arrivals = readings.selectExpr(
        "sensor_id AS key", "unix_micros(arrived_at) AS at", "message_id", "clock"
    )
    gaps_df = (
        get_period_boundary_arrivals(arrivals, silence_seconds)
        .groupBy("key")
        .applyInPandasWithState(
            detect_gaps,
            "key string, last bigint, next bigint, returned boolean",
            "heard array<bigint>, reported bigint",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    notices_df = gaps_df.select(
        F.col("key").alias("sensor_id"),
        F.timestamp_micros("last").alias("last_heard"),
        F.when(F.col("returned"), F.timestamp_micros("next")).alias("resumed_at"),
    )
    return runner.append_by_clock("silence", notices_df, notices, messages)


def get_silence_periods(notices: DataFrame) -> DataFrame:
    """Return one row per silence period; ``resumed_at`` is null while it is ongoing."""
    return notices.groupBy("sensor_id", "last_heard").agg(
        F.max("resumed_at").alias("resumed_at")
    )


def start_spike_watch(
    messages: DataFrame,
    verdicts: Sink,
    runner: Runner,
    weight: float = 0.1,
    spike_degrees: float = 8.0,
) -> StreamingQuery:
    """Append each reading with its sensor's smoothed temperature and a spike flag.

    Every reading produces an output row, so keyed state would route all readings for a hot key
    through one task. Instead, each micro-batch is smoothed with a parallel scan that looks up the
    baselines for its sensors in a table and appends the updated ones.
    """
    verdicts.create(StructType.fromDDL(_SPIKE_RESULTS_SCHEMA))
    path = f"{runner.checkpoint}/baselines"
    baselines = MergeOnReadTable(
        messages.sparkSession, path, _BASELINES_SCHEMA, _get_latest_baselines
    )

    def detect_spikes(batch: Batch) -> None:
        if batch.size and not baselines.holds(batch.token):
            baselines_df = baselines.rows_for(batch.rows.select("sensor_id"))
            smoothed_df, updates_df = smooth_readings(
                batch.rows, baselines_df, weight, spike_degrees
            )
            verdicts.append(smoothed_df, batch.token)
            baselines.append(
                updates_df.withColumn("version", F.lit(baselines.version())),
                batch.token,
            )

    readings = parse_readings(with_watermark(messages)).select(
        "sensor_id", "arrived_at", "message_id", "temperature", "clock"
    )
    return runner.by_clock(
        "spikes", ensure_arrival_order(readings), detect_spikes, messages
    )


def _get_latest_baselines(rows: DataFrame) -> DataFrame:
    latest_temp = F.max_by("smoothed_temp", "version").alias("smoothed_temp")
    return rows.groupBy("sensor_id").agg(latest_temp, F.max("version").alias("version"))
