"""Exact per-sensor alert throttling that avoids processing a sensor's full history in one task.

An alert is sent if it is the sensor's first, occurs more than the cooldown after the last sent
alert, or has a higher severity than that alert. Each decision depends on the previous ones, so the
history is partitioned into time blocks that are processed in parallel:

1. Deduplicate by sensor, timestamp and severity, since only the first such alert can be sent. The
   aggregation drops the rest before any shuffle, so a block holds at most four alerts per
   timestamp, however many devices share the id.
2. Find each block's *entry points*, the few alerts that could be the first one sent in it, and the
   last sent alert that would result from each.
3. Scan each sensor's entry points once to find the last alert sent before each block.
4. Replay each block starting from that alert.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from probewatch.functions.batches import is_group_start, align_batches_to_groups
from probewatch.functions.severity import SEVERITIES, severity_name, severity_rank
from probewatch.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    floor_time,
    seconds_to_micros,
)
from probewatch.operators.skew import get_skew_threshold, join_summary
from probewatch.sources.scratch import stage

COOLDOWN_SECONDS = 60
THROTTLED = "throttled"

_COOLDOWNS_PER_BLOCK = 15
_MIN_BLOCK_MICROS = 300 * MICROS_PER_SECOND
_SEND_REASONS = ("first", "cooled_down", "escalated")

_COOLDOWN_KEYS = ("sensor_id", "cooldown")
_BLOCK_KEYS = (*_COOLDOWN_KEYS, "block")
_POSITION_SCHEMA = (
    "at bigint, rank int, sensor_id string, cooldown bigint, block bigint"
)


def apply_cooldown(
    alerts: DataFrame,
    time_col: str = "event_time",
    tiebreak_cols: Sequence[str] = ("message_id",),
    cooldown_seconds: Column | int = COOLDOWN_SECONDS,
    last_sent: DataFrame | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Return the alerts to send, each with a ``decision``: first, cooled_down or escalated.

    Args:
        alerts: Rows with a ``sensor_id``, a known ``severity`` and a timestamp in ``time_col``.
        time_col: The timestamp column used to measure cooldowns.
        tiebreak_cols: Columns that order a sensor's alerts with the same timestamp.
        cooldown_seconds: The cooldown duration. If a column, each distinct value is replayed
            independently.
        last_sent: Each sensor's last alert sent before all of ``alerts``; see ``get_latest_sent``.
        at_most: An upper bound on the alert count per sensor, if cheap to obtain. If it is within
            the skew threshold, each sensor is processed as a single block, which saves two stages.
    """
    if isinstance(cooldown_seconds, int) and cooldown_seconds < 0:
        raise ValueError(f"The cooldown must not be negative, got {cooldown_seconds}")
    use_blocks = at_most is None or at_most > get_skew_threshold(alerts.sparkSession)
    position_cols = _position_columns(time_col, cooldown_seconds, use_blocks)
    passthrough_cols = [
        name
        for name in alerts.columns
        if name not in ("sensor_id", "severity", *tiebreak_cols)
    ]
    candidates = alerts.groupBy(*position_cols).agg(
        F.min(F.struct(*tiebreak_cols, *passthrough_cols)).alias("alert")
    )
    if last_sent is not None:
        candidates = candidates.unionByName(
            last_sent.select(*position_cols), allowMissingColumns=True
        )
    if use_blocks:
        previously_sent = _get_last_sent_before_blocks(candidates)
        candidates = candidates.unionByName(previously_sent, allowMissingColumns=True)

    output_schema = StructType(list(candidates.schema)).add("decision", "string")
    sent = _sort_within_blocks(candidates).mapInArrow(
        _select_sent_alerts, output_schema
    )
    flattened = sent.select(
        "sensor_id", "alert.*", severity_name("rank").alias("severity"), "decision"
    )
    return flattened.select(*alerts.columns, "decision")


def get_latest_sent(sent: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Return the cooldown state: the timestamp and severity of each sensor's latest sent alert."""
    # Only an escalation can follow at the same timestamp, so the last alert is the most severe.
    latest = F.max(F.struct(time_col, severity_rank().alias("rank")))
    return sent.groupBy("sensor_id").agg(
        latest[time_col].alias(time_col),
        severity_name(latest["rank"]).alias("severity"),
    )


def explain_cooldown(
    alerts: DataFrame,
    time_col: str = "event_time",
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Add each alert's ``decision`` and, if throttled, the ``suppressed_by`` message id.

    Time is bucketed into periods of one cooldown. A sent alert can only suppress alerts in its own
    period and the next, and a period holds at most four sent alerts, so each alert is compared
    with at most eight.
    """
    period_seconds = max(cooldown_seconds, 1)
    period = floor_time(time_col, period_seconds)
    alerts = stage(alerts)
    projected_alerts = alerts.select("sensor_id", time_col, "severity", "message_id")
    sent_by_period = (
        apply_cooldown(
            projected_alerts,
            time_col,
            cooldown_seconds=cooldown_seconds,
            at_most=alerts.count(),
        )
        .withColumn(
            "_period", F.explode(F.array(period, add_seconds(period, period_seconds)))
        )
        .groupBy("sensor_id", "_period")
        .agg(
            F.collect_list(F.struct(time_col, "message_id", "decision")).alias("_sent")
        )
    )

    def is_at_or_before_current(sent: Column) -> Column:
        wins_tiebreak = (sent[time_col] == F.col(time_col)) & (
            sent["message_id"] <= F.col("message_id")
        )
        return (sent[time_col] < F.col(time_col)) | wins_tiebreak

    is_throttled = F.col("_last.message_id") != F.col("message_id")
    return (
        join_summary(
            alerts.withColumn("_period", period),
            sent_by_period,
            ["sensor_id", "_period"],
        )
        .withColumn("_last", F.array_max(F.filter("_sent", is_at_or_before_current)))
        .select(
            *alerts.columns,
            F.when(is_throttled, THROTTLED)
            .otherwise(F.col("_last.decision"))
            .alias("decision"),
            F.when(is_throttled, F.col("_last.message_id")).alias("suppressed_by"),
        )
    )


def _position_columns(
    time_col: str, cooldown_seconds: Column | int, use_blocks: bool
) -> list[Column]:
    time_micros = F.unix_micros(time_col)
    cooldown_micros = seconds_to_micros(cooldown_seconds)
    block_micros = F.greatest(
        cooldown_micros * _COOLDOWNS_PER_BLOCK, F.lit(_MIN_BLOCK_MICROS)
    )
    block = (
        time_micros - F.pmod(time_micros, block_micros)
        if use_blocks
        else F.lit(0).cast("long")
    )
    return [
        time_micros.alias("at"),
        severity_rank().alias("rank"),
        F.col("sensor_id"),
        cooldown_micros.alias("cooldown"),
        block.alias("block"),
    ]


def _sort_within_blocks(rows: DataFrame) -> DataFrame:
    """Sort each block. A row with a null ``alert`` is a previously sent alert and sorts first."""
    # Sensor ids share long prefixes, so sorting by hash first makes most comparisons much faster.
    return rows.repartition(*_BLOCK_KEYS).sortWithinPartitions(
        F.xxhash64(*_BLOCK_KEYS),
        *_BLOCK_KEYS,
        F.col("alert").isNotNull(),
        "at",
        "alert",
    )


def _get_last_sent_before_blocks(candidates: DataFrame) -> DataFrame:
    """Return the time and rank of the last alert sent before each block except a sensor's first."""
    return (
        _sort_within_blocks(candidates)
        .drop("alert")
        .mapInArrow(
            _find_block_entry_points,
            f"{_POSITION_SCHEMA}, exit_at bigint, exit_rank int",
        )
        .repartition(*_COOLDOWN_KEYS)
        .sortWithinPartitions(*_COOLDOWN_KEYS, "at", "rank")
        .mapInArrow(_link_blocks, _POSITION_SCHEMA)
    )


class _BlockBatch:
    """A batch of complete, sorted blocks. If row i is sent, ``following[i]`` is sent next."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.index = np.arange(len(rows))
        self.at, self.rank, self.cooldown = (
            rows[c].to_numpy() for c in ("at", "rank", "cooldown")
        )
        self.is_first = is_group_start(rows, _BLOCK_KEYS)
        self.block = np.cumsum(self.is_first)
        # Alerts older than the previously sent alert that starts a block are clamped to its time.
        self.at = np.maximum(self.at, self.at[self.is_first][self.block - 1])

        # Concatenate the blocks on one timeline, more than a cooldown apart, so that one search
        # covers them all and each block's last sent row points to the next block's first row.
        gaps = np.where(self.is_first[1:], self.cooldown[:-1] + 1, np.diff(self.at))
        timeline = np.concatenate([[0], np.cumsum(gaps)])
        self.following = np.searchsorted(
            timeline, timeline + self.cooldown, side="right"
        )
        for rank in range(1, len(SEVERITIES)):
            rank_indices = self.index[self.rank == rank]
            higher_indices = np.append(self.index[self.rank > rank], len(rows))
            next_escalation = higher_indices[
                np.searchsorted(higher_indices, rank_indices)
            ]
            self.following[rank_indices] = np.minimum(
                self.following[rank_indices], next_escalation
            )


def _iter_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockBatch]:
    return map(_BlockBatch, align_batches_to_groups(batches, _BLOCK_KEYS))


def _find_block_entry_points(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for blocks in _iter_block_batches(batches):
        stays_in_block = np.append(blocks.block, 0)[blocks.following] == blocks.block
        exit_indices = np.where(stays_in_block, blocks.following, blocks.index)
        while not np.array_equal(
            next_indices := exit_indices[exit_indices], exit_indices
        ):
            exit_indices = next_indices

        # A cooldown that started before the block either expires within the block's first cooldown
        # interval, or ends at an alert more severe than all earlier alerts in the block.
        previous_times = np.roll(blocks.at, 1)
        latest_expiry = blocks.rows["block"].to_numpy() + blocks.cooldown
        follows_expiry = (previous_times < blocks.at) & (previous_times < latest_expiry)
        running_max_rank = np.maximum.accumulate(
            blocks.block * len(SEVERITIES) + blocks.rank
        )
        entry_indices = np.flatnonzero(
            follows_expiry | (np.diff(running_max_rank, prepend=0) > 0)
        )
        yield from (
            blocks.rows.take(entry_indices)
            .append_column("exit_at", pa.array(blocks.at[exit_indices[entry_indices]]))
            .append_column(
                "exit_rank", pa.array(blocks.rank[exit_indices[entry_indices]])
            )
            .to_batches()
        )


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_key = current_block = last_sent = None
    entry_found = False
    for batch in batches:
        links = []
        entry_points = zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in batch)
        )
        for row_index, (
            time_micros,
            rank,
            sensor_id,
            cooldown,
            row_block,
            *block_exit,
        ) in enumerate(entry_points):
            if (sensor_id, cooldown) != current_key:
                current_key = (sensor_id, cooldown)
                current_block = row_block
                last_sent = block_exit
                entry_found = True
            elif row_block != current_block:
                current_block, entry_found = row_block, False
                links.append((row_index, *last_sent))
            if not entry_found and (
                time_micros - last_sent[0] > cooldown or rank > last_sent[1]
            ):
                last_sent, entry_found = block_exit, True
        if links:
            row_indices, times, ranks = zip(*links)
            yield (
                batch.select(_BLOCK_KEYS)
                .take(list(row_indices))
                .add_column(0, "at", pa.array(times, pa.int64()))
                .add_column(1, "rank", pa.array(ranks, pa.int32()))
            )


def _select_sent_alerts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for blocks in _iter_block_batches(batches):
        next_indices = blocks.following.tolist()
        sent_indices = []
        row_index = 0
        while row_index < len(next_indices):
            sent_indices.append(row_index)
            row_index = next_indices[row_index]
        cooled_down = (
            np.diff(blocks.at[sent_indices], prepend=0) > blocks.cooldown[sent_indices]
        )
        reason_codes = np.select(
            [blocks.is_first[sent_indices], cooled_down], [0, 1], default=2
        )
        rows = blocks.rows.take(sent_indices).append_column(
            "decision", pa.array(_SEND_REASONS).take(reason_codes)
        )
        yield from rows.filter(rows["alert"].is_valid()).to_batches()
