"""Streaming deduplication of redelivered readings.

``dropDuplicatesWithinWatermark`` keeps an arbitrary copy, and dropped duplicates do not refresh its
state TTL. This module stores each reading once, with its latest arrival time. State is keyed by
event minute and hash bucket, so hot sensors cannot skew it and a batch touches only recent minutes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from probewatch.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, floor_time
from probewatch.jobs.readings import to_readings_schema
from probewatch.operators.messages import parse_readings
from probewatch.operators.scoring import filter_keyed_readings
from probewatch.operators.skew import get_shuffle_partitions
from probewatch.sources.files import Folder
from probewatch.sources.tables import Sink
from probewatch.sources.topics import is_arrival_ordered
from probewatch.streaming.clock import (
    get_period_boundary_arrivals,
    set_event_time_timeout,
    with_watermark,
)
from probewatch.streaming.runner import Runner

_READING_SCHEMA = "micros bigint, sensor_id string, temperature double, humidity double"
_ENTRY_DTYPES = {"key": object, "at": "int64", "message_id": "int64", "judged": bool}
_STATE_SCHEMA = "key array<string>, at array<bigint>, message_id array<bigint>, judged array<boolean>"
_OUTPUT_SCHEMA = "key string, message_id bigint"
_BUCKET_COUNT_FILE = "_deduplication_lanes"


def start_deduplicating(
    messages: DataFrame, readings: Sink, runner: Runner, memory_seconds: int = HOUR
) -> StreamingQuery:
    """Append incoming readings, dropping any already seen in the preceding ``memory_seconds``."""
    ttl_micros = memory_seconds * MICROS_PER_SECOND
    is_ordered = is_arrival_ordered(messages)

    def deduplicate(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        watermark_micros = 1000 * state.getCurrentWatermarkMs()
        frames = (
            [pd.DataFrame(dict(zip(_ENTRY_DTYPES, state.get)))] if state.exists else []
        )
        for pdf in filter(len, batches):
            frames.append(pdf.assign(judged=False)[list(_ENTRY_DTYPES)])
            watermark_micros = max(watermark_micros, int(pdf["passed"].max()))
        entries = pd.concat(frames, ignore_index=True).astype(_ENTRY_DTYPES)
        entries = entries.sort_values(
            ["judged", "at", "message_id"], ascending=[False, True, True]
        )
        is_ready = (entries["at"] < watermark_micros) | entries["judged"] | is_ordered
        ready = entries[is_ready]
        pending = entries[~is_ready]

        is_duplicate = ready.groupby("key", sort=False)["at"].diff() <= ttl_micros
        last_seen = ready.sort_values("at").drop_duplicates("key", keep="last")
        unexpired = last_seen[last_seen["at"] + ttl_micros >= watermark_micros].assign(
            judged=True
        )
        if len(new_state := pd.concat([unexpired, pending])):
            state.update(tuple(new_state[name].tolist() for name in _ENTRY_DTYPES))
            set_event_time_timeout(
                state, (new_state["at"] + ttl_micros * new_state["judged"]).min()
            )
        else:
            state.remove()
        yield ready.loc[~ready["judged"] & ~is_duplicate, ["key", "message_id"]]

    # Adding 0.0 normalises -0.0 to 0.0, so both produce the same key.
    measures = [(F.col(name) + 0.0).alias(name) for name in ("temperature", "humidity")]
    dedup_key = F.to_json(
        F.struct(F.unix_micros("event_time").alias("micros"), "sensor_id", *measures)
    )
    arrivals = filter_keyed_readings(parse_readings(with_watermark(messages))).select(
        dedup_key.alias("key"),
        F.unix_micros("arrived_at").alias("at"),
        F.unix_seconds(floor_time("event_time", MINUTE)).alias("minute"),
        "message_id",
        "clock",
    )
    deduplicated = (
        get_period_boundary_arrivals(arrivals, memory_seconds)
        .withColumn(
            "lane", F.pmod(F.hash("key"), F.lit(_get_bucket_count(messages, runner)))
        )
        .groupBy("minute", "lane")
        .applyInPandasWithState(
            deduplicate,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select("message_id", F.inline(F.array(F.from_json("key", _READING_SCHEMA))))
        .withColumn("event_time", F.timestamp_micros("micros"))
    )
    return runner.append_by_clock(
        "deduplicate", to_readings_schema(deduplicated), readings, messages
    )


def _get_bucket_count(messages: DataFrame, runner: Runner) -> int:
    """Return the bucket count, equal to the state partition count. Both are fixed on the first run."""
    folder = Folder(messages.sparkSession, runner.checkpoint)
    if not folder.exists(_BUCKET_COUNT_FILE):
        folder.write_text(
            _BUCKET_COUNT_FILE, str(get_shuffle_partitions(messages.sparkSession))
        )
    return int(folder.read_text(_BUCKET_COUNT_FILE))
