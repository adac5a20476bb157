"""Builders for small test inputs. Times are given in seconds after ``T0``."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from probewatch import schemas
from probewatch.sources.topics import FileTopic

START = datetime(2025, 3, 4, tzinfo=UTC)
T0 = START.timestamp()

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float | None) -> datetime | None:
    """Convert an offset in seconds from ``T0`` to a datetime."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema such as ``"a int, b timestamp"``."""
    rows, columns = list(rows), {}
    for i, (name, data_type) in enumerate(field.split() for field in schema.split(",")):
        values = [at(row[i]) if data_type == "timestamp" else row[i] for row in rows]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from rows using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of stored readings from ``(sensor, time, temperature)`` tuples."""
    return make_df(
        spark,
        [(t, sensor, value, 40.0) for sensor, t, value in rows],
        schemas.READING_SCHEMA,
    )


def make_messages(spark: SparkSession, payloads: Iterable[bytes | None]) -> DataFrame:
    """Build messages with sequential IDs from 0 and arrival times one second apart."""
    return make_df(
        spark,
        [(n, n, None, payload) for n, payload in enumerate(payloads)],
        schemas.MESSAGE_SCHEMA,
    )


def reading_payload(
    sensor: str, time: float, temperature: object, humidity: object = 40
) -> bytes:
    """Serialize a device reading as a JSON payload."""
    fields = {"sensor_id": sensor, "temperature": temperature, "humidity": humidity}
    return json.dumps({**fields, "timestamp": T0 + time}).encode()


def alert_payload(
    sensor: str,
    time: float,
    severity: str = "LOW",
    temperature: float = 20.0,
    z: float = 0.6,
) -> bytes:
    """Serialize an alert as a JSON payload for the alert topic."""
    fields = {
        "sensor_id": sensor,
        "temperature": temperature,
        "z_score": z,
        "severity": severity,
    }
    return json.dumps({**fields, "time": at(time).isoformat()}).encode()


class AppendableTopic(FileTopic):
    """A file-backed topic that tests can append messages to between job runs."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        super().__init__(spark, str(folder))
        self._local_folder, self._count = folder, 0

    def file_by_file(self, disorder_seconds: int = 0) -> DataFrame:
        """Return a stream with one micro-batch per ``receive`` call."""
        options = {"maxFilesPerTrigger": "1"}
        return FileTopic(
            self.spark, str(self._local_folder), options, disorder_seconds
        ).stream()

    def receive(self, *messages: tuple[float, bytes | None]) -> None:
        """Append ``(arrival time, payload)`` messages; IDs start at 0 and continue across calls."""
        rows = [
            (n, time, None, payload)
            for n, (time, payload) in enumerate(messages, self._count)
        ]
        self._count += len(rows)
        path = self._local_folder / f"{self._count}.parquet"
        pq.write_table(make_arrow_table(rows, schemas.MESSAGE_SCHEMA), path)
        # Spark orders files by modification time, which could otherwise tie for rapid writes.
        os.utime(path, (T0 + self._count, T0 + self._count))
