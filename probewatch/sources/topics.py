"""Message topics backed by Kafka or by folders of Parquet files.

Both stream ``message_id, arrived_at, message_key, payload`` and a ``clock`` column, which is a
lower bound on the arrival time of unread messages. Windows close based on ``clock`` rather than
device timestamps, so one sensor with clock skew (reporting 2036, say) cannot cause readings from
the rest of the fleet to be treated as late.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from probewatch import schemas
from probewatch.functions.times import add_seconds
from probewatch.sources.files import Folder
from probewatch.sources.tables import ParquetTable, Sink

OLDEST, NEWEST = "earliest", "latest"

_START_MARKER_FILE = "_start.json"
_IN_ORDER_METADATA_KEY = "probewatch.inOrder"
_PARTITION_BITS = 16


class FileTopic(Sink):
    """A topic backed by Parquet files appended in arrival order. Publishing is exactly-once.

    ``options`` are Spark file source options, such as ``maxBytesPerTrigger``. If they can split
    files with overlapping time ranges across micro-batches, ``disorder_seconds`` must cover the
    overlap: order-sensitive jobs buffer each message for that long.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str] | None = None,
        disorder_seconds: int = 0,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._table = ParquetTable(spark, path)
        self._options = {"recursiveFileLookup": "true", **(options or {})}
        self._disorder_seconds = disorder_seconds

    def read(self) -> DataFrame:
        """Read all published messages as a batch."""
        reader = self.spark.read.schema(schemas.MESSAGE_SCHEMA).options(**self._options)
        return reader.parquet(self._folder.path)

    def stream(
        self, start_position: str = OLDEST, checkpoint_dir: str | None = None
    ) -> DataFrame:
        """Stream messages, starting from the earliest or after the latest.

        The latter position is saved in ``checkpoint_dir`` so a restart skips no further messages.
        """
        _check_start(start_position)
        path = self._folder.path
        if self._folder.is_file():
            # The streaming file source accepts a folder or a glob pattern, but not a single file.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        reader = self.spark.readStream.schema(schemas.MESSAGE_SCHEMA).options(
            **self._options
        )
        messages = reader.parquet(path)
        if (
            start_position == NEWEST
            and (start_after_id := self._newest_at_first_start(checkpoint_dir))
            is not None
        ):
            messages = messages.filter(F.col("message_id") > start_after_id)
        return _with_clock(messages, self._disorder_seconds)

    def create(self, schema: StructType | None = None) -> None:
        """Create an empty topic if it does not exist."""
        self._table.create(schemas.MESSAGE_SCHEMA)

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Publish messages, which must already include ``message_id`` and ``arrived_at``."""
        self.create()
        self._table.append(
            rows.withColumn("payload", F.col("payload").cast("binary")), token
        )

    def holds(self, token: str) -> bool:
        """Return whether the messages with this token have been published."""
        return self._table.holds(token)

    def _newest_at_first_start(self, checkpoint_dir: str | None) -> int | None:
        if checkpoint_dir is None:
            raise ValueError("Starting at the newest message needs a checkpoint folder")
        folder = Folder(self.spark, checkpoint_dir)
        if not folder.exists(_START_MARKER_FILE):
            max_message_id = self.read().agg(F.max("message_id")).first()[0]
            folder.write_text(_START_MARKER_FILE, json.dumps(max_message_id))
        return json.loads(folder.read_text(_START_MARKER_FILE))


class KafkaTopic(Sink):
    """A Kafka topic. Requires Spark's Kafka connector. Publishing is at-least-once.

    The topic should use broker timestamps (``LogAppendTime``). ``disorder_seconds`` is the maximum
    read lag between partitions; increase it along with ``maxOffsetsPerTrigger``.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
        disorder_seconds: int = 10,
    ):
        self.spark = spark
        self._name = name
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self._disorder_seconds = disorder_seconds

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""
        records = self.spark.read.load(
            format="kafka", subscribe=self._name, **self._options
        )
        return from_kafka_records(records)

    def stream(
        self, start_position: str = OLDEST, checkpoint_dir: str | None = None
    ) -> DataFrame:
        """Stream messages. Each query checkpoints its own starting offsets."""
        _check_start(start_position)
        records = self.spark.readStream.load(
            format="kafka",
            subscribe=self._name,
            startingOffsets=start_position,
            **self._options,
        )
        return _with_clock(from_kafka_records(records), self._disorder_seconds)

    def create(self, schema: StructType | None = None) -> None:
        """Do nothing: topics are created on the broker."""

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Publish each row's ``message_key`` and ``payload``."""
        to_kafka_records(rows).write.save(
            format="kafka", topic=self._name, **self._options
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique per topic and increase per partition."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the ``key`` and ``value`` columns the Kafka sink expects."""
    return messages.select(
        F.col("message_key").alias("key"), F.col("payload").alias("value")
    )


def is_arrival_ordered(messages: DataFrame) -> bool:
    """Return whether the topic guarantees that micro-batches never overlap in arrival time."""
    return messages.schema["clock"].metadata.get(_IN_ORDER_METADATA_KEY, False)


def _with_clock(messages: DataFrame, disorder_seconds: int) -> DataFrame:
    clock = add_seconds("arrived_at", -disorder_seconds)
    return messages.select(
        "*",
        clock.alias("clock", metadata={_IN_ORDER_METADATA_KEY: not disorder_seconds}),
    )


def _check_start(start_position: str) -> None:
    if start_position not in (OLDEST, NEWEST):
        raise ValueError(
            f"A topic starts at {OLDEST!r} or {NEWEST!r}, got {start_position!r}"
        )
