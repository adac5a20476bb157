"""Replay archived topics through a streaming job from start to finish."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probewatch.operators.skew import get_shuffle_partitions
from probewatch.session import temporary_settings
from probewatch.sources.files import Folder
from probewatch.sources.scratch import create_scratch_folder
from probewatch.sources.topics import FileTopic
from probewatch.streaming.runner import await_all

# Maximum archive bytes per micro-batch. The default is about a million messages per core.
BATCH_BYTES_SETTING = "spark.probewatch.replayBatchBytes"
_BATCH_BYTES_PER_CORE = 32 << 20
_BYTES_PER_PARTITION = 4 << 20
_MIN_BATCHES = 2

# Epoch seconds later than any window's close time, since device timestamps end at the year 9999.
_FAR_FUTURE_TIMESTAMP = 300_000_000_000

Job = Callable[..., StreamingQuery | Sequence[StreamingQuery]]


def replay(
    spark: SparkSession,
    archives: Sequence[str],
    job: Job,
    on_pause: Callable[[], None] | None = None,
) -> None:
    """Call ``job`` with one stream per archive of Parquet messages, and run it to completion.

    Messages are delivered in arrival order across several batches. The last message advances the
    watermark to the far future, which closes every window. If ``on_pause`` is given, the job stops
    after the first batch and resumes from its checkpoint once the callback returns.
    """
    total_bytes = sum(Folder(spark, archive).size() for archive in archives)
    batches = max(_MIN_BATCHES, math.ceil(total_bytes / _get_batch_bytes(spark)))
    # Limit state partitions: each one writes files in every batch, and they are never coalesced.
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // batches // _BYTES_PER_PARTITION,
    )
    num_partitions = min(target_partitions, get_shuffle_partitions(spark))
    topics = [
        _SortedArchive(spark, archive, batches, num_partitions) for archive in archives
    ]

    def run(num_batches: int) -> None:
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            queries = job(*(topic.stream(num_batches) for topic in topics))
        await_all(queries)

    if on_pause is not None:
        run(1)
        on_pause()
    run(batches)


def replay_unordered(spark: SparkSession, archive: str, job: Job) -> None:
    """Replay an archive without sorting it, for jobs that need neither ordering nor a watermark."""
    topic = FileTopic(
        spark, archive, {"maxBytesPerTrigger": str(_get_batch_bytes(spark))}
    )
    await_all(job(topic.stream()))


class _SortedArchive:
    """A copy of a possibly unordered archive, range-partitioned into files by arrival time."""

    def __init__(
        self, spark: SparkSession, archive: str, batches: int, files_per_batch: int
    ):
        self._folder = Folder(spark, create_scratch_folder(spark, "replay"))
        self._files_per_batch = files_per_batch
        self._published = 0
        options = {"maxFilesPerTrigger": str(files_per_batch)}
        self._topic = FileTopic(spark, self._folder.child("topic"), options)

        observation = Observation()
        messages = FileTopic(spark, archive).read()
        partitioned = messages.repartitionByRange(
            batches * files_per_batch, "arrived_at"
        )
        observed = partitioned.observe(
            observation, F.max(F.unix_micros("arrived_at")).alias("micros")
        )
        observed.write.parquet(self._folder.child("sorted"))
        self._last_arrival = observation.get["micros"]
        self._files = sorted(
            self._folder.glob("sorted/part-*"), key=lambda n: int(n.split("-")[1])
        )
        self._folder.make("topic")

    def stream(self, num_batches: int) -> DataFrame:
        """Stream the first ``num_batches`` batches. Spark reads files in modification time order."""
        for name in self._files[self._published : num_batches * self._files_per_batch]:
            self._published += 1
            self._folder.set_time(name, 1000 * self._published)
            self._folder.rename(name, f"topic/{self._published}.parquet")
        messages = self._topic.stream()
        is_last = F.unix_micros("arrived_at") == self._last_arrival
        clock = F.when(
            is_last, F.timestamp_seconds(F.lit(_FAR_FUTURE_TIMESTAMP))
        ).otherwise(F.col("clock"))
        clock_metadata = messages.schema["clock"].metadata
        return messages.withColumn("clock", clock).withMetadata("clock", clock_metadata)


def _get_batch_bytes(spark: SparkSession) -> int:
    default = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))
