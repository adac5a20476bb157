"""Start and supervise a job's streaming queries, with exactly-once output across restarts."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probewatch.session import (
    SHARED_WORKER_CONF,
    get_unset_defaults,
    temporary_settings,
)
from probewatch.sources.files import Folder
from probewatch.sources.scratch import released_stages
from probewatch.sources.tables import ParquetTable, Sink

log = logging.getLogger(__name__)

_POLL_SECONDS = 1

# Stateful queries disable AQE in their cloned session, but joins need it to split skewed partitions.
_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}

# On a local disk, the default checkpoint file manager spawns several processes per rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch of ``size`` rows, emitted between two consecutive watermarks.

    The rows may be read repeatedly. All fields are identical when a batch is retried after a restart.
    """

    rows: DataFrame
    size: int
    token: str
    since_millis: int
    until_millis: int


@dataclass(frozen=True)
class Runner:
    """Starts a job's streaming queries with a shared checkpoint root and trigger interval.

    Without an ``interval``, such as ``"10 seconds"``, queries process the available data and stop.
    """

    checkpoint: str
    interval: str | None = None

    def append(self, name: str, df: DataFrame, sink: Sink) -> StreamingQuery:
        """Append a stateless stream to a sink, creating the sink if needed."""
        sink.create(df.schema)
        return self._start(
            name, df, lambda batch_df, token, _: sink.append(batch_df, token)
        )

    def each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``handler(batch_df, token)`` for each non-empty batch, cached for repeated reads.

        A batch retried after a restart has the same rows and token.
        """

        def process_batch(batch_df: DataFrame, token: str, _: int) -> None:
            batch_df.persist()
            try:
                if batch_df.count():
                    handler(batch_df, token)
            finally:
                batch_df.unpersist()

        return self._start(name, df, process_batch)

    def fan_out(
        self,
        name: str,
        df: DataFrame,
        outputs: Sequence[tuple[Callable[[DataFrame], DataFrame], Sink]],
    ) -> StreamingQuery:
        """Read the stream once and append to multiple sinks, each with its own transform."""
        for transform, sink in outputs:
            sink.create(transform(df).schema)

        def write_batch(batch_df: DataFrame, token: str) -> None:
            for transform, sink in outputs:
                sink.append(transform(batch_df), token)

        return self.each_batch(name, df, write_batch)

    def by_clock(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[Batch], None],
        *topics: DataFrame,
    ) -> StreamingQuery:
        """Call ``handler`` for every batch of a stream driven by the watermark of ``topics``.

        A message whose arrival time is behind the watermark may miss its window or be processed out
        of order. It is recorded in the ``stragglers`` table and a warning is logged.
        """
        arrival_info = F.struct("message_id", "arrived_at").alias("_receipt")
        combined_df = df
        for messages in topics:
            combined_df = combined_df.unionByName(
                messages.select(arrival_info), allowMissingColumns=True
            )

        def process_batch(batch_df: DataFrame, token: str, batch_id: int) -> None:
            spark = batch_df.sparkSession
            prev_watermark, watermark = (
                self._watermark(spark, name, n) for n in (batch_id - 1, batch_id)
            )
            is_result = F.col("_receipt").isNull()
            cached_df = batch_df.filter(
                is_result | (F.unix_millis("_receipt.arrived_at") < watermark)
            ).persist()
            try:
                row_count, late_count = cached_df.select(
                    F.count_if(is_result), F.count("_receipt")
                ).first()
                if late_count:
                    log.warning(
                        "%s: %d messages came later than the topic allows",
                        name,
                        late_count,
                    )
                    late_df = cached_df.filter(~is_result).select("_receipt.*")
                    self.stragglers(spark, name).append(late_df, token)
                handler(
                    Batch(
                        cached_df.filter(is_result).drop("_receipt"),
                        row_count,
                        token,
                        prev_watermark,
                        watermark,
                    )
                )
            finally:
                cached_df.unpersist()

        return self._start(name, combined_df, process_batch)

    def append_by_clock(
        self,
        name: str,
        df: DataFrame,
        sink: Sink,
        *topics: DataFrame,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Apply ``finish`` to each ``by_clock`` batch and append it to a sink, created if needed."""
        sink.create(finish(df).schema)

        def write_batch(batch: Batch) -> None:
            if batch.size:
                sink.append(finish(batch.rows), batch.token)

        return self.by_clock(name, df, write_batch, *topics)

    def stragglers(self, spark: SparkSession, name: str) -> ParquetTable:
        """Return the table of a query's late messages (ID and arrival time); absent if none were late."""
        return ParquetTable(spark, f"{self.checkpoint}/{name}_stragglers")

    def _watermark(self, spark: SparkSession, name: str, batch_id: int) -> int:
        """Read a batch's watermark, which Spark exposes to it only on line 2 of its offset log entry."""
        if batch_id <= 0:
            return 0
        entry = Folder(spark, f"{self.checkpoint}/{name}/offsets").read_text(
            str(batch_id)
        )
        return json.loads(entry.splitlines()[1])["batchWatermarkMs"]

    def _start(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, str, int], None]
    ) -> StreamingQuery:
        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            session = batch_df.sparkSession
            query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
            with temporary_settings(session, _AQE_CONF), released_stages():
                handler(batch_df, f"{query_id.replace('-', '')}_{batch_id}", batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.trigger(**trigger).foreachBatch(run_batch)
        checkpoint_dir = Folder(df.sparkSession, f"{self.checkpoint}/{name}")
        defaults = SHARED_WORKER_CONF | (
            _LOCAL_CHECKPOINT_CONF if checkpoint_dir.is_local() else {}
        )
        with temporary_settings(
            df.sparkSession, get_unset_defaults(df.sparkSession, defaults)
        ):
            return writer.start(
                queryName=checkpoint_dir.path, checkpointLocation=checkpoint_dir.path
            )


def start_all(*start_fns: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start several queries. If one fails to start, stop those already started."""
    with ExitStack() as on_failure:
        queries = []
        for start_fn in start_fns:
            queries.append(start_fn())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


def await_all(job: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    queries = [job] if isinstance(job, StreamingQuery) else job
    try:
        running = list(queries)
        while running:
            for query in [query for query in running if not query.isActive]:
                query.awaitTermination()
                running.remove(query)
            if running:
                running[0].awaitTermination(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()
