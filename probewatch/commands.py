"""CLI commands for the jobs. Topic and table arguments use the ``sources.locations`` formats."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probewatch import schemas
from probewatch.functions.formats import prediction_label
from probewatch.jobs import alerts as alert_jobs
from probewatch.jobs import readings as reading_jobs
from probewatch.jobs import restatement
from probewatch.jobs.readings import ARCHIVE, DATE_COLUMN, hourly_table, readings_table
from probewatch.models.forest import load_forest, with_scores
from probewatch.models.training import DEFAULT_TRAINING_CONFIG, TrainingConfig
from probewatch.operators import pages
from probewatch.operators.cooldown import COOLDOWN_SECONDS
from probewatch.operators.messages import parse_readings
from probewatch.operators.scoring import DEFAULT_DETECTION_RULES, DetectionRules
from probewatch.plans.catalog import discover_queries
from probewatch.sources.locations import open_table, open_topic, read_location
from probewatch.sources.scratch import stage
from probewatch.sources.tables import ParquetTable, Sink, Table
from probewatch.streaming import (
    consumer,
    detection,
    enrichment,
    ingest,
    upserts,
    watchers,
)
from probewatch.streaming.dashboard import LiveDashboard
from probewatch.streaming.deduplication import start_deduplicating
from probewatch.streaming.runner import Runner

_WINDOW = DEFAULT_DETECTION_RULES.window_seconds
_LATENESS = DEFAULT_DETECTION_RULES.lateness_seconds


@dataclass(frozen=True)
class LiveJob:
    """Session, runner and starting position passed to every streaming command."""

    spark: SparkSession
    runner: Runner
    start: str

    def stream(self, location: str, role: str = "source") -> DataFrame:
        """Read a topic as a stream. Each topic in a job needs a distinct ``role``."""
        topic = open_topic(self.spark, location)
        return topic.stream(self.start, f"{self.runner.checkpoint}/{role}")

    def topic(self, location: str) -> Sink:
        """Open a topic for publishing."""
        return open_topic(self.spark, location)

    def table(self, location: str, partition_by: str | None = None) -> Table:
        """Open a table for appending."""
        return open_table(self.spark, location, partition_by)

    def delivery(
        self,
        alerts: str,
        model: str | None,
        outbox: str | None,
        chat_id: str | None,
        cooldown: int,
    ) -> consumer.DeliveryConfig:
        """Build the alert delivery config, loading the model once up front."""
        if chat_id and not outbox:
            raise ValueError("Notifying a chat needs an outbox")
        forest = load_forest(self.spark, model) if model else None
        outbox_table = self.table(outbox) if outbox else None
        return consumer.DeliveryConfig(
            self.table(alerts), forest, outbox_table, chat_id, cooldown
        )


def forward(job: LiveJob, source: str, topic: str, rejects: str) -> StreamingQuery:
    """Validate raw device messages, forward the valid ones and store the rejects."""
    sinks = job.topic(topic), job.table(rejects)
    return ingest.start_forwarding(job.stream(source), *sinks, job.runner)


def store(job: LiveJob, source: str, readings: str) -> StreamingQuery:
    """Append every reading from a topic to a table."""
    return ingest.start_storing(
        job.stream(source), job.table(readings, DATE_COLUMN), job.runner
    )


def store_distinct(job: LiveJob, source: str, readings: str) -> StreamingQuery:
    """Append readings from a topic, dropping duplicates redelivered within an hour."""
    return start_deduplicating(
        job.stream(source), job.table(readings, DATE_COLUMN), job.runner
    )


def preview(job: LiveJob, source: str, rows: int = 20) -> StreamingQuery:
    """Print the first readings of each micro-batch."""
    return ingest.start_preview(job.stream(source), job.runner, rows)


def monitor(
    job: LiveJob,
    source: str,
    readings: str,
    topic: str,
    window: int = _WINDOW,
    lateness: int = _LATENESS,
) -> list[StreamingQuery]:
    """Store readings from a topic and publish candidate alerts."""
    rules = DetectionRules(window_seconds=window, lateness_seconds=lateness)
    sinks = job.table(readings, DATE_COLUMN), job.topic(topic)
    return detection.start_monitor(job.stream(source), *sinks, job.runner, rules)


def consume(
    job: LiveJob,
    source: str,
    alerts: str,
    model: str | None = None,
    outbox: str | None = None,
    chat_id: str | None = None,
    cooldown: int = COOLDOWN_SECONDS,
    outcomes: str | None = None,
    figures: str | None = None,
) -> StreamingQuery:
    """Confirm candidate alerts, apply the cooldown, then store the rest and queue notifications."""
    delivery_config = job.delivery(alerts, model, outbox, chat_id, cooldown)
    if figures:
        dashboard = LiveDashboard(
            delivery_config.alerts, ParquetTable(job.spark, figures)
        )
        delivery_config = replace(delivery_config, followers=[dashboard])
    outcomes_table = job.table(outcomes) if outcomes else None
    return consumer.start_consumer(
        job.stream(source), delivery_config, job.runner, outcomes_table
    )


def run_all(
    job: LiveJob,
    source: str,
    rejects: str,
    readings: str,
    topic: str,
    alerts: str,
    model: str | None = None,
    outbox: str | None = None,
    chat_id: str | None = None,
    cooldown: int = COOLDOWN_SECONDS,
) -> list[StreamingQuery]:
    """Run every stage, from raw device messages to notifications."""
    sinks = job.table(rejects), job.table(readings, DATE_COLUMN), job.topic(topic)
    delivery_config = job.delivery(alerts, model, outbox, chat_id, cooldown)
    return consumer.start_system(
        job.stream(source), *sinks, delivery_config, job.runner
    )


def aggregate(
    job: LiveJob,
    source: str,
    table: str,
    window: int = _WINDOW,
    lateness: int = _LATENESS,
    slide: int = 0,
) -> StreamingQuery:
    """Append final statistics for tumbling windows, or sliding windows if a slide is given."""
    rules = DetectionRules(window_seconds=window, lateness_seconds=lateness)
    return detection.start_aggregating(
        job.stream(source), job.table(table), job.runner, rules, slide
    )


def store_anomalies(
    job: LiveJob, source: str, table: str, threshold: float = 2.0
) -> StreamingQuery:
    """Append readings whose absolute z-score exceeds the threshold, as each window closes."""
    return detection.start_storing_anomalies(
        job.stream(source), job.table(table), job.runner, threshold=threshold
    )


def upsert_windows(job: LiveJob, source: str, folder: str) -> StreamingQuery:
    """Upsert window statistics, accepting arbitrarily late readings."""
    table = upserts.get_or_create_windows_table(job.spark, folder)
    return upserts.start_window_upserts(job.stream(source), table, job.runner)


def upsert_status(
    job: LiveJob, source: str, folder: str, history: str | None = None
) -> StreamingQuery:
    """Upsert the latest reading for each sensor."""
    history_df = (
        read_location(job.spark, history, schemas.READING_SCHEMA) if history else None
    )
    table = upserts.get_or_create_status_table(job.spark, folder)
    return upserts.start_status_upserts(
        job.stream(source), table, job.runner, history_df
    )


def count_alerts(job: LiveJob, source: str, folder: str) -> StreamingQuery:
    """Maintain running counts of candidate alerts per sensor and severity."""
    table = upserts.get_or_create_counts_table(job.spark, folder)
    return upserts.start_severity_counts(job.stream(source), table, job.runner)


def watch_silence(
    job: LiveJob, source: str, table: str, seconds: int = 60
) -> StreamingQuery:
    """Record when sensors stop and resume reporting."""
    return watchers.start_silence_watch(
        job.stream(source), job.table(table), job.runner, seconds
    )


def watch_spikes(job: LiveJob, source: str, table: str) -> StreamingQuery:
    """Flag spikes relative to each sensor's smoothed temperature."""
    return watchers.start_spike_watch(job.stream(source), job.table(table), job.runner)


def join_humidity(
    job: LiveJob, source: str, reading_source: str, table: str
) -> StreamingQuery:
    """Enrich alerts from a topic with the humidity of the matching readings."""
    streams = job.stream(source), job.stream(reading_source, "reading_source")
    return enrichment.start_humidity_join(*streams, job.table(table), job.runner)


def retrain(
    spark: SparkSession,
    alerts: str,
    model: str,
    trees: int = DEFAULT_TRAINING_CONFIG.trees,
    contamination: float = DEFAULT_TRAINING_CONFIG.contamination,
    seed: int = DEFAULT_TRAINING_CONFIG.seed,
) -> None:
    """Fit the isolation forest on all stored alerts and overwrite the saved model."""
    config = TrainingConfig(trees=trees, contamination=contamination, seed=seed)
    alert_jobs.retrain(
        read_location(spark, alerts, schemas.ALERT_SCHEMA), model, config
    )


def predict(spark: SparkSession, requests: str, model: str, output: str) -> None:
    """Score each request with the model and append the predictions to a table."""
    predictions_df = with_scores(
        read_location(spark, requests, schemas.PREDICT_REQUEST_SCHEMA),
        load_forest(spark, model),
    )
    open_table(spark, output).append(
        predictions_df.withColumn("label", prediction_label("anomaly"))
    )


def show_alerts(
    spark: SparkSession,
    alerts: str,
    severity: str | None = None,
    sensor_id: str | None = None,
    limit: int = pages.PAGE_LENGTH,
) -> None:
    """Print the newest stored alerts."""
    alerts_df = read_location(spark, alerts, schemas.ALERT_SCHEMA)
    pages.get_alert_page(alerts_df, severity, sensor_id, limit).show(
        limit, truncate=False
    )


def show_dashboard(spark: SparkSession, alerts: str) -> None:
    """Print counts by severity and dashboard metrics for an alert table."""
    alerts_df = read_location(spark, alerts, schemas.ALERT_SCHEMA)
    pages.count_by_severity_as_map(alerts_df).show(truncate=False)
    pages.build_dashboard_summary(alerts_df).show(truncate=False)


def show_superseded(spark: SparkSession, folder: str) -> None:
    """Print the directories a table no longer reads, so they can be archived or deleted."""
    for path in ParquetTable(spark, folder).hidden_folders():
        print(path)


def import_readings(spark: SparkSession, readings: str, folder: str) -> None:
    """Copy readings from a database or plain Parquet into a table that the jobs can maintain."""
    rows = read_location(spark, readings, schemas.READING_SCHEMA)
    null_id_df = rows.withColumn("message_id", F.lit(None).cast("long"))
    readings_table(spark, folder).append(
        reading_jobs.to_readings_schema(null_id_df, "import")
    )


def import_alerts(spark: SparkSession, alerts: str, folder: str) -> None:
    """Copy alerts from a database or plain Parquet into a table that the jobs can maintain."""
    ParquetTable(spark, folder).append(
        read_location(spark, alerts, schemas.ALERT_SCHEMA)
    )


def backfill(
    spark: SparkSession,
    source: str,
    folder: str,
    quarantine: str,
    origin: str = ARCHIVE,
) -> None:
    """Load archived device messages into the Parquet readings table."""
    sinks = readings_table(spark, folder), ParquetTable(spark, quarantine)
    reading_jobs.backfill(open_topic(spark, source).read(), *sinks, origin)


def merge(spark: SparkSession, source: str, folder: str) -> None:
    """Insert readings from a replayed topic that are missing from the Parquet readings table."""
    reading_jobs.merge_replay(
        open_topic(spark, source).read(), readings_table(spark, folder)
    )


def compact(spark: SparkSession, readings: str, folder: str, quarantine: str) -> None:
    """Rewrite readings to a Parquet table, removing duplicates and invalid rows."""
    sinks = readings_table(spark, folder), ParquetTable(spark, quarantine)
    rows = read_location(spark, readings, schemas.READING_SCHEMA)
    reading_jobs.compact(sinks[0].read() if sinks[0].is_read_by(rows) else rows, *sinks)


def merge_files(spark: SparkSession, folder: str) -> None:
    """Merge small files in the Parquet readings table without changing its data."""
    reading_jobs.merge_small_files(readings_table(spark, folder))


def restate(spark: SparkSession, source: str, folder: str, table: str) -> None:
    """Restate stored candidate alerts using a topic's late readings, and log the changes."""
    readings = stage(parse_readings(open_topic(spark, source).read()).drop("payload"))
    candidates = restatement.candidates_table(spark, folder)
    if not candidates.exists():
        restatement.store_live_alerts(readings, candidates)
    restatement.restate_alerts(readings, candidates, open_table(spark, table))


def expire(spark: SparkSession, folder: str, summaries: str, cutoff: str) -> None:
    """Replace readings older than an ISO 8601 cutoff (UTC by default) with hourly summaries."""
    cutoff_ts = datetime.fromisoformat(cutoff)
    tables = readings_table(spark, folder), hourly_table(spark, summaries)
    reading_jobs.expire_readings(
        *tables, cutoff_ts if cutoff_ts.tzinfo else cutoff_ts.replace(tzinfo=UTC)
    )


def dedupe_alerts(spark: SparkSession, alerts: str, folder: str) -> None:
    """Deduplicate stored alerts and write them to a Parquet table."""
    alerts_df = read_location(spark, alerts, schemas.ALERT_SCHEMA)
    alert_jobs.dedupe_alerts(alerts_df, ParquetTable(spark, folder))


def resume(
    spark: SparkSession, source: str, alerts: str, cooldown: int = COOLDOWN_SECONDS
) -> None:
    """Bring the alert table up to date from a topic after the consumer loses its checkpoint."""
    messages_df = open_topic(spark, source).read()
    alert_jobs.resume_from_store(messages_df, open_table(spark, alerts), cooldown)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a data directory; preview the result or append it to a table."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"No query is called {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        open_table(spark, output).append(result_df)
    else:
        result_df.show(truncate=40)


STREAM_COMMANDS = (
    forward,
    store,
    store_distinct,
    preview,
    monitor,
    consume,
    run_all,
    aggregate,
    store_anomalies,
    upsert_windows,
    upsert_status,
    count_alerts,
    watch_silence,
    watch_spikes,
    join_humidity,
)
BATCH_COMMANDS = (
    retrain,
    predict,
    show_alerts,
    show_dashboard,
    show_superseded,
    import_readings,
    import_alerts,
    backfill,
    merge,
    compact,
    merge_files,
    restate,
    expire,
    dedupe_alerts,
    resume,
    query,
)
