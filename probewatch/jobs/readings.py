"""Ingestion and maintenance jobs for the readings table, partitioned by ``reading_date``."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.functions.columns import finite_or_null
from probewatch.functions.times import HOUR, floor_time, utc_date
from probewatch.operators.messages import (
    parse_readings,
    rejected_messages,
    filter_valid_messages,
    validate_messages,
)
from probewatch.operators.scoring import filter_keyed_readings
from probewatch.operators.skew import join_null_safe
from probewatch.schemas import READING_FIELDS
from probewatch.sources.layouts import align_to_stored_schema
from probewatch.sources.scratch import stage
from probewatch.sources.tables import ParquetTable

DATE_COLUMN = "reading_date"
EXPIRY_COLUMN = "expiry"

# Message ids are only unique within a source.
TOPIC, ARCHIVE = "topic", "archive"
_LINEAGE_COLUMNS = ["source", "message_id"]
_SORT_COLUMNS = [DATE_COLUMN, "sensor_id", "event_time"]


def readings_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the readings table at ``path``. A new table is partitioned by date."""
    return ParquetTable(spark, path, partition_by=DATE_COLUMN)


def hourly_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table at ``path`` that stores the hourly rollups from ``expire_readings``."""
    return ParquetTable(spark, path, partition_by=EXPIRY_COLUMN)


def with_date(readings: DataFrame) -> DataFrame:
    """Add ``reading_date``, the UTC date of ``event_time``."""
    return readings.withColumn(DATE_COLUMN, utc_date("event_time"))


def to_readings_schema(parsed: DataFrame, source: str = TOPIC) -> DataFrame:
    """Convert parsed messages to the readings table schema."""
    return with_date(
        parsed.select(F.lit(source).alias("source"), "message_id", *READING_FIELDS)
    )


def backfill(
    messages: DataFrame,
    readings: ParquetTable,
    quarantine: ParquetTable,
    source: str = ARCHIVE,
) -> None:
    """Validate archived device messages, store their readings and quarantine the rejected ones.

    Each load revalidates every message, so repaired payloads are ingested. Messages already stored
    under this ``source`` are skipped: archives that share an id space may overlap, while those with
    independent ids each need their own ``source`` name.
    """
    rejected_payload = F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    validated = stage(
        validate_messages(messages).withColumn("payload", rejected_payload)
    )
    accepted = to_readings_schema(filter_valid_messages(validated), source)
    rejected = rejected_messages(validated)
    if readings.exists():
        stored = _prune_date_partitions(accepted, readings.read())
        join_keys = (
            _LINEAGE_COLUMNS
            if "source" in stored.columns
            else ["message_id", *READING_FIELDS]
        )
        new_readings = join_null_safe(
            accepted, stored.select(*join_keys), join_keys, "anti"
        )
        accepted = align_to_stored_schema(stored, new_readings)
    if quarantine.exists():
        quarantine_keys = ["message_id", "arrived_at", "reject_reason"]
        rejected = rejected.join(quarantine.read(), quarantine_keys, "anti")
    readings.append(accepted)
    quarantine.append(rejected)


def merge_replay(messages: DataFrame, readings: ParquetTable) -> DataFrame:
    """Deduplicate a replayed topic, then append and return the readings missing from the table.

    Each returned row has its minimum ``message_id`` and ``source_copies``, the number of messages
    that contained the reading.
    """
    replayed = stage(
        filter_keyed_readings(parse_readings(messages))
        .groupBy(*READING_FIELDS)
        .agg(
            F.min("message_id").alias("message_id"), F.count("*").alias("source_copies")
        )
        .transform(with_date)
    )
    readings.create(to_readings_schema(replayed).schema)
    stored = _prune_date_partitions(replayed, readings.read()).select(*READING_FIELDS)
    # Only stored readings with a replayed event time can match, usually a small part of the table.
    event_times = replayed.select("event_time").distinct()
    existing = stored.join(event_times, "event_time", "semi").distinct()
    missing = stage(join_null_safe(replayed, existing, READING_FIELDS, "anti"))
    readings.append(
        align_to_stored_schema(readings.read(), to_readings_schema(missing))
    )
    return missing.select("message_id", *READING_FIELDS, "source_copies")


def compact(
    readings: DataFrame, compacted: ParquetTable, quarantine: ParquetTable
) -> None:
    """Deduplicate readings with a ``copies`` count, and quarantine those with no sensor or time.

    Both outputs are overwritten, and compacted files are sorted by sensor and time. When compacting
    in place (``readings`` comes from ``compacted``), the table keeps its schema and the quarantine
    is appended to instead.
    """
    version = compacted.version_read_by(readings)
    in_place = compacted.is_read_by(readings)
    null_key_rows = readings.filter(
        F.col("sensor_id").isNull() | F.col("event_time").isNull()
    )
    if in_place:
        quarantine.append(null_key_rows, f"compaction_{version.replace('.', '_')}")
    else:
        quarantine.replace(null_key_rows)

    copies = (
        F.coalesce("copies", F.lit(1)) if "copies" in readings.columns else F.lit(1)
    )
    agg_exprs = [F.sum(copies).alias("copies")]
    if lineage_cols := [name for name in _LINEAGE_COLUMNS if name in readings.columns]:
        agg_exprs += [
            F.min(F.struct(*lineage_cols))[name].alias(name) for name in lineage_cols
        ]
    deduped = with_date(
        filter_keyed_readings(readings).groupBy(*READING_FIELDS).agg(*agg_exprs)
    )
    if compacted.exists():
        deduped = align_to_stored_schema(compacted.read(), deduped)
    compacted.replace(deduped.sortWithinPartitions(*_SORT_COLUMNS), version=version)
    compacted.free_hidden()


def merge_small_files(readings: ParquetTable) -> None:
    """Compact the table's small files without changing rows. A stream may append concurrently."""
    version = readings.version()
    rebalanced = (
        readings.read(version)
        .hint("rebalance", DATE_COLUMN)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    readings.replace(rebalanced, version=version)
    readings.free_hidden()


def expire_readings(raw: ParquetTable, hourly: ParquetTable, cutoff: datetime) -> None:
    """Replace raw readings before ``cutoff`` with one rollup row per sensor and UTC hour.

    Rollups are written first, to a partition keyed by the raw table's number of completed expiries.
    A retry after a failure between the two steps therefore overwrites that partition rather than
    appending to it. Dates after the cutoff are neither read nor written, and rows that a stream
    appends concurrently are left for the next run. Only expired files that ``raw`` itself wrote are
    deleted; its ``hidden_folders`` lists those left for their owner to clean up.
    """
    version = raw.version()
    expiry_count = raw.count_commits("expiry_*")
    affected = raw.read(version).filter(
        F.col(DATE_COLUMN) <= cutoff.astimezone(UTC).date()
    )
    is_expired = F.col("event_time") < cutoff
    temperature = finite_or_null("temperature")
    rollups = (
        affected.filter(is_expired)
        .groupBy("sensor_id", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count(temperature).alias("temp_count"),
            F.min(temperature).alias("min_temp"),
            F.max(temperature).alias("max_temp"),
            F.avg(temperature).alias("mean_temp"),
            F.count(finite_or_null("humidity")).alias("humidity_count"),
            F.avg(finite_or_null("humidity")).alias("mean_humidity"),
        )
    )
    hourly.replace_partitions(rollups.withColumn(EXPIRY_COLUMN, F.lit(expiry_count)))

    stored_rollups = hourly.read().filter(F.col(EXPIRY_COLUMN) == expiry_count)
    if dates := _collect_distinct_dates(
        stored_rollups.select(utc_date("hour_start").alias(DATE_COLUMN))
    ):
        retained = affected.filter(F.col(DATE_COLUMN).isin(dates) & ~is_expired)
        raw.replace_partitions(
            retained, f"expiry_{expiry_count}", map(date.isoformat, dates), version
        )
        raw.free_hidden()


def retention_report(raw: DataFrame, hourly: DataFrame) -> DataFrame:
    """Report stored rows, reading counts and temperature stats per sensor and tier (raw or hourly)."""
    temperature = finite_or_null("temperature")
    raw_tier = raw.groupBy("sensor_id", F.lit("raw").alias("tier")).agg(
        F.count("*").alias("stored_rows"),
        F.count("*").alias("reading_count"),
        F.min(temperature).alias("min_temp"),
        F.max(temperature).alias("max_temp"),
        F.avg(temperature).alias("mean_temp"),
    )
    temperature_sum = F.sum(F.col("mean_temp") * F.col("temp_count"))
    hourly_tier = hourly.groupBy("sensor_id", F.lit("hourly").alias("tier")).agg(
        F.count("*").alias("stored_rows"),
        F.sum("reading_count").alias("reading_count"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.try_divide(temperature_sum, F.sum("temp_count")).alias("mean_temp"),
    )
    return raw_tier.unionByName(hourly_tier)


def _collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct non-null dates. With one value per day, the result stays small."""
    return [
        row[DATE_COLUMN] for row in df.select(DATE_COLUMN).dropna().distinct().collect()
    ]


def _prune_date_partitions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter ``stored`` to the date partitions present in ``incoming``, plus the null partition."""
    return stored.filter(
        F.col(DATE_COLUMN).isin(_collect_distinct_dates(incoming))
        | F.col(DATE_COLUMN).isNull()
    )
