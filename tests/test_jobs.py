"""Table maintenance must be idempotent, including after a partial failure."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from probewatch import schemas
from probewatch.jobs import alerts as alert_jobs
from probewatch.jobs import readings as reading_jobs
from probewatch.jobs import restatement
from probewatch.operators.messages import parse_readings
from probewatch.operators.scoring import detect
from probewatch.sources.tables import ParquetTable
from tests.builders import (
    T0,
    alert_payload,
    at,
    make_df,
    make_messages,
    reading_payload,
    readings,
)
from tests.comparison import as_tuples, assert_rows


@pytest.fixture
def raw(spark, tmp_path):
    return reading_jobs.readings_table(spark, str(tmp_path / "raw"))


@pytest.fixture
def other(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "other"))


def test_overlapping_backfills_store_each_message_once(spark, raw, other):
    invalid_time_payload = reading_payload("a", 1e15, 2.0)
    archive = make_messages(
        spark,
        [
            reading_payload("a", -1, 1.0),
            b"junk",
            invalid_time_payload,
            reading_payload("a", 0, 3.0),
        ],
    )
    reading_jobs.backfill(archive.filter("message_id < 3"), raw, other)
    reading_jobs.backfill(archive, raw, other)
    stored = raw.read().selectExpr("message_id", "string(reading_date)")
    assert_rows(stored, [(0, "2025-03-03"), (2, None), (3, "2025-03-04")])
    assert_rows(other.read(), [(1, T0 + 1, b"junk", "malformed")])


def test_backfill_deduplicates_per_source_and_accepts_repaired_payloads(
    spark, raw, other
):
    valid_payloads = [reading_payload("a", time, 1.0) for time in range(2)]
    raw.append(
        reading_jobs.to_readings_schema(
            parse_readings(make_messages(spark, valid_payloads))
        )
    )
    for payloads in ([valid_payloads[0], b"junk"], valid_payloads, valid_payloads):
        reading_jobs.backfill(make_messages(spark, payloads), raw, other)
    expected = [
        (source, message_id)
        for source in ("topic", "archive")
        for message_id in range(2)
    ]
    assert_rows(raw.read().select("source", "message_id"), expected)
    assert other.read().count() == 1


def test_in_place_dedupe_preserves_concurrently_appended_alert(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "the alerts"))
    table.append(
        make_df(
            spark,
            [(n, "a", 20.0, 1.3, "HIGH", 0) for n in (1, 2)],
            schemas.ALERT_SCHEMA,
        )
    )
    snapshot = table.read()
    table.append(make_df(spark, [(3, "b", 20.0, 1.3, "HIGH", 0)], schemas.ALERT_SCHEMA))
    alert_jobs.dedupe_alerts(snapshot, table)
    assert_rows(table.read().select("alert_id"), [(1,), (3,)])


def test_merges_small_files_and_deduplicates_in_place(spark, raw, other):
    payloads = [reading_payload("a", 0, 1.0)] * 2 + [b"junk"]
    stored = reading_jobs.to_readings_schema(
        parse_readings(make_messages(spark, payloads))
    )
    for message_id in range(3):
        raw.append(stored.filter(f"message_id = {message_id}"), f"batch_{message_id}")
    reading_jobs.merge_small_files(raw)
    raw.append(stored, "batch_2")
    assert_rows(raw.read(), as_tuples(stored))
    assert len(list(Path(raw.path).rglob("*.parquet"))) == 2

    for _ in range(2):
        reading_jobs.compact(raw.read(), raw, other)
    assert_rows(raw.read().select("message_id"), [(0,)])
    assert_rows(other.read().select("message_id"), [(2,)])


def test_expiry_reclaims_storage_in_same_run(spark, tmp_path, raw):
    def get_table_size():
        return sum(file.stat().st_size for file in Path(raw.path).rglob("*.parquet"))

    rows = [("a", time, time / 7) for time in range(-5000, 100)]
    raw.append(reading_jobs.with_date(readings(spark, rows)))
    size_before = get_table_size()
    reading_jobs.expire_readings(
        raw, reading_jobs.hourly_table(spark, str(tmp_path / "hourly")), at(50)
    )
    assert spark.read.parquet(raw.path).count() == 50
    assert get_table_size() < size_before / 10


def test_restatement_is_idempotent(spark, tmp_path, other):
    events = [(1, 1, 20.0), (2, 2, 22.0), (500, 3, 21.0), (501, 4, 30.0)]
    rows = [
        (n, arrived_at, None, reading_payload("a", *r))
        for n, (arrived_at, *r) in enumerate(events)
    ]
    parsed = parse_readings(make_df(spark, rows, schemas.MESSAGE_SCHEMA))
    candidates = restatement.candidates_table(spark, str(tmp_path / "candidates"))
    restatement.store_live_alerts(parsed, candidates)
    restatement.restate_alerts(parsed, candidates, other)
    version = candidates.version()
    restatement.restate_alerts(parsed, candidates, other)
    assert candidates.version() == version
    assert_rows(
        other.read().select("message_id", "correction"),
        [(1, "withdrawn"), (3, "added")],
    )
    expected = detect(parsed).select("message_id", "z_score")
    assert_rows(candidates.read().select(expected.columns), as_tuples(expected))


def test_merge_replay_inserts_only_missing_rows(spark, raw):
    raw.append(reading_jobs.with_date(readings(spark, [("a", 0, math.nan)] * 2)))
    replayed = make_messages(
        spark, [reading_payload("a", 0, value) for value in (math.nan, None, None)]
    )
    assert_rows(reading_jobs.merge_replay(replayed, raw), [(1, T0, "a", None, 40.0, 2)])
    assert_rows(reading_jobs.merge_replay(replayed, raw), [])
    assert_rows(raw.read().select("temperature"), [(math.nan,), (math.nan,), (None,)])


def test_compaction_rerun_overwrites_both_outputs(spark, raw, other):
    reading_jobs.compact(
        readings(spark, [("old", -1, 1.0), (None, 0, 1.0)]), raw, other
    )
    reading_jobs.compact(
        readings(spark, [("a", 0, 2.0), ("a", 0, 2.0), ("a", None, 3.0)]), raw, other
    )
    assert_rows(raw.read().select("sensor_id", "copies"), [("a", 2)])
    assert_rows(other.read(), [(None, "a", 3.0, 40.0)])


def test_expiry_counts_each_reading_once_across_failures_and_reruns(
    spark, tmp_path, monkeypatch, raw
):
    hourly = reading_jobs.hourly_table(spark, str(tmp_path / "hourly"))
    rows = [
        ("a", -90_000, 1.0),
        ("a", 10, 2.0),
        ("a", 20, None),
        ("a", 3600, 7.0),
        ("a", None, 9.0),
    ]
    raw.append(reading_jobs.with_date(readings(spark, rows)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(raw, "replace_partitions", None)
        reading_jobs.expire_readings(raw, hourly, at(3600))
    assert raw.read().count() == len(rows)

    for late_value in (3.0, 6.0):
        raw.append(reading_jobs.with_date(readings(spark, [("a", 30, late_value)])))
        reading_jobs.expire_readings(raw, hourly, at(3600))
    reading_jobs.expire_readings(raw, hourly, at(3600))
    assert_rows(
        reading_jobs.retention_report(raw.read(), hourly.read()).drop("stored_rows"),
        [("a", "raw", 2, 7.0, 9.0, 8.0), ("a", "hourly", 5, 1.0, 6.0, 3.0)],
    )


def test_expiry_preserves_concurrently_appended_rows(spark, tmp_path, monkeypatch, raw):
    hourly = reading_jobs.hourly_table(spark, str(tmp_path / "hourly"))
    raw.append(
        reading_jobs.with_date(readings(spark, [("a", 10, 1.0), ("a", 4000, 2.0)]))
    )
    original_replace_partitions = hourly.replace_partitions

    def replace_with_concurrent_append(summaries):
        raw.append(
            reading_jobs.with_date(readings(spark, [("a", 20, 3.0), ("a", 5000, 4.0)]))
        )
        original_replace_partitions(summaries)

    monkeypatch.setattr(hourly, "replace_partitions", replace_with_concurrent_append)
    reading_jobs.expire_readings(raw, hourly, at(3600))
    assert_rows(raw.read().select("temperature"), [(2.0,), (3.0,), (4.0,)])
    assert_rows(hourly.read().select("reading_count", "mean_temp"), [(1, 1.0)])


def test_resume_from_store_is_idempotent(spark, other):
    other.append(
        make_df(spark, [(90, "a", 20.0, 1.3, "HIGH", 0)], schemas.ALERT_SCHEMA)
    )
    events = [
        (0, "CRITICAL"),
        (60, "HIGH"),
        (61, "LOW"),
        (61, "MEDIUM"),
        (62, "MEDIUM"),
    ]
    messages = make_messages(spark, [alert_payload("a", *event) for event in events])
    assert_rows(
        alert_jobs.resume_from_store(messages, other).select("message_id"), [(2,), (3,)]
    )
    assert alert_jobs.resume_from_store(messages, other).isEmpty()
    stored = other.read().orderBy("alert_id").collect()
    assert [row["severity"] for row in stored] == ["HIGH", "LOW", "MEDIUM"]


def test_outbox_stays_empty_without_chat_id(spark, other):
    alert_jobs.enqueue_notifications(
        make_df(spark, [(1, "a", 20.0, 1.3, "HIGH", 0)], schemas.ALERT_SCHEMA),
        other,
        None,
    )
    assert_rows(other.read(), [])
