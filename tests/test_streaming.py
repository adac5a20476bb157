"""Tests for streaming output timing, state eviction and recovery. Each run restarts the query."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from probewatch import schemas
from probewatch.operators.messages import decode_alerts, parse_readings
from probewatch.operators.scoring import detect_on_time
from probewatch.sources import tables
from probewatch.sources.tables import ParquetTable
from probewatch.sources.topics import NEWEST, FileTopic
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
from probewatch.streaming.replay import BATCH_BYTES_SETTING, replay
from probewatch.streaming.runner import Runner, await_all
from tests.builders import T0, AppendableTopic, alert_payload, make_df, reading_payload
from tests.comparison import as_tuples, assert_rows


def fail_after_first_write(table):
    """Patch the table so its first write commits and then raises an error."""

    def commit_and_fail(*args):
        del table._commit
        table._commit(*args)
        raise OSError("lost the connection")

    table._commit = commit_and_fail
    return table


@pytest.fixture
def topic(spark, tmp_path):
    return AppendableTopic(spark, tmp_path / "topic")


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"))


@pytest.fixture
def failing(spark, tmp_path):
    return fail_after_first_write(ParquetTable(spark, str(tmp_path / "failing")))


@pytest.fixture
def output(spark, tmp_path):
    return FileTopic(spark, str(tmp_path / "output"))


@pytest.fixture
def runner(tmp_path):
    return Runner(str(tmp_path / "progress"))


def await_and_count_state_rows(query):
    """Wait for the query to terminate and return its final state store row count."""
    await_all(query)
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def run_with_failure_and_restart(start_query):
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        await_all(start_query())
    await_all(start_query())


def test_forwarding_preserves_payloads_without_duplicates(
    topic, output, failing, runner
):
    payload = reading_payload("a", 0, 1.0).replace(b"{", b'{ "fw": "2.1",\n')
    topic.receive((0, payload), (1, b"{}"))
    run_with_failure_and_restart(
        lambda: ingest.start_forwarding(topic.stream(), output, failing, runner)
    )
    assert_rows(output.read(), [(0, T0, None, payload)])
    assert_rows(failing.read(), [(1, T0 + 1, b"{}", "missing:sensor_id")])


def test_latest_offset_applies_only_on_first_start(topic, table, runner):
    for time in range(3):
        topic.receive((time, reading_payload("a", time, 1.0)))
        await_all(
            ingest.start_storing(topic.stream(NEWEST, runner.checkpoint), table, runner)
        )
    assert_rows(table.read().select("message_id"), [(1,), (2,)])


def test_closed_window_is_published_and_evicted(topic, output, runner):
    def run(*arrivals):
        topic.receive(
            *(
                (arrived_at, reading_payload(*reading))
                for arrived_at, *reading in arrivals
            )
        )
        return await_and_count_state_rows(
            detection.start_publishing(topic.stream(), output, runner)
        )

    assert (
        run((1, "a", 1, 20.0), (11, "a", 10, 22.0), (12, "wrong clock", 3e8 + 1, 1.0))
        == 3
    )
    assert run((89.999, "a", 20, 24.0)) == 4
    assert output.read().isEmpty()
    assert run((90, "a", 15, 99.0)) == 1
    assert_rows(
        decode_alerts(output.read()).select("message_key", "event_time", "z_score"),
        [("a", T0 + 1, -1.0), ("a", T0 + 20, 1.0)],
    )


def test_out_of_order_tolerance_keeps_windows_open_for_late_files(
    spark, tmp_path, topic, table, runner
):
    tolerant_topic = FileTopic(spark, str(tmp_path / "topic"), disorder_seconds=20)
    for arrival in ((100, None), (85, reading_payload("a", 5, 7.0)), (110, None)):
        topic.receive(arrival)
        await_all(detection.start_aggregating(tolerant_topic.stream(), table, runner))
    assert_rows(table.read().select("window_start", "mean_temp"), [(T0, 7.0)])


def test_open_windows_are_recovered_after_batch_failure(topic, failing, runner):
    topic.receive(
        (-99, reading_payload("a", -99, 5.0)), (1, reading_payload("a", 1, 20.0))
    )
    run_with_failure_and_restart(
        lambda: detection.start_aggregating(topic.stream(), failing, runner)
    )
    topic.receive((2, reading_payload("a", 2, 22.0)), (90, None))
    assert (
        await_and_count_state_rows(
            detection.start_aggregating(topic.stream(), failing, runner)
        )
        == 0
    )
    assert_rows(
        failing.read().select("reading_count", "mean_temp"), [(1, 5.0), (2, 21.0)]
    )


def test_monitor_stops_when_either_sink_fails(spark, topic, failing, output, tmp_path):
    topic.receive((1, reading_payload("a", 1, 20.0)))
    interval_runner = Runner(str(tmp_path / "progress"), interval="1 second")
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        await_all(
            detection.start_monitor(topic.stream(), failing, output, interval_runner)
        )
    assert not spark.streams.active


def test_consumer_sends_once_and_preserves_cooldowns_after_failure(
    spark, topic, table, failing, runner
):
    table.append(
        make_df(spark, [(10_000, "earlier", 1.0, 1.0, "LOW", -5)], schemas.ALERT_SCHEMA)
    )
    delivery = consumer.DeliveryConfig(table, outbox=failing, chat_id="room")
    topic.receive((0, alert_payload("a", 0, "HIGH")), (1, b"junk"))
    run_with_failure_and_restart(
        lambda: consumer.start_consumer(topic.stream(), delivery, runner)
    )
    topic.receive(
        (60, alert_payload("a", 1, "HIGH")), (61, alert_payload("a", 2, "LOW"))
    )
    await_all(consumer.start_consumer(topic.stream(), delivery, runner))

    stored = table.read().orderBy("alert_id").collect()
    assert [row["severity"] for row in stored] == ["LOW", "HIGH", "LOW"]
    assert len({row["alert_id"] for row in stored}) == 3
    assert_rows(
        failing.read().select("alert_id"), [(row["alert_id"],) for row in stored[1:]]
    )


def test_ids_stay_unique_when_batch_fails_before_write(
    topic, table, runner, monkeypatch
):
    topic.receive((0, alert_payload("a", 0)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "append", None)
        await_all(
            consumer.start_consumer(
                topic.stream(), consumer.DeliveryConfig(table), runner
            )
        )
    topic.receive((100, alert_payload("a", 100)))
    await_all(
        consumer.start_consumer(topic.stream(), consumer.DeliveryConfig(table), runner)
    )
    assert_rows(
        table.read().dropDuplicates(["alert_id"]).select("message_id"), [(0,), (1,)]
    )


def test_ids_stay_unique_across_batches_in_one_run(monkeypatch, topic, table, runner):
    for time in (0, 10, 100, 200):
        topic.receive((time, alert_payload("a", time)))
    monkeypatch.setattr(tables, "_MOST_FRAGMENTS", 0)
    await_all(
        consumer.start_consumer(
            topic.file_by_file(), consumer.DeliveryConfig(table), runner
        )
    )
    assert_rows(
        table.read().dropDuplicates(["alert_id"]).select("message_id"),
        [(0,), (2,), (3,)],
    )


def test_replayed_batch_is_not_double_counted(spark, tmp_path, topic, runner):
    counts = fail_after_first_write(
        upserts.get_or_create_counts_table(spark, str(tmp_path / "counts"))
    )
    topic.receive((0, alert_payload("a", 0)), (1, alert_payload("a", 5, z=-0.7)))
    run_with_failure_and_restart(
        lambda: upserts.start_severity_counts(topic.stream(), counts, runner)
    )
    assert_rows(counts.read(), [("a", "LOW", 2, T0 + 5, 0.7)])


def test_outcomes_and_metrics_recover_after_failure(
    spark, tmp_path, topic, table, failing, runner
):
    table.append(
        make_df(spark, [(7, "earlier", 1.0, 2.0, "CRITICAL", 5)], schemas.ALERT_SCHEMA)
    )
    metrics = ParquetTable(spark, str(tmp_path / "figures"))
    delivery = consumer.DeliveryConfig(
        table, followers=[LiveDashboard(table, metrics, limit=1)]
    )
    topic.receive((0, alert_payload("a", 5)), (1, b"junk"), (2, alert_payload("a", 6)))
    run_with_failure_and_restart(
        lambda: consumer.start_consumer(topic.stream(), delivery, runner, failing)
    )
    outcomes = failing.read().select("message_id", "outcome")
    assert_rows(outcomes, enumerate(["sent", "malformed", "throttled"]))
    assert_rows(
        metrics.read().drop("page").filter("severity_filter NOT IN ('LOW', 'MEDIUM')"),
        [
            ("ALL", 2, 1, 1, T0 + 5, False),
            ("CRITICAL", 1, 0, 1, T0 + 5, True),
            ("HIGH", 0, 0, 0, None, False),
        ],
    )


@pytest.mark.parametrize("job", ["consumer", "spikes", "silence", "status"])
def test_single_message_writes_only_changed_rows(
    spark, tmp_path, topic, table, runner, job
):
    status_table = upserts.get_or_create_status_table(spark, str(tmp_path / "status"))
    start_query = {
        "consumer": partial(
            consumer.start_consumer, delivery=consumer.DeliveryConfig(table)
        ),
        "spikes": partial(watchers.start_spike_watch, verdicts=table),
        "silence": partial(watchers.start_silence_watch, notices=table),
        "status": partial(upserts.start_status_upserts, table=status_table),
    }[job]

    def run_and_count_written_rows(time, sensors):
        make_payload = (
            alert_payload
            if job == "consumer"
            else partial(reading_payload, temperature=1.0)
        )
        topic.receive(*((time, make_payload(f"sensor {i}", time)) for i in sensors))
        existing_files = set(tmp_path.rglob("*.parquet"))
        await_all(query := start_query(topic.stream(), runner=runner))
        new_files = set(tmp_path.rglob("*.parquet")) - existing_files
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        updated_state_rows = sum(op.numRowsUpdated for op in state_operators)
        return updated_state_rows + sum(
            pq.read_metadata(file).num_rows for file in new_files
        )

    assert run_and_count_written_rows(0, range(500)) >= 500
    assert 1 <= run_and_count_written_rows(1, [500]) <= 2


def test_future_window_is_buffered_outside_state_and_emitted_later(
    topic, table, runner
):
    def run(arrived_at, *temperatures):
        readings = [
            (arrived_at, reading_payload("a", 900_000, value)) for value in temperatures
        ]
        topic.receive(*readings, (arrived_at + 8000, None))
        return await_and_count_state_rows(
            detection.start_aggregating(topic.stream(), table, runner)
        )

    assert run(0, 10.0) == run(10_000, 20.0, 30.0) == 0
    assert table.read().isEmpty()
    run(900_000)
    assert_rows(
        table.read().select("reading_count", "mean_temp", "stddev_temp"),
        [(3, 20.0, 10.0)],
    )


def test_replay_restarts_only_once_with_messages_pending(
    spark, configure, tmp_path, topic, table, output, runner
):
    topic.receive(
        *((time, reading_payload("a", time, time % 7)) for time in range(400, 0, -5))
    )
    configure(
        BATCH_BYTES_SETTING, (tmp_path / "topic/80.parquet").stat().st_size // 3 + 1
    )
    start_calls, row_counts = [], []

    def start_query(messages):
        start_calls.append(messages)
        return detection.start_monitor(messages, table, output, runner)

    replay(
        spark,
        [str(tmp_path / "topic")],
        start_query,
        lambda: row_counts.append(table.read().count()),
    )
    assert (len(start_calls), table.count_commits("*")) == (2, 3)
    assert 0 < row_counts[0] < table.read().count() == 80
    expected = detect_on_time(parse_readings(topic.read())).select(
        "event_time", "z_score"
    )
    assert_rows(
        decode_alerts(output.read()).select(expected.columns), as_tuples(expected)
    )


def test_monitor_resumes_pending_batches_after_failure(topic, failing, output, runner):
    for start in (0, 100, 200):
        topic.receive(
            *((t, reading_payload("a", t, t % 7)) for t in range(start, start + 100, 5))
        )
    topic.receive((1000, None))
    run_with_failure_and_restart(
        lambda: detection.start_monitor(topic.file_by_file(), failing, output, runner)
    )
    assert_rows(
        failing.read().select("message_id"),
        as_tuples(topic.read().select("message_id")),
    )
    expected = detect_on_time(parse_readings(topic.read())).select(
        "event_time", "z_score"
    )
    assert_rows(
        decode_alerts(output.read()).select(expected.columns), as_tuples(expected)
    )


def test_dropped_duplicate_refreshes_state_ttl(topic, table, runner):
    payload = reading_payload("a", 0, 1.0)
    for arrival_times, expected_ids in (
        ((0, 5), [0]),
        ((3000,), [0]),
        ((6600, 10_201), [0, 4]),
    ):
        topic.receive(*((arrived_at, payload) for arrived_at in arrival_times))
        await_all(start_deduplicating(topic.stream(), table, runner))
        assert_rows(
            table.read().select("message_id"), [(msg_id,) for msg_id in expected_ids]
        )
    for time, expected_count in ((13_801, 1), (13_801.001, 0)):
        topic.receive((time, None))
        assert (
            await_and_count_state_rows(
                start_deduplicating(topic.stream(), table, runner)
            )
            == expected_count
        )


def test_silence_period_is_reported_immediately_and_closed_later(topic, table, runner):
    def run_and_read_notices(arrived_at, payload):
        topic.receive((arrived_at, payload))
        await_all(watchers.start_silence_watch(topic.stream(), table, runner))
        return table.read()

    topic.receive((0, reading_payload("a", 0, None)))
    assert_rows(run_and_read_notices(60, None), [])
    assert_rows(run_and_read_notices(61, None), [("a", T0, None)])
    assert_rows(run_and_read_notices(99, None), [("a", T0, None)])
    assert_rows(
        watchers.get_silence_periods(run_and_read_notices(100, b'{"sensor_id":"a"}')),
        [("a", T0, T0 + 100)],
    )


def test_join_buffers_alerts_while_reading_topic_lags(
    spark, tmp_path, topic, table, runner
):
    alerts = AppendableTopic(spark, tmp_path / "alerts")

    def run():
        await_all(
            enrichment.start_humidity_join(
                alerts.stream(), topic.stream(), table, runner
            )
        )
        return table.read().select("message_id", "reading_message_id", "humidity")

    alerts.receive(
        (90, alert_payload("a", 0)), (90, alert_payload("orphan", 0)), (5000, None)
    )
    assert_rows(run(), [])
    topic.receive(
        (1, reading_payload("a", 0, 20.0, 55)), (90, reading_payload("a", 0, 20.0, 66))
    )
    # An earlier duplicate could still arrive until the reading topic's watermark passes the alerts.
    assert_rows(run(), [])
    topic.receive((91, None))
    alerts.receive((5001, None))
    assert_rows(run(), [(0, 0, 55.0), (1, None, None)])
    topic.receive((700, None))
    alerts.receive((5002, None))
    final_query = enrichment.start_humidity_join(
        alerts.stream(), topic.stream(), table, runner
    )
    assert await_and_count_state_rows(final_query) == 0


def test_preview_prints_each_batch(topic, runner, capsys):
    topic.receive((0, reading_payload("cellar", 0, 12.5)))
    await_all(ingest.start_preview(topic.stream(), runner))
    stdout = capsys.readouterr().out
    assert "Batch of 1 readings" in stdout
    assert "cellar" in stdout
