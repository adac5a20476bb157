"""Compare order-sensitive jobs with reference loops on batches that overlap in arrival time."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from probewatch.functions.severity import SEVERITIES
from probewatch.sources.tables import ParquetTable
from probewatch.streaming import consumer, detection, watchers
from probewatch.streaming.deduplication import start_deduplicating
from probewatch.streaming.runner import Runner, await_all
from tests.builders import T0, AppendableTopic, alert_payload, reading_payload
from tests.comparison import assert_rows

ALLOWANCE, END = 10, 100


@pytest.fixture
def topic(spark, tmp_path):
    return AppendableTopic(spark, tmp_path / "topic")


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"))


@pytest.fixture
def runner(tmp_path):
    return Runner(str(tmp_path / "progress"))


def publish_overlapping_batches(topic, make_payload):
    """Publish overlapping batches and return sorted (arrival, id, sensor, choice) tuples."""
    rng = random.Random(0)
    rows = [
        (rng.randrange(90) / 2, rng.choice("aab"), rng.randrange(4)) for _ in range(70)
    ]
    rows.sort(key=lambda row: row[0] + rng.uniform(0, ALLOWANCE))
    arrivals = [
        (time, make_payload(sensor, choice)) for time, sensor, choice in rows
    ] + [(END, None)]
    for start in range(0, len(arrivals), 18):
        topic.receive(*arrivals[start : start + 18])
    return sorted(
        (time, message_id, *rest) for message_id, (time, *rest) in enumerate(rows)
    )


def reading(sensor, choice):
    return reading_payload(sensor, 0, 7.0 * choice)


def alert(sensor, choice):
    return alert_payload(sensor, 0, SEVERITIES[choice])


def test_cooldown(topic, table, runner):
    expected, last_sent = [], {}
    for time, message_id, sensor, rank in publish_overlapping_batches(topic, alert):
        if (
            sensor not in last_sent
            or time - last_sent[sensor][0] > 4
            or rank > last_sent[sensor][1]
        ):
            expected.append((message_id,))
            last_sent[sensor] = time, rank
    config = consumer.DeliveryConfig(table, cooldown_seconds=4)
    await_all(consumer.start_consumer(topic.file_by_file(ALLOWANCE), config, runner))
    assert_rows(table.read().select("message_id"), expected)
    assert not runner.stragglers(table.spark, "consumer").exists()


def test_silence_detection(topic, table, runner):
    rows = publish_overlapping_batches(topic, reading)
    expected = []
    for sensor_id in "ab":
        arrival_times = sorted(
            {T0 + time for time, _, sensor, _ in rows if sensor == sensor_id}
        )
        expected += [
            (sensor_id, *gap) for gap in pairwise(arrival_times) if gap[1] - gap[0] > 2
        ]
        expected.append((sensor_id, arrival_times[-1], None))
    await_all(
        watchers.start_silence_watch(topic.file_by_file(ALLOWANCE), table, runner, 2)
    )
    assert_rows(watchers.get_silence_periods(table.read()), expected)


def test_smoothing(topic, table, runner):
    expected, baselines = [], {}
    for _, message_id, sensor, choice in publish_overlapping_batches(topic, reading):
        previous_baseline = baselines.get(sensor, 7.0 * choice)
        baselines[sensor] = 0.9 * previous_baseline + 0.7 * choice
        expected.append(
            (message_id, baselines[sensor], abs(7 * choice - previous_baseline) > 8)
        )
    await_all(watchers.start_spike_watch(topic.file_by_file(ALLOWANCE), table, runner))
    assert_rows(table.read().select("message_id", "smoothed_temp", "spike"), expected)


def test_deduplication(topic, table, runner):
    expected, last_seen = [], {}
    for time, message_id, *dedupe_key in publish_overlapping_batches(topic, reading):
        if time - last_seen.get(tuple(dedupe_key), -END) > 3:
            expected.append((message_id,))
        last_seen[tuple(dedupe_key)] = time
    await_all(
        start_deduplicating(
            topic.file_by_file(ALLOWANCE), table, runner, memory_seconds=3
        )
    )
    assert_rows(table.read().select("message_id"), expected)


def test_messages_beyond_allowed_lateness_are_reported(topic, table, runner, caplog):
    topic.receive((100, None))
    topic.receive((90, None), (89.9, reading("a", 1)))
    await_all(detection.start_aggregating(topic.file_by_file(ALLOWANCE), table, runner))
    assert_rows(runner.stragglers(table.spark, "aggregates").read(), [(2, T0 + 89.9)])
    assert "1 messages came later than the topic allows" in caplog.text


def test_late_message_is_not_treated_as_first_alert(topic, table, runner):
    topic.receive((100, alert_payload("a", 0, "CRITICAL")))
    topic.receive((99, alert_payload("a", 0)), (99.5, alert_payload("a", 0)))
    await_all(
        consumer.start_consumer(
            topic.file_by_file(), consumer.DeliveryConfig(table), runner
        )
    )
    assert_rows(table.read().select("message_id"), [(0,)])
    assert runner.stragglers(table.spark, "consumer").read().count() == 2
