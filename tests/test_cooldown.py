"""Test the parallel alert cooldown against a sequential reference implementation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from probewatch.functions.severity import SEVERITIES
from probewatch.operators.cooldown import (
    explain_cooldown,
    get_latest_sent,
    apply_cooldown,
)
from probewatch.operators.triage import with_alert_ids
from probewatch.operators.tuning import fit_cooldowns
from tests.builders import at, make_df
from tests.comparison import as_tuples, assert_rows

SCHEMA = "message_id bigint, sensor_id string, event_time timestamp, severity string"


def apply_cooldown_reference(alerts, cooldown):
    sent_by_sensor = {}
    for message_id, sensor, time, severity in sorted(
        alerts, key=lambda a: (a[2], a[0])
    ):
        sent = sent_by_sensor.setdefault(sensor, [])
        rank = SEVERITIES.index(severity)
        if sent and time - sent[-1][1] <= cooldown and rank <= sent[-1][2]:
            yield message_id, "throttled", sent[-1][0]
            continue
        expired = sent and time - sent[-1][1] > cooldown
        yield message_id, (
            "cooled_down" if expired else "escalated" if sent else "first"
        ), None
        sent.append((message_id, time, rank))


def make_random_alerts(seed):
    rng = random.Random(seed)
    alerts = [
        ("dense", rng.randrange(-4000, 12_000) / 4, rng.choice(SEVERITIES))
        for _ in range(6000)
    ]
    alerts += [("steady", 7.0 * n, "LOW") for n in range(1500)]
    alerts += [
        (
            f"s{rng.randrange(20)}",
            30.0 * rng.randrange(400),
            rng.choices(SEVERITIES, [8, 4, 2, 1])[0],
        )
        for _ in range(3000)
    ]
    rng.shuffle(alerts)
    return [(message_id, *alert) for message_id, alert in enumerate(alerts)]


def test_explain_cooldown_reports_each_decision_type(spark):
    cases = [
        (0, "LOW", "first", None),
        (10, "LOW", "throttled", 0),
        (20, "HIGH", "escalated", None),
        (70, "MEDIUM", "throttled", 20),
        (80, "HIGH", "throttled", 20),
        (81, "LOW", "cooled_down", None),
        (82, "MEDIUM", "escalated", None),
    ]
    rows = [(time, "a", time, severity) for time, severity, *_ in cases] + [
        (5, "A", 5, "CRITICAL")
    ]
    decisions_df = explain_cooldown(make_df(spark, rows, SCHEMA))
    expected = [(time, *outcome) for time, _, *outcome in cases] + [(5, "first", None)]
    assert_rows(
        decisions_df.select("message_id", "decision", "suppressed_by"), expected
    )


@pytest.mark.parametrize(
    ("cooldown", "batch_rows"), [(0, 10_000), (20, 50), (60, 3), (900, 999)]
)
def test_parallel_cooldown_matches_reference(spark, configure, cooldown, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    alerts = make_random_alerts(cooldown)
    decisions_df = explain_cooldown(
        make_df(spark, alerts, SCHEMA), cooldown_seconds=cooldown
    )
    assert_rows(
        decisions_df.select("message_id", "decision", "suppressed_by"),
        apply_cooldown_reference(alerts, cooldown),
    )


def test_cooldown_resumes_from_last_sent_state(spark):
    rows = make_random_alerts(7)
    alerts_df = make_df(spark, rows, SCHEMA)
    in_first_batch = F.col("event_time") < at(1234)
    first_df = apply_cooldown(alerts_df.filter(in_first_batch))
    second_df = apply_cooldown(
        alerts_df.filter(~in_first_batch), last_sent=get_latest_sent(first_df)
    )
    expected = [
        row[:2] for row in apply_cooldown_reference(rows, 60) if row[1] != "throttled"
    ]
    assert_rows(first_df.union(second_df).select("message_id", "decision"), expected)


def test_fitted_cooldown_keeps_worst_case_sensor_within_budget(spark):
    rows = [
        (4 * t + n, "a", t, s)
        for t in range(0, 20_000, 5)
        for n, s in enumerate(SEVERITIES)
    ]
    alerts_df = make_df(spark, rows, SCHEMA).withColumnRenamed(
        "event_time", "arrived_at"
    )
    assert_rows(
        fit_cooldowns(alerts_df).select("cooldown_seconds", "peak_hour_sent"),
        [(1920, 8)],
    )
    with pytest.raises(ValueError, match="budget"):
        fit_cooldowns(alerts_df, hourly_budget=3)


def test_new_alert_ids_are_unique_and_increasing_per_sensor(spark):
    alerts_df = with_alert_ids(
        make_df(spark, make_random_alerts(1), SCHEMA), ["message_id"], after=500
    )
    rows = as_tuples(alerts_df.select("sensor_id", "message_id", "alert_id"))
    ids = {alert_id for *_, alert_id in rows}
    assert len(ids) == len(rows)
    assert min(ids) > 500
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], row[2]))
