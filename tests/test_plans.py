"""Plans that must stay cheap: linear on a dense sensor, and light on shuffles and Python."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from probewatch import schemas
from probewatch.functions.strict_json import normalize_json_values
from probewatch.operators import tuning
from probewatch.operators.baselines import detect_rolling
from probewatch.operators.incidents import compute_alert_context
from probewatch.operators.page_requests import answer_requests
from probewatch.operators.scoring import DetectionRules, score_usable_readings
from probewatch.plans import sql
from probewatch.plans.tuning import injected_spike_backtest
from probewatch.sources.datasets import read_table
from tests.builders import T0, make_df, readings
from tests.comparison import as_tuples, assert_rows

DENSE_ROWS = 20_000


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def has_only_growing_frames(rows):
    """A growing frame takes in each row once, whereas a sliding one is added up anew for each."""
    plan = get_physical_plan(rows)
    return (
        0
        < plan.count("specifiedwindowframe(")
        == plan.count("Frame, unboundedpreceding")
    )


@pytest.fixture(scope="module")
def dense(spark):
    """Two minutes of one sensor, whose times have fractions of seconds."""
    rng = np.random.default_rng(0)
    micros = np.sort(rng.integers(0, 120_000_000, DENSE_ROWS))
    values = rng.normal(20, 1, DENSE_ROWS)
    return readings(spark, zip("a" * DENSE_ROWS, micros / 1e6, values)), micros, values


def test_rolling_scores_of_a_dense_sensor(dense, either_group_size):
    table, micros, values = dense
    alerts = detect_rolling(table).select("temperature", "reading_count", "z_score")
    found = {value: rest for value, *rest in as_tuples(alerts)}
    assert has_only_growing_frames(alerts)
    for at, value in zip(micros[50::97], values[50::97]):
        past = values[(micros >= at - 30_000_000) & (micros < at)]
        z = (value - past.mean()) / past.std(ddof=1)
        assert found.get(value) == (
            pytest.approx([len(past), z]) if abs(z) > 0.5 else None
        )


def test_the_surroundings_of_dense_alerts(dense):
    table, micros, values = dense
    alerts = table.withColumn("alert_id", F.unix_micros("event_time") - int(T0 * 1e6))
    found = {at: rest for at, *rest in as_tuples(compute_alert_context(alerts, table))}
    assert has_only_growing_frames(compute_alert_context(alerts, table))
    for at in micros[50:-50:97]:
        near = np.abs(micros - at) <= 60_000_000
        before = values[near & (micros < at)]
        after = values[near & (micros > at)]
        expected = [
            len(before),
            before.mean(),
            len(after),
            after.mean(),
            values[near].max(),
        ]
        assert found[at] == pytest.approx(expected)


def test_one_long_page_leaves_the_other_filters_their_early_limit(spark):
    rows = [(n, "ab"[n % 2], 1.0, 1.0, "LOW", n) for n in range(2100)]
    alerts = make_df(spark, rows, schemas.ALERT_SCHEMA)
    calls = make_df(
        spark,
        [(1, 0, None, "a", 1001), (2, 0, None, None, 3)],
        schemas.ALERT_REQUEST_SCHEMA,
    )
    answers = answer_requests(calls, alerts)
    assert "row_number(), 1000, Partial" in get_physical_plan(answers)
    assert_rows(
        answers.groupBy("request_id").agg(F.count("*"), F.min("alert_id")),
        [(1, 1001, 98), (2, 3, 2097)],
    )


def test_a_sweep_of_any_window_sizes_shuffles_each_reading_once(spark):
    table = readings(
        spark, [("a", second, float(second * second % 11)) for second in range(200)]
    )
    swept = tuning.sweep_window_sizes(table, [7, 20, 45])
    above_join, _, below_join = get_physical_plan(swept).partition("ShuffledHashJoin")
    assert "explode([7,20,45])" in above_join
    assert below_join.count("explode([7,20,45])") == 1
    for size in (7, 20, 45):
        alone = (
            score_usable_readings(table, DetectionRules(window_seconds=size))
            .groupBy("severity")
            .count()
        )
        own = swept.filter(F.col("window_seconds") == size).select(
            "severity", "score_count"
        )
        assert_rows(own, as_tuples(alone))


def test_sketches_of_scores_are_merged_in_groups_first(spark):
    scores = spark.range(1, 100_001, numPartitions=40).select(
        F.col("id").alias("z_score")
    )
    bounds = tuning.propose_bounds(scores, [0.9, 0.95, 0.99, 0.999])
    assert "hashpartitioning(merge_group" in get_physical_plan(bounds)
    for _, quantile, count, bound in bounds.collect():
        assert (count, bound) == (100_000, pytest.approx(100_000 * quantile, abs=16))


def test_few_payloads_have_a_shape_of_their_own(spark, data_root):
    messages = read_table(spark, f"{data_root}/sf0.01", "device_messages")
    assert (
        messages.select(normalize_json_values("payload")).distinct().count()
        < 0.1 * messages.count()
    )
