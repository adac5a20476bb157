"""Skewed keys must not change results or overload a single task, and plans must stay efficient."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from probewatch.operators.quantiles import exact_quantiles, global_quantiles
from probewatch.operators.scoring import detect
from probewatch.operators.skew import (
    apply_by_group_size,
    running_max,
    running_sum,
    top_k,
    with_running_aggregates,
)
from probewatch.operators.smoothing import smooth_readings
from probewatch.plans import alerting, dashboard, detection
from tests.builders import make_df
from tests.comparison import assert_rows

SCHEMA = "key string, turn int, value double"
RNG = random.Random(3)
GROUPS = {
    key: [float(RNG.randrange(40)) for _ in range(size)]
    for key, size in (("hot", 300), (None, 50), ("pair", 2), ("", 1))
}


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        [(k, n, v) for k, group in GROUPS.items() for n, v in enumerate(group)],
        SCHEMA,
    )


@pytest.fixture
def final_plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def test_running_aggregates(rows, either_group_size):
    result = with_running_aggregates(
        rows,
        ["key"],
        ["turn"],
        total=running_sum("value"),
        before=running_max("total", False),
    )
    expected = [
        (key, i, total, total - group[i] if i else None)
        for key, group in GROUPS.items()
        for i, total in enumerate(itertools.accumulate(group))
    ]
    assert_rows(result.drop("value"), expected)


@pytest.mark.parametrize("k", [0, 3, 5000])
def test_top_k(rows, either_group_size, k):
    expected = [
        (key, len(group) - rank, rank)
        for key, group in GROUPS.items()
        for rank in range(1, min(k, len(group)) + 1)
    ]
    assert_rows(
        top_k(rows, ["key"], [F.desc("turn")], k, "place").drop("value"), expected
    )


def test_exact_quantiles(rows, either_group_size):
    probs = [0.0, 0.31, 0.5, 0.95, 1.0]
    actual = dict(exact_quantiles(rows, ["key"], "value", probs).collect())
    assert actual == {
        k: pytest.approx(list(np.quantile(g, probs))) for k, g in GROUPS.items()
    }
    assert global_quantiles(rows.limit(0), "value", probs) is None


def test_sampling_detects_skewed_key(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    input_df = spark.range(3_000_000).select(key.alias("key"))
    skewed_df = apply_by_group_size(
        input_df, ["key"], lambda df: df.limit(0), lambda df: df
    )
    assert_rows(skewed_df.groupBy("key").count(), [(-1, 1_000_000)])


def test_partitioned_smoothing_matches_sequential_result(spark, small_pieces):
    rows = [
        (k or "b", n // 3, n, v) for k in ("hot", None) for n, v in enumerate(GROUPS[k])
    ]
    schema = (
        "sensor_id string, arrived_at timestamp, message_id bigint, temperature double"
    )
    ewma = {"b": 100.0, "idle": 1.0}
    initial_df = make_df(spark, ewma.items(), "sensor_id string, smoothed_temp double")
    result, baselines = smooth_readings(
        make_df(spark, rows, schema), initial_df, weight=0.01
    )
    expected = []
    for sensor, _, message_id, value in rows:
        previous = ewma.get(sensor, value)
        ewma[sensor] = 0.01 * value + 0.99 * previous
        expected.append(
            (message_id, sensor, value, ewma[sensor], abs(value - previous) > 8)
        )
    assert_rows(result, expected)
    assert_rows(baselines, ewma.items())


def test_skewed_window_is_split_across_tasks(spark, configure, final_plan):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_id = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    df = spark.range(0, 150_000, numPartitions=8).select(
        (skewed_id % 500).cast("string").alias("sensor_id"),
        F.timestamp_seconds(skewed_id % 9001).alias("event_time"),
        F.sin("id").alias("temperature"),
    )
    assert "ShuffledHashJoin(skew=true)" in final_plan(
        detect(df).groupBy("severity").count()
    )


def test_detection_prunes_scans_and_avoids_sort_and_broadcast(
    spark, data_root, final_plan
):
    plan = final_plan(detection.detect_alerts(spark, f"{data_root}/sf0.001"))
    assert "IsNotNull(sensor_id)" in plan
    assert not any(term in plan for term in ("humidity", "Sort", "Broadcast"))


def test_pagination_uses_top_k_and_predicate_pushdown(spark, data_root, final_plan):
    plan = final_plan(dashboard.critical_alert_page(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject(limit=20" in plan
    assert "EqualTo(severity,CRITICAL)" in plan


def test_payloads_are_parsed_and_scored_once(spark, data_root, final_plan):
    plan = final_plan(alerting.gate_alerts(spark, f"{data_root}/sf0.001"))
    assert (plan.count("read_json_keys("), plan.count("forest_score(")) == (1, 1)


def test_cooldown_computes_input_once(spark, data_root, final_plan):
    plan = final_plan(alerting.replay_alert_history(spark, f"{data_root}/sf0.001"))
    assert plan.count("forest_score(") == 1
