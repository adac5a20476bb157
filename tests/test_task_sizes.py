"""Task count, not task size, must grow with input volume. All readings are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from probewatch.models.sequences import summarise_stretches
from probewatch.operators import health
from probewatch.operators.baselines import detect_robust, detect_rolling
from probewatch.operators.skew import (
    SKEW_THRESHOLD_SETTING,
    TASK_ROWS_SETTING,
    apply_within_groups,
)
from probewatch.operators.spike_trials import run_spike_backtest
from probewatch.operators.tuning import sweep_window_sizes
from tests.builders import readings
from tests.comparison import as_tuples, assert_rows

TASK_ROWS = 250


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_fixed_shuffle_tasks(df):
    """Return the total task count of the shuffles that AQE cannot coalesce."""
    return sum(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)))
    )


def get_fixed_shuffle_partition_counts(df):
    """Return the partition count of each shuffle that AQE cannot coalesce, in execution order."""
    return [
        int(n)
        for n in reversed(
            re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
        )
    ]


def make_fleet_readings(spark, num_sensors, each=50, millis=7_000):
    """Generate evenly spaced readings per sensor, changing temperature every twelve readings."""
    reading_index = F.col("id") % each
    return spark.range(num_sensors * each).select(
        F.timestamp_millis(reading_index * millis).alias("event_time"),
        F.floor(F.col("id") / each).cast("string").alias("sensor_id"),
        F.sin(F.floor(reading_index / 12)).alias("temperature"),
        F.lit(40.0).alias("humidity"),
    )


@pytest.fixture
def assert_small_tasks(configure):
    """Check that an operator uses one task per ``TASK_ROWS`` rows without changing its results."""

    def check(operator, *input_dfs):
        expected = [as_tuples(operator(df)) for df in input_dfs]
        configure(SKEW_THRESHOLD_SETTING, 200)
        configure(TASK_ROWS_SETTING, TASK_ROWS)
        for df, expected_rows in zip(input_dfs, expected):
            result = operator(df)
            assert count_fixed_shuffle_tasks(result) == df.count() / TASK_ROWS
            assert expected_rows
            assert_rows(result, expected_rows)

    return check


def test_stuck_runs_scale_with_sensor_count(spark, assert_small_tasks):
    assert_small_tasks(
        health.stuck_runs,
        make_fleet_readings(spark, 20),
        make_fleet_readings(spark, 60),
    )


def test_stuck_runs_split_skewed_hour_across_tasks(spark, assert_small_tasks):
    assert_small_tasks(
        health.stuck_runs, make_fleet_readings(spark, 1, each=2_000, millis=700)
    )


def test_rolling_scores_scale_with_sensor_count(spark, assert_small_tasks):
    assert_small_tasks(
        detect_rolling, make_fleet_readings(spark, 20), make_fleet_readings(spark, 60)
    )


def test_rolling_scores_sort_each_reading_once(spark):
    plan = get_physical_plan(detect_rolling(make_fleet_readings(spark, 2)))
    assert (plan.count("Sort ["), plan.count("Generate ")) == (1, 1)


def test_outlier_outside_rolling_window_does_not_affect_stats(spark, small_pieces):
    constant_rows = [("a", second, 0.1) for second in range(1, 31)]
    df = readings(
        spark, [("a", 0, 1e300), *constant_rows, ("a", 31, 0.4), ("a", 32, 0.7)]
    )
    alerts = detect_rolling(df).filter("temperature > 0.1")
    assert_rows(
        alerts.select("temperature", "reading_count", "mean", "stddev", "low", "high"),
        [(0.7, 30, 0.11, 0.003**0.5, 0.1, 0.4)],
    )


def test_stretch_summary_scales_with_sensor_count(spark, assert_small_tasks):
    assert_small_tasks(
        summarise_stretches,
        make_fleet_readings(spark, 20),
        make_fleet_readings(spark, 60),
    )


def test_stretch_summary_splits_large_tasks_before_wide_shuffle(spark, configure):
    df = make_fleet_readings(spark, 48)
    expected = as_tuples(summarise_stretches(df))
    configure(SKEW_THRESHOLD_SETTING, 200)
    configure(TASK_ROWS_SETTING, 10)
    result = summarise_stretches(df)
    assert get_fixed_shuffle_partition_counts(result) == [200, 240]
    assert_rows(result, expected)


@pytest.mark.parametrize(("tasks", "shuffles"), [(2, [200, 240]), (120, [240])])
def test_wide_shuffle_preserves_rows_and_splits_only_large_tasks(
    spark, configure, tasks, shuffles
):
    configure(SKEW_THRESHOLD_SETTING, 200)
    configure(TASK_ROWS_SETTING, 10)
    nullable_skewed_key = F.expr("IF(id % 5 = 0, -1, NULLIF(id DIV 10, 0)) AS key")
    input_df = spark.range(3_000, numPartitions=tasks).select(nullable_skewed_key)
    counts = apply_within_groups(
        input_df, ["key"], lambda df: df.groupBy("key").count()
    )
    assert get_fixed_shuffle_partition_counts(counts) == shuffles
    assert_rows(counts, [(None, 8), (-1, 600), *((key, 8) for key in range(1, 300))])


def test_health_report_scales_with_sensor_count(spark, assert_small_tasks):
    assert_small_tasks(
        health.health_report,
        make_fleet_readings(spark, 20),
        make_fleet_readings(spark, 60),
    )


def test_health_report_splits_skewed_hour_across_tasks(spark, assert_small_tasks):
    assert_small_tasks(
        health.health_report, make_fleet_readings(spark, 1, each=2_000, millis=700)
    )


@pytest.mark.parametrize("sizes", [(10, 30, 60, 300), range(40, 60)])
def test_window_sweep_scales_with_sensor_count(spark, assert_small_tasks, sizes):
    input_dfs = make_fleet_readings(spark, 20), make_fleet_readings(spark, 60)
    assert_small_tasks(lambda df: sweep_window_sizes(df, sizes), *input_dfs)


def test_robust_scores_scale_with_sensor_count(spark, assert_small_tasks):
    input_dfs = make_fleet_readings(spark, 20), make_fleet_readings(spark, 60)
    assert_small_tasks(lambda df: detect_robust(df, threshold=0.5), *input_dfs)


def test_backtest_counts_each_flagged_slot_once_without_rehashing(spark):
    time_spanning_epoch = F.col("event_time") - F.expr("INTERVAL 70 SECONDS")
    input_df = make_fleet_readings(spark, 2, each=280, millis=500).withColumn(
        "event_time", time_spanning_epoch
    )
    detectors = {
        "all": lambda df: df,
        "early": lambda df: df.filter(F.unix_micros("event_time") < 0),
        "none": lambda df: df.limit(0),
    }
    result = run_spike_backtest(input_df, detectors, 1)
    assert "md5" not in result._jdf.queryExecution().optimizedPlan().toString()
    assert_rows(
        result,
        [
            (1, "all", 280, 280, 280, 1.0, 1.0),
            (1, "early", 280, 140, 140, 1.0, 0.5),
            (1, "none", 280, 0, 0, None, 0.0),
        ],
    )
