"""Estimates against exact figures."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from probewatch.functions.times import HOUR, floor_time, seconds_between
from probewatch.operators import sketches
from probewatch.operators.scoring import (
    DetectionRules,
    score_usable_readings,
    filter_usable_readings,
)
from probewatch.plans import fleet, tuning
from probewatch.plans.inputs import (
    read_candidate_alerts,
    read_stored_readings,
    read_topic_readings,
)
from tests.builders import T0, readings
from tests.comparison import assert_rows


def assert_near_quantile(estimate, values, fraction, rank_error):
    values = np.sort(values)
    first, last = np.searchsorted(values, [estimate - 1e-9, estimate + 1e-9])
    slack = rank_error * len(values) + 1
    assert first < last
    assert first + 1 - slack <= fraction * len(values) <= last + slack


def test_temperature_bands(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = (
        filter_usable_readings(read_stored_readings(spark, data_dir))
        .groupBy("sensor_id", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(F.collect_list("temperature").alias("all"))
    )
    bands = fleet.approx_temperature_bands(spark, data_dir)
    for row in bands.join(exact, ["sensor_id", "hour_start"], "full").collect():
        assert row["reading_count"] == len(row["all"])
        for name, fraction in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_near_quantile(row[name], row["all"], fraction, 0.01)


def test_alert_delays(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = (
        read_candidate_alerts(spark, data_dir)
        .groupBy(floor_time("arrived_at", HOUR).alias("hour_start"), "severity")
        .agg(F.collect_list(seconds_between("event_time", "arrived_at")).alias("all"))
    )
    delays = fleet.approx_alert_delay(spark, data_dir)
    for row in delays.join(exact, ["hour_start", "severity"], "full").collect():
        assert (row["alert_count"], row["max_delay"]) == (
            len(row["all"]),
            max(row["all"]),
        )
        for percent in (50, 95, 99):
            assert_near_quantile(
                row[f"p{percent}_delay"], row["all"], percent / 100, 0.001
            )


def test_severity_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = score_usable_readings(
        read_stored_readings(spark, data_dir),
        DetectionRules(score_boundary_twice=False),
    )
    sizes = scored.select(F.abs("z_score")).toArrow()[0].to_numpy()
    bounds = tuning.approx_severity_bounds(spark, data_dir).collect()
    assert [row["reading_count"] for row in bounds] == [len(sizes)] * 4
    for row in bounds:
        assert_near_quantile(row["z_bound"], sizes, row["target_quantile"], 0.0002)


def test_few_active_sensors_are_counted_exactly(spark):
    rows = readings(
        spark, [("", 0, None), ("a", 59, 1.0), ("a", 60, 1.0), (None, 0, 1.0)]
    )
    assert_rows(
        sketches.active_sensors(rows),
        [
            ("minute", T0, 2, 2),
            ("minute", T0 + 60, 1, 1),
            ("hour", T0, 3, 2),
            ("day", T0, 3, 2),
        ],
    )


def test_many_active_sensors_are_estimated_whatever_the_repeats(spark):
    rows = spark.range(200_000).select(
        F.col("id").cast("string").alias("sensor_id"),
        F.timestamp_seconds(F.col("id") % 120).alias("event_time"),
    )
    once = sorted(sketches.active_sensors(rows).collect())
    twice = sorted(sketches.active_sensors(rows.union(rows).repartition(3)).collect())
    assert [row["active_sensors"] for row in once] == [
        row["active_sensors"] for row in twice
    ]
    assert all(abs(row["active_sensors"] / row["row_count"] - 1) < 0.03 for row in once)


def test_flooding_sensors_of_the_sample_topic(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    counts = dict(
        read_topic_readings(spark, data_dir)
        .groupBy("sensor_id")
        .count()
        .dropna()
        .collect()
    )
    total = sum(counts.values())
    found = {
        row["sensor_id"]
        for row in fleet.approx_flooding_sensors(spark, data_dir).collect()
    }
    assert {sensor for sensor, count in counts.items() if count > 0.01 * total} <= found
    assert all(counts[sensor] >= 0.009 * total for sensor in found)


def test_floods_stand_out_among_more_sensors_than_the_sketch_tracks(spark):
    place = F.col("id") % 1000
    sensor = (
        F.when(place < 300, "").when(place < 311, "over").when(place < 319, "under")
    )
    rows = spark.range(400_000).select(
        sensor.otherwise(F.col("id").cast("string")).alias("sensor_id")
    )
    found = sorted(sketches.find_heavy_hitter_sensors(rows).collect())
    assert [(row[0], row[2]) for row in found] == [("", 400_000), ("over", 400_000)]
    assert np.allclose([row[1] for row in found], [120_000, 4_400], rtol=0, atol=200)
    assert sketches.find_heavy_hitter_sensors(
        rows.filter("sensor_id = 'nobody'")
    ).isEmpty()
