"""Window statistics, z-scores and the other baselines, on cases worked out by hand."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from probewatch.functions.moments import merge_moments, aggregate_moments
from probewatch.functions.severity import classify_severity
from probewatch.operators.baselines import clip_baselines, detect_robust, detect_rolling
from probewatch.operators.health import stuck_runs
from probewatch.operators.scoring import (
    DetectionRules,
    detect,
    score,
    compute_window_statistics,
)
from probewatch.operators.series import build_chart_series
from tests.builders import T0, make_df, readings
from tests.comparison import assert_rows

TWO_WINDOWS = [
    ("a", 0, 20.0),
    ("a", 10, 22.0),
    ("a", 20, 24.0),
    ("a", 30, 30.0),
    ("a", 40, 26.0),
]
SQRT_HALF = math.sqrt(0.5)


def test_a_boundary_reading_is_scored_by_both_windows(spark):
    assert_rows(
        score(readings(spark, TWO_WINDOWS)).select(
            "event_time", "window_start", "z_score", "severity"
        ),
        [
            (T0, T0, -1.0, "MEDIUM"),
            (T0 + 10, T0, 0.0, "NORMAL"),
            (T0 + 20, T0, 1.0, "MEDIUM"),
            (T0 + 30, T0, 4.0, "CRITICAL"),
            (T0 + 30, T0 + 30, SQRT_HALF, "LOW"),
            (T0 + 40, T0 + 30, -SQRT_HALF, "LOW"),
        ],
    )


def test_the_second_score_can_be_turned_off(spark):
    alerts = detect(
        readings(spark, TWO_WINDOWS), DetectionRules(score_boundary_twice=False)
    )
    assert_rows(
        alerts.select("severity"), [("MEDIUM",), ("MEDIUM",), ("LOW",), ("LOW",)]
    )


def test_windows_without_spread(spark):
    rows = [("stuck", n % 30, 0.1) for n in range(1001)] + [
        ("lone", 5, 7.0),
        ("void", 5, math.nan),
    ]
    assert sorted(
        compute_window_statistics(readings(spark, rows).repartition(7))
        .select("sensor_id", "reading_count", "mean", "stddev")
        .collect()
    ) == [("lone", 1, 7.0, None), ("stuck", 1001, 0.1, 0.0), ("void", 0, None, None)]
    assert detect(readings(spark, rows)).isEmpty()


def test_a_score_must_exceed_a_bound_by_more_than_rounding(spark):
    cases = [(0.5, "NORMAL"), (-0.8, "LOW"), (1.2, "MEDIUM"), (1.5 + 1e-12, "HIGH")]
    cases += [(-1.51, "CRITICAL"), (None, "NORMAL"), (math.nan, "NORMAL")]
    assert_rows(
        make_df(spark, cases, "z double, wanted string").select(
            "z", classify_severity("z")
        ),
        cases,
    )


def test_settings_are_checked(spark):
    with pytest.raises(ValueError, match="rising"):
        classify_severity("z", (2, 1, 3, 4))
    with pytest.raises(ValueError, match="positive"):
        DetectionRules(window_seconds=0)


def test_merged_moments_stay_precise_far_from_zero(spark):
    dice = random.Random(1)
    rows = [(dice.randrange(9) // 2, 1e5 + dice.random() / 100) for _ in range(200)]
    parts = (
        make_df(spark, rows, "part int, value double")
        .groupBy("part")
        .agg(*aggregate_moments("value"))
    )
    merged = parts.agg(*merge_moments()).first()
    assert merged["stddev"] == pytest.approx(
        statistics.stdev(v for _, v in rows), rel=1e-7
    )


def test_rolling_baseline_holds_only_the_preceding_half_minute(spark):
    rows = [("a", -31, 99.0), ("a", -30, 20.0), ("a", -1, 22.0), ("a", -1, 24.0)]
    alerts = detect_rolling(readings(spark, [*rows, ("a", 0, 26.0), ("a", 0, 22.0)]))
    assert_rows(
        alerts.filter("temperature = 26").select(
            "reading_count", "z_score", "severity"
        ),
        [(3, 2.0, "CRITICAL")],
    )


def test_a_spike_cannot_hide_from_the_median(spark, either_group_size):
    rows = [
        ("a", n, value) for n, value in enumerate([20.0, 21.0, 22.0, 23.0, 24.0, 85.0])
    ]
    rows += [("flat", n, value) for n, value in enumerate([5.0, 5.0, 5.0, 5.0, 85.0])]
    expected = ("a", T0 + 5, 85.0, 22.5, 1.5, 0.6745 * 62.5 / 1.5)
    assert_rows(detect_robust(readings(spark, rows)), [expected])


def test_clipping_goes_on_until_nothing_is_removed(spark, either_group_size):
    rows = [("a", None, value) for value in [0.1] * 30 + [1.0, 100.0, 1e4]] + [
        ("b", 0, 3.0)
    ]
    assert sorted(clip_baselines(readings(spark, rows)).collect()) == [
        ("a", 3, 30, 3, 0.1, 0.0),
        ("b", 0, 1, 0, 3.0, None),
    ]


def test_runs_continue_across_hours_but_not_across_another_value(spark):
    spread_out = [("a", 1500 * n, 7.0) for n in range(10)]
    broken = [("b", 3595 + n, 7.0) for n in range(12)] + [("b", 3599, 8.0)]
    runs = stuck_runs(readings(spark, spread_out * 2 + broken + [("a", 0, 6.0)]))
    assert_rows(runs, [("a", T0, T0 + 13_500, 7.0, 10)])


def test_chart_of_one_sensor(spark):
    rows = readings(
        spark, [("", 0, 1.0), ("", 31, 2.0), ("", 95, 3.0), ("other", 0, 9.0)]
    )
    assert_rows(
        build_chart_series(rows, sensor_id=""),
        [("", T0, 1, 1, 1.0), ("", T0 + 30, 2, 1, 2.0), ("", T0 + 90, 3, 2, 3.0)],
    )
