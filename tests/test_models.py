"""Tests for climate clustering, forecasts and sequence models on held-out or synthetic data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from probewatch.models import climates
from probewatch.models.forecast import forecast_windows
from probewatch.models.sequences import (
    fit_sequence_models,
    score_segments,
    summarise_stretches,
    fit_and_score_segments,
)
from probewatch.operators.health import detect_oscillations
from probewatch.plans import modelling
from tests.builders import T0, at, make_df, readings
from tests.comparison import as_tuples, assert_rows

PROFILES_SCHEMA = "sensor_id string, mean_temp double, mean_humidity double"


def assert_good_clusters(clustered):
    pdf = clustered.toArrow().to_pandas()
    points = pdf[["mean_temp", "mean_humidity"]]
    centroids = points.groupby(pdf["cluster_id"]).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert np.allclose(
        centroids.loc[pdf["cluster_id"]], pdf[["centre_temp", "centre_humidity"]]
    )
    scale = points.std().to_numpy()
    squared_distances = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) / scale) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf["cluster_id"]).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.4 * 2 * (len(pdf) - 1)


def test_climate_clustering_on_sample_data(spark, data_root):
    assert_good_clusters(
        modelling.cluster_sensor_profiles(spark, f"{data_root}/sf0.01")
    )


def test_full_data_iterations_recover_from_poor_initial_centroids(spark, monkeypatch):
    monkeypatch.setattr(climates, "_DRAW_PASSES", 0)
    true_centroids = np.repeat(
        [[-18, 60], [4, 85], [21, 40], [30, 70], [65, 15]], 40, axis=0
    )
    points = true_centroids + np.random.default_rng(0).normal(
        0, 2, true_centroids.shape
    )
    profiles = make_df(
        spark, [(str(n), *point) for n, point in enumerate(points)], PROFILES_SCHEMA
    )
    clustered = climates.cluster_profiles(profiles)
    assert_good_clusters(clustered)
    assert_rows(
        climates.cluster_profiles(profiles.repartition(7)), as_tuples(clustered)
    )


def test_finds_small_outlier_cluster_in_large_dataset(spark):
    true_centroids = np.repeat(
        [[-18, 60], [4, 85], [21, 40], [30, 70], [65, 15]], 20_000, axis=0
    )
    points = [
        *(true_centroids + np.random.default_rng(0).normal(0, 2, true_centroids.shape)),
        *[(6553.5, 50.0)] * 10,
    ]
    profiles = make_df(
        spark, [(str(n), *point) for n, point in enumerate(points)], PROFILES_SCHEMA
    )
    assert_good_clusters(climates.cluster_profiles(profiles))


@pytest.mark.parametrize("temperatures", [[], [20.0], [20.0, 4.0, 20.0, 65.0]])
def test_small_input_gets_one_cluster_per_distinct_profile(spark, temperatures):
    profiles = make_df(
        spark, [(str(n), t, 40.0) for n, t in enumerate(temperatures)], PROFILES_SCHEMA
    )
    assert_rows(
        climates.cluster_profiles(profiles).select(
            "cluster_id", "centre_temp", "centre_humidity"
        ),
        [(sorted(set(temperatures)).index(t), t, 40.0) for t in temperatures],
    )


def test_forecast_beats_naive_baseline_on_held_out_hours(spark, data_root):
    forecasts = modelling.forecast_window_mean(spark, f"{data_root}/sf0.01")
    mae_exprs = [
        F.avg(F.abs(F.col(c) - F.col("mean_temp")))
        for c in ("forecast_temp", "previous_mean")
    ]
    model_mae, naive_mae = forecasts.agg(*mae_exprs).first()
    assert model_mae < 0.9 * naive_mae


@pytest.mark.parametrize("train_until", [0, 1500])
def test_forecast_has_no_target_leakage(spark, train_until):
    noise = np.random.default_rng(1).normal(20, 1, 700)

    def run_forecast(last_window_shift):
        rows = [
            ("a", 3 * n, v + last_window_shift * (n >= 690))
            for n, v in enumerate(noise)
        ]
        return forecast_windows(readings(spark, rows), at(train_until)).drop(
            "mean_temp"
        )

    expected = as_tuples(run_forecast(0))
    assert len(expected) == 70 - max(1, train_until // 30)
    assert_rows(run_forecast(50), expected)


def test_detects_injected_anomalies_in_held_out_segments(spark):
    values = np.random.default_rng(2).normal(20, 0.2, (60, 100))
    values[45] += np.sin(np.arange(100) * 1.3)
    values[50] = 20.0
    values[55, 40] += 10
    rows = [("calm", 3 * n, value) for n, value in enumerate(values.ravel())]
    rows += [
        ("noisy", 3 * n, 20 * value)
        for n, value in enumerate(np.tile(values[:30].ravel(), 2))
    ]
    segments = summarise_stretches(readings(spark, rows))
    is_training = F.col("stretch_start") < at(40 * 300)
    scored = score_segments(
        segments.where(~is_training), fit_sequence_models(segments.where(is_training))
    )
    anomalies = scored.where("anomaly").select("sensor_id", "stretch_start")
    assert_rows(anomalies, [("calm", T0 + 300 * n) for n in (45, 50, 55)])


def test_returns_every_segment_and_detects_level_shift_between_segments(spark):
    noise = np.random.default_rng(3).normal(20, 0.2, 3000)
    rows = [("usual", 3 * n, value + 30 * (n >= 2000)) for n, value in enumerate(noise)]
    rows += [("slow", 30 * n, value) for n, value in enumerate(noise[:300])]
    rows += [
        ("rare", 400 * n, value + 30 * (n == 21)) for n, value in enumerate(noise[:22])
    ]
    scored = fit_and_score_segments(readings(spark, [*rows, ("once", 0, 1.0)]))
    assert_rows(
        scored.groupBy("sensor_id").agg(F.count("*"), F.sum("steps")),
        [("usual", 30, 2997), ("slow", 30, 297), ("rare", 22, 19), ("once", 1, 0)],
    )
    anomalies = scored.where("anomaly").select("sensor_id", "stretch_start")
    assert_rows(anomalies, [("usual", T0 + 6000), ("rare", T0 + 8400)])


def test_detects_injected_oscillation_across_hour_boundary(spark):
    values = np.random.default_rng(4).uniform(19, 21, 5000)
    values[1180:1220] = 20 + 1.1 * (-1) ** np.arange(40)
    values[[1179, 1220]] = 20
    oscillations = detect_oscillations(
        readings(spark, [("a", 3 * n, value) for n, value in enumerate(values)])
    )
    assert_rows(oscillations, [("a", T0 + 3540, T0 + 3657, 40, 2.2)])


def test_segment_anomaly_rate_is_low_on_sample_data(spark, data_root):
    scored = modelling.sequence_anomaly_model(spark, f"{data_root}/sf0.01")
    assert 0 < scored.agg(F.avg(F.col("anomaly").cast("int"))).first()[0] < 0.2
