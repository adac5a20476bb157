"""Parameter sweeps and backtests that evaluate alternative settings on the same data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from probewatch.operators import tuning
from probewatch.operators.scoring import DetectionRules, score_usable_readings
from probewatch.operators.spike_trials import run_spike_backtest, standard_detectors
from probewatch.plans.inputs import (
    read_candidate_alerts,
    load_deployed_model,
    read_stored_alerts,
    read_stored_readings,
    read_topic_readings,
)

THRESHOLDS = (0.5, 0.8, 1.2, 1.5, 2.0, 2.5, 3.0)
WINDOW_SECONDS = (10, 30, 60, 300)
COOLDOWN_SECONDS = (0, 30, 60, 120, 300, 900)
LATENESS_SECONDS = (0, 10, 30, 60, 120, 300, 900)
CONTAMINATIONS = (0.01, 0.02, 0.05, 0.1, 0.2)
SEVERITY_QUANTILES = (0.9, 0.95, 0.99, 0.999)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and alerting sensors for each z-score threshold."""
    return tuning.sweep_thresholds(
        score_usable_readings(read_stored_readings(spark, data_dir)), THRESHOLDS
    )


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity distribution for window sizes from ten seconds to five minutes."""
    return tuning.sweep_window_sizes(
        read_stored_readings(spark, data_dir), WINDOW_SECONDS
    )


def cooldown_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and suppressed alerts per severity for each cooldown."""
    return tuning.sweep_cooldowns(
        read_candidate_alerts(spark, data_dir), COOLDOWN_SECONDS
    )


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and windows lost under each allowed lateness."""
    return tuning.sweep_lateness(read_topic_readings(spark, data_dir), LATENESS_SECONDS)


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deployed model's score cutoff and the alerts passing it per contamination rate."""
    model = load_deployed_model(spark, data_dir)
    stored_alerts = read_stored_alerts(spark, data_dir)
    candidate_alerts = read_candidate_alerts(spark, data_dir)
    return tuning.sweep_contamination(
        stored_alerts, candidate_alerts, model, CONTAMINATIONS
    )


def approx_severity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the z-score thresholds at which 10%, 5%, 1% and 0.1% of readings would alert."""
    scored_readings = score_usable_readings(
        read_stored_readings(spark, data_dir),
        DetectionRules(score_boundary_twice=False),
    )
    return tuning.propose_bounds(scored_readings, SEVERITY_QUANTILES)


def fit_cooldown_to_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double each sensor's cooldown until it sends at most ten notifications in any hour."""
    return tuning.fit_cooldowns(read_candidate_alerts(spark, data_dir))


def injected_spike_backtest(
    spark: SparkSession, data_dir: str, rates: Sequence[int] = (10_000, 100)
) -> DataFrame:
    """Measure precision and recall on injected spikes for each detector and the full pipeline."""
    readings = read_stored_readings(spark, data_dir)
    detectors = standard_detectors(load_deployed_model(spark, data_dir))
    return reduce(
        DataFrame.union,
        (run_spike_backtest(readings, detectors, one_in_n) for one_in_n in rates),
    )
