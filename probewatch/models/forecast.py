"""Forecasting of a sensor's next window mean from its last few windows.

One linear model is shared by all sensors. Its features are differences from the sensor's latest
level, so it applies across temperature ranges. It is fitted by least absolute deviations, because
spikes and error codes would dominate a squared-error loss.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.functions.columns import finite_or_null
from probewatch.functions.times import floor_time, seconds_between
from probewatch.operators.scoring import filter_usable_readings
from probewatch.operators.series import WINDOW_SECONDS, series_window_spec
from probewatch.sources.scratch import stage

_HISTORY_WINDOWS = 5
_LAG_FEATURES = [f"step_{lag}" for lag in range(2, _HISTORY_WINDOWS + 1)]
# Weights are initialised from an exponential smoothing prior, which is kept without training data.
_PRIOR_DECAY = 0.7
_IRLS_ITERATIONS = 4
_MIN_RESIDUAL = 0.05
_WEIGHT_DECIMALS = 6


def forecast_windows(
    readings: DataFrame, train_until: datetime, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Train on windows that end by ``train_until`` and forecast those that start at or after it.

    A window is forecast only if the preceding window has readings. Each row has ``previous_mean``,
    the actual ``mean_temp``, and a ``forecast_temp`` computed from earlier windows only.
    """
    examples = stage(_build_examples(readings, window_seconds))
    seconds_to_cutoff = seconds_between("window_start", F.lit(train_until))
    weights = _fit_irls(examples.filter(seconds_to_cutoff >= window_seconds))
    forecast = F.coalesce(finite_or_null(_prediction(weights)), "previous_mean")
    return examples.filter(seconds_to_cutoff <= 0).select(
        "sensor_id",
        "window_start",
        "previous_mean",
        "mean_temp",
        forecast.alias("forecast_temp"),
    )


def _build_examples(readings: DataFrame, window_seconds: int) -> DataFrame:
    """Build per-window examples with the previous ``level`` and lag features relative to it.

    A level is a window's trimmed mean, excluding its minimum and maximum so that a spike does not
    affect later forecasts.
    """
    count, mean = F.count("*"), F.avg("temperature")
    trimmed_sum = F.sum("temperature") - F.min("temperature") - F.max("temperature")
    windows = (
        filter_usable_readings(readings)
        .groupBy(
            "sensor_id", floor_time("event_time", window_seconds).alias("window_start")
        )
        .agg(
            mean.alias("mean_temp"),
            F.when(count > 2, trimmed_sum / (count - 2))
            .otherwise(mean)
            .alias("trimmed"),
        )
    )

    def lagged(name: str, lag: int) -> Column:
        return F.lag(name, lag).over(series_window_spec())

    def age(lag: int) -> Column:
        return (
            seconds_between(lagged("window_start", lag), "window_start")
            / window_seconds
        )

    lag_features = [
        F.when(
            age(lag) <= 2 * _HISTORY_WINDOWS,
            lagged("trimmed", lag) - lagged("trimmed", 1),
        )
        .otherwise(0.0)
        .alias(name)
        for lag, name in enumerate(_LAG_FEATURES, start=2)
    ]
    examples = windows.select(
        "sensor_id",
        "window_start",
        "mean_temp",
        F.when(age(1) == 1, lagged("mean_temp", 1)).alias("previous_mean"),
        lagged("trimmed", 1).alias("level"),
        *lag_features,
    )
    return examples.filter(F.col("previous_mean").isNotNull())


def _prediction(weights: np.ndarray) -> Column:
    return sum(
        (F.col(name) * w for name, w in zip(_LAG_FEATURES, weights.tolist())),
        F.col("level"),
    )


def _fit_irls(examples: DataFrame) -> np.ndarray:
    """Fit by iteratively reweighted least squares. Each pass aggregates the normal equations."""
    decays = _PRIOR_DECAY ** np.arange(_HISTORY_WINDOWS)
    weights = prior = decays[1:] / decays.sum()
    terms = [*map(F.col, _LAG_FEATURES), F.col("mean_temp") - F.col("level")]
    sums = [
        F.sum(F.col("trust") * F.col(name) * term)
        for name in _LAG_FEATURES
        for term in terms
    ]
    for _ in range(_IRLS_ITERATIONS):
        residual = F.greatest(
            F.abs(F.col("mean_temp") - _prediction(weights)), F.lit(_MIN_RESIDUAL)
        )
        totals = examples.withColumn("trust", 1 / residual).agg(*sums).first()
        equations = np.array(totals, float).reshape(len(_LAG_FEATURES), -1)
        if not np.isfinite(equations).all():
            break
        regularised = equations + np.column_stack([np.eye(len(_LAG_FEATURES)), prior])
        solution = np.linalg.lstsq(regularised[:, :-1], regularised[:, -1])[0]
        weights = solution.round(_WEIGHT_DECIMALS)
    return weights
