"""Detection of anomalous time segments with per-sensor autoregressive models.

Each sensor gets an AR(2) model of its temperature differences, fitted from a single aggregation of
their covariances. A segment (``stretch`` in column names) is anomalous if its prediction error is
much higher than usual, as with bursts and oscillations, or much lower, as with a stuck value.
Either can happen without any single reading being an outlier in its window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.columns import is_finite
from probewatch.functions.times import add_seconds, floor_time
from probewatch.operators.scoring import filter_usable_readings
from probewatch.operators.skew import join_summary, apply_within_groups
from probewatch.sources.scratch import stage

SEGMENT_SECONDS = 300

_LAGS = range(3)
_LAG_PRODUCT_COLUMNS = {
    (i, j): f"product_{i}{j}" for i in _LAGS for j in _LAGS if i <= j
}
# Sensor resolution in degrees. Errors below this are indistinguishable.
_RESOLUTION = 0.01
# Lower bound on the spread of a sensor's log errors.
_MIN_SPREAD = 0.1
_NORMAL_IQR = 1.349
# Sampling variances that cover the lower and upper tails of the log of a single normal error.
_LOW_BY_CHANCE, _HIGH_BY_CHANCE = 2.0, 0.25


def summarise_stretches(
    readings: DataFrame, stretch_seconds: int = SEGMENT_SECONDS
) -> DataFrame:
    """Compute the mean products of temperature differences at lags 0-2, per sensor and segment.

    These six statistics are sufficient for fitting and scoring, so readings are scanned only once.
    Every segment with a reading gets a row. Lags carry over from the preceding segments, so only
    a sensor's first three readings are excluded from ``steps``.
    """
    keys = ["sensor_id", "stretch_start"]
    max_lag = len(_LAGS)
    segment_window = Window.partitionBy(*keys).orderBy("event_time")
    products = _lag_products(
        [F.lag("temperature", n).over(segment_window) for n in range(max_lag + 1)]
    )

    def collect_boundary_values(name: str) -> Column:
        reading = F.when(F.col(name), F.struct("event_time", "temperature"))
        return F.sort_array(F.collect_list(reading))["temperature"].alias(name)

    def aggregate_segments(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*keys, "event_time")
            .agg(F.avg("temperature").alias("temperature"))
            .withColumn(
                "head", F.lag("temperature", max_lag).over(segment_window).isNull()
            )
            .withColumn(
                "tail", F.lead("temperature", max_lag).over(segment_window).isNull()
            )
            .withColumns(products)
            .groupBy(*keys)
            .agg(
                F.count_if(~F.col("head")).alias("steps"),
                *(
                    F.sum(F.when(~F.col("head"), F.col(name))).alias(name)
                    for name in products
                ),
                *map(collect_boundary_values, ("head", "tail")),
            )
        )

    def average_with_boundary_steps(name: str) -> Column:
        def add_product(acc: Column, index: Column) -> Column:
            return (
                acc
                + _lag_products(
                    [F.col("joint")[index - n] for n in range(max_lag + 1)]
                )[name]
            )

        total = F.aggregate("openings", F.zeroifnull(name), add_product)
        return F.try_divide(total, "steps").alias(name)

    start = floor_time("event_time", stretch_seconds)
    lookback = (
        Window.partitionBy("sensor_id")
        .orderBy("stretch_start")
        .rowsBetween(-max_lag, -1)
    )
    head_indices = F.transform(
        "head", lambda _, i: F.size("joint") - F.size("head") + i
    )
    return (
        apply_within_groups(
            filter_usable_readings(readings).withColumn("stretch_start", start),
            keys,
            aggregate_segments,
        )
        .withColumn(
            "joint", F.concat(F.flatten(F.collect_list("tail").over(lookback)), "head")
        )
        .withColumn("openings", F.filter(head_indices, lambda i: i >= max_lag))
        .withColumn("steps", F.col("steps") + F.size("openings"))
        .select(*keys, "steps", *map(average_with_boundary_steps, products))
        .withColumn("stretch_end", add_seconds("stretch_start", stretch_seconds))
    )


def fit_sequence_models(segments: DataFrame, min_segments: int = 5) -> DataFrame:
    """Fit two AR weights, ``usual_error`` and ``spread`` for each sensor with enough segments.

    Each step is normalised by its segment's energy, and errors are summarised by quartiles, so
    anomalies in the training data cannot dominate the baseline.
    """
    energy = (
        sum(F.col(_LAG_PRODUCT_COLUMNS[lag, lag]) for lag in _LAGS) + _RESOLUTION**2
    )
    segments = segments.filter(is_finite(energy))
    scale = F.col("steps") / energy
    cov = {
        pair: F.sum(F.col(name) * scale) / F.sum("steps")
        for pair, name in _LAG_PRODUCT_COLUMNS.items()
    }
    # The small constant keeps the equations solvable for a sensor that never changes.
    determinant = cov[1, 1] * cov[2, 2] - cov[1, 2] ** 2 + 1e-6
    weights = segments.groupBy("sensor_id").agg(
        F.count("*").alias("training_stretches"),
        ((cov[0, 1] * cov[2, 2] - cov[0, 2] * cov[1, 2]) / determinant).alias(
            "weight_1"
        ),
        ((cov[0, 2] * cov[1, 1] - cov[0, 1] * cov[1, 2]) / determinant).alias(
            "weight_2"
        ),
    )
    fitted = weights.filter(F.col("training_stretches") >= min_segments)
    quartiles = F.percentile_approx(_prediction_rmse(), [0.25, 0.5, 0.75])
    observed_spread = F.log(quartiles[2] / quartiles[0]) / _NORMAL_IQR
    # Subtract the sampling variance due to low step counts; scoring accounts for it per tail.
    intrinsic_variance = observed_spread**2 - F.avg(1 / F.col("steps"))
    spread = F.sqrt(F.greatest(intrinsic_variance, F.lit(_MIN_SPREAD**2)))
    return (
        join_summary(segments, fitted, ["sensor_id"], "inner")
        .groupBy(*fitted.columns)
        .agg(quartiles[1].alias("usual_error"), spread.alias("spread"))
    )


def score_segments(
    segments: DataFrame, models: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Compute each segment's prediction error in degrees and its two-sided anomaly score.

    The score is the absolute log ratio of the error to ``usual_error``, in units of spread. With
    few steps, all errors can be small by chance, so the spread is widened, mainly for the lower
    tail. Segments with no steps, or whose sensor has no model, get nulls.
    """
    log_ratio = F.log(F.col("prediction_error") / F.col("usual_error"))
    sampling_variance = F.try_divide(
        F.when(log_ratio < 0, _LOW_BY_CHANCE).otherwise(_HIGH_BY_CHANCE), "steps"
    )
    score = F.abs(log_ratio) / F.hypot("spread", F.sqrt(sampling_variance))
    return (
        join_summary(segments, models, ["sensor_id"])
        .withColumn("prediction_error", _prediction_rmse())
        .select(
            "sensor_id",
            "stretch_start",
            "stretch_end",
            "steps",
            "prediction_error",
            "usual_error",
            score.alias("anomaly_score"),
            (score > threshold).alias("anomaly"),
        )
    )


def fit_and_score_segments(readings: DataFrame) -> DataFrame:
    """Fit a model per sensor on the readings, then score the segments of the same readings."""
    segments = stage(summarise_stretches(readings))
    return score_segments(segments, fit_sequence_models(segments))


def _lag_products(lagged_values: list[Column]) -> dict[str, Column]:
    diffs = [lagged_values[lag] - lagged_values[lag + 1] for lag in _LAGS]
    return {name: diffs[i] * diffs[j] for (i, j), name in _LAG_PRODUCT_COLUMNS.items()}


def _prediction_rmse() -> Column:
    """Return the root mean square of ``diff_0 - weight_1 * diff_1 - weight_2 * diff_2``."""
    coefficients = [F.lit(1.0), -F.col("weight_1"), -F.col("weight_2")]
    mse = sum(
        coefficients[i] * coefficients[j] * F.col(name) * (1 if i == j else 2)
        for (i, j), name in _LAG_PRODUCT_COLUMNS.items()
    )
    return F.sqrt(F.abs(mse) + _RESOLUTION**2)
