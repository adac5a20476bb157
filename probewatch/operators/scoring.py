"""Windowed z-scores: each reading's deviation from its sensor's mean in the same time window.

Statistics are partially aggregated before the shuffle and joined back on sensor and window start.
This distributes a high-volume sensor across its windows, and adaptive query execution (AQE) splits
any window that is still too large, so no task has to hold a whole window in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.functions.columns import exceeds, finite_or_null, is_finite
from probewatch.functions.moments import aggregate_moments
from probewatch.functions.severity import (
    SEVERITY_THRESHOLDS,
    NORMAL,
    classify_severity,
    z_score,
)
from probewatch.functions.times import add_seconds, floor_time
from probewatch.operators.skew import join_summary

WINDOW_KEYS = ("sensor_id", "window_start")


@dataclass(frozen=True)
class DetectionRules:
    """Configuration for windowed z-score anomaly detection.

    Attributes:
        measure: The column to analyse.
        window_seconds: Length of the epoch-aligned windows ``[start, end)``.
        lateness_seconds: How long after its end a window still accepts messages from a topic.
        score_boundary_twice: Whether a reading exactly at a window's end is scored against that
            window as well as its own. It is never included in the earlier window's statistics.
        bounds: The ``|z|`` thresholds to exceed for LOW, MEDIUM, HIGH and CRITICAL.
    """

    measure: str = "temperature"
    window_seconds: int = 30
    lateness_seconds: int = 60
    score_boundary_twice: bool = True
    bounds: Sequence[float] = SEVERITY_THRESHOLDS

    def __post_init__(self) -> None:
        if self.window_seconds <= 0 or self.lateness_seconds < 0:
            raise ValueError(
                "Windows need a positive length and a lateness of zero or more"
            )

    def own_window(self) -> Column:
        """Return the ``window_start`` of the window containing the reading."""
        return floor_time("event_time", self.window_seconds).alias("window_start")

    def scoring_window(self) -> Column:
        """Return ``window_start``, with one row per window the reading is scored against."""
        if not self.score_boundary_twice:
            return self.own_window()
        return explode_window_starts("event_time", self.window_seconds).alias(
            "window_start"
        )

    def window_end(self) -> Column:
        """Return the end of the window starting at ``window_start``."""
        return add_seconds("window_start", self.window_seconds).alias("window_end")

    def closing_time(self) -> Column:
        """Return the arrival time at or after which a message is late for its window."""
        return add_seconds("window_start", self.window_seconds + self.lateness_seconds)


DEFAULT_DETECTION_RULES = DetectionRules()


def explode_window_starts(time_col: str, window_seconds: Column | int) -> Column:
    """Explode a timestamp into the starts of the one or two windows with ``start <= time <= end``."""
    start = floor_time(time_col, window_seconds)
    boundary_starts = F.array(start, add_seconds(start, -window_seconds))
    return F.explode(
        F.when(F.col(time_col) == start, boundary_starts).otherwise(F.array(start))
    )


def filter_keyed_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null sensor ID and event time."""
    return readings.filter("sensor_id IS NOT NULL AND event_time IS NOT NULL")


def filter_usable_readings(
    readings: DataFrame, measure: str = "temperature"
) -> DataFrame:
    """Return readings with a sensor ID, an event time and a finite measure."""
    return filter_keyed_readings(readings).filter(is_finite(measure))


def compute_window_statistics(
    readings: DataFrame, rules: DetectionRules = DEFAULT_DETECTION_RULES
) -> DataFrame:
    """Compute ``aggregate_moments`` of the finite measures per sensor and window; the count may be 0."""
    grouped = filter_keyed_readings(readings).groupBy("sensor_id", rules.own_window())
    return grouped.agg(*aggregate_moments(finite_or_null(rules.measure)))


def with_severity(
    df: DataFrame, rules: DetectionRules = DEFAULT_DETECTION_RULES
) -> DataFrame:
    """Add ``z_score`` and ``severity``, computed from the measure, ``mean`` and ``stddev``."""
    scored = df.withColumn("z_score", z_score(rules.measure, "mean", "stddev"))
    return scored.withColumn("severity", classify_severity("z_score", rules.bounds))


def score_against_statistics(
    windowed: DataFrame,
    statistics: DataFrame,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
    join_keys: Sequence[str] = WINDOW_KEYS,
) -> DataFrame:
    """Score readings against the statistics for their assigned ``window_start``.

    A boundary reading is not scored against a window that has no statistics.
    """
    summary = statistics.select(*join_keys, "reading_count", "mean", "stddev")
    return with_severity(join_summary(windowed, summary, join_keys, "inner"), rules)


def score_within_windows(
    windowed: DataFrame, rules: DetectionRules = DEFAULT_DETECTION_RULES
) -> DataFrame:
    """Score usable readings that have a ``window_start`` against the readings inside that window."""
    in_window = windowed.filter(F.col("event_time") < rules.window_end())
    return score_against_statistics(
        windowed, compute_window_statistics(in_window, rules), rules
    )


def score(
    readings: DataFrame, rules: DetectionRules = DEFAULT_DETECTION_RULES
) -> DataFrame:
    """Return every keyed reading with its window statistics, ``z_score`` and ``severity``.

    Non-finite measures are set to null and classified as NORMAL.
    """
    cleaned = filter_keyed_readings(readings).withColumn(
        rules.measure, finite_or_null(rules.measure)
    )
    windowed = cleaned.select("*", rules.scoring_window())
    return score_against_statistics(
        windowed, compute_window_statistics(readings, rules), rules
    )


def score_usable_readings(
    readings: DataFrame, rules: DetectionRules = DEFAULT_DETECTION_RULES
) -> DataFrame:
    """Drop readings without a finite measure, then apply ``score``."""
    return score(filter_usable_readings(readings, rules.measure), rules)


def filter_abnormal_readings(scored: DataFrame) -> DataFrame:
    """Return scored readings whose severity is not NORMAL."""
    return scored.filter(F.col("severity") != NORMAL)


def detect(
    readings: DataFrame, rules: DetectionRules = DEFAULT_DETECTION_RULES
) -> DataFrame:
    """Return candidate alerts. With the default thresholds, most readings qualify."""
    return filter_abnormal_readings(score_usable_readings(readings, rules))


def detect_on_time(
    readings: DataFrame, rules: DetectionRules = DEFAULT_DETECTION_RULES
) -> DataFrame:
    """Detect alerts as the live pipeline does, using only readings that arrive before a window closes."""
    windowed = filter_usable_readings(readings, rules.measure).select(
        "*", rules.scoring_window()
    )
    on_time = windowed.filter(F.col("arrived_at") < rules.closing_time())
    return filter_abnormal_readings(score_within_windows(on_time, rules))


def filter_anomalies_by_threshold(
    scored: DataFrame, threshold: float = 2.0
) -> DataFrame:
    """Return scored readings whose absolute z-score exceeds ``threshold``."""
    return scored.filter(exceeds(F.abs("z_score"), threshold))


def score_late(
    readings: DataFrame, rules: DetectionRules = DEFAULT_DETECTION_RULES
) -> DataFrame:
    """Score late-arriving readings against the on-time readings in the same window.

    ``reading_count`` is the number of on-time readings. If it is 0, score and severity are null.
    """
    windowed = filter_usable_readings(readings, rules.measure).select(
        "*", rules.own_window()
    )
    is_late = F.col("arrived_at") >= rules.closing_time()
    statistics = (
        windowed.filter(~is_late)
        .groupBy(*WINDOW_KEYS)
        .agg(*aggregate_moments(rules.measure))
    )
    scored = with_severity(
        join_summary(windowed.filter(is_late), statistics, WINDOW_KEYS), rules
    )
    has_statistics = F.col("reading_count").isNotNull()
    return scored.withColumns(
        {
            "z_score": F.when(has_statistics, F.col("z_score")),
            "severity": F.when(has_statistics, F.col("severity")),
            "reading_count": F.coalesce("reading_count", F.lit(0)),
        }
    )
