"""Detect sensor faults that z-scores miss: stuck values, oscillation, outages, bad data, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.columns import (
    exceeds,
    is_finite,
    explode_distinct_pair,
    snap_to_zero,
)
from probewatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    seconds_between,
    utc_date,
)
from probewatch.operators.scoring import filter_usable_readings
from probewatch.operators.skew import (
    Transform,
    running_max,
    with_running_aggregates,
    apply_within_groups,
)
from probewatch.sources.scratch import stage

_SENSOR_HOUR_KEYS = ("sensor_id", "hour")


def stuck_runs(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive distinct readings of equal temperature.

    Each sensor's readings are ordered by time, then temperature. Runs are detected per hour, and
    only long runs and those at an hour boundary are kept for merging across hours.
    """
    if min_readings < 2:
        raise ValueError("A run needs at least two readings")
    meets_min_length = F.col("reading_count") >= min_readings
    hourly_runs = _apply_per_sensor_hour(
        filter_usable_readings(readings), _find_hourly_runs
    )
    candidate_runs = hourly_runs.filter(
        meets_min_length | F.col("open_before") | F.col("open_after")
    )
    runs = _merge_adjacent_runs(candidate_runs, "sensor_id").filter(meets_min_length)
    return runs.select(
        "sensor_id", "run_start", "run_end", "temperature", "reading_count"
    )


def detect_oscillations(
    readings: DataFrame,
    min_readings: int = 12,
    tolerance: float = 0.25,
    max_gap_seconds: int = 60,
) -> DataFrame:
    """Find intervals where a sensor's temperature alternates between two levels on every reading.

    A reading oscillates if its absolute lag-2 difference is less than ``tolerance`` times its
    absolute lag-1 difference, and both previous readings are within ``max_gap_seconds``. Noise can
    also match, but not for ``min_readings`` in a row. Readings with the same timestamp are reduced
    to their minimum temperature.
    """
    hour_window = Window.partitionBy(*_SENSOR_HOUR_KEYS).orderBy("event_time")
    event_hour = floor_time("event_time", HOUR)
    lag1_diff, lag2_diff = (
        F.abs(F.col("value") - F.lag("value", n).over(hour_window)) for n in (1, 2)
    )

    def find_oscillating_readings(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*_SENSOR_HOUR_KEYS, "event_time")
            .agg(F.min("temperature").alias("value"))
            .withColumns({"swing": lag1_diff, "miss": lag2_diff})
            .withColumns(
                {f"back_{n}": F.lag("event_time", n).over(hour_window) for n in (1, 2)}
            )
            .filter(F.col("hour") == event_hour)
            .filter(seconds_between("back_2", "event_time") <= max_gap_seconds)
            .filter(exceeds(tolerance * F.col("swing"), F.col("miss")))
        )

    # Copy the end of each hour into the next so that lags work across the boundary.
    hours = explode_distinct_pair(
        event_hour, floor_time(add_seconds("event_time", max_gap_seconds), HOUR)
    )
    overlapping = filter_usable_readings(readings).withColumn("hour", hours)
    is_interval_start = ~F.col("previous").eqNullSafe(F.col("back_1"))
    sessionized = with_running_aggregates(
        stage(
            apply_within_groups(
                overlapping, _SENSOR_HOUR_KEYS, find_oscillating_readings
            )
        ),
        ["sensor_id"],
        ["event_time"],
        previous=running_max("event_time", include_current=False),
        spell_start=running_max(F.when(is_interval_start, F.col("back_2"))),
    )
    intervals = sessionized.groupBy("sensor_id", "spell_start").agg(
        F.max("event_time").alias("spell_end"),
        (F.count("*") + 2).alias("reading_count"),
        F.avg("swing").alias("mean_swing"),
    )
    return intervals.filter(F.col("reading_count") >= min_readings)


def _apply_per_sensor_hour(readings: DataFrame, transform: Transform) -> DataFrame:
    """Apply ``transform`` per sensor and ``hour``. In skewed hours, ``hour`` is a minute bucket."""

    def apply_per_minute(skewed_readings: DataFrame) -> DataFrame:
        return apply_within_groups(
            _with_hour(skewed_readings, MINUTE), _SENSOR_HOUR_KEYS, transform
        )

    return apply_within_groups(
        _with_hour(readings), _SENSOR_HOUR_KEYS, transform, apply_per_minute
    )


def _with_hour(readings: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    return readings.withColumn(
        "hour", F.unix_seconds(floor_time("event_time", bucket_seconds))
    )


def _find_hourly_runs(readings: DataFrame) -> DataFrame:
    # At each timestamp, only the lowest temperature can extend a run and the highest start one.
    points = (
        readings.groupBy(*_SENSOR_HOUR_KEYS, "event_time")
        .agg(F.min("temperature").alias("low"), F.max("temperature").alias("high"))
        .select(
            *_SENSOR_HOUR_KEYS,
            F.col("event_time").alias("run_start"),
            F.col("event_time").alias("run_end"),
            explode_distinct_pair(F.col("low"), F.col("high")).alias("temperature"),
            F.lit(1).alias("reading_count"),
            F.lit(True).alias("open_before"),
        )
    )
    return _merge_adjacent_runs(points, *_SENSOR_HOUR_KEYS)


def _merge_adjacent_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent runs that have the same temperature and whose adjoining ends are open.

    In the result, ``open_before`` marks a group's first run and ``open_after`` its last.
    """
    run_window = Window.partitionBy(*keys).orderBy("run_start", "temperature")
    previous_temp = F.lag("temperature").over(run_window)
    continues_run = F.col("open_before") & previous_temp.eqNullSafe(
        F.col("temperature")
    )
    return (
        runs.withColumns(
            {
                "begins": ~continues_run,
                "open_before": previous_temp.isNull(),
                "open_after": F.lead("temperature").over(run_window).isNull(),
            }
        )
        .withColumn("run", F.count_if("begins").over(run_window))
        .groupBy(*keys, "run", "temperature")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("reading_count").alias("reading_count"),
            F.max("open_before").alias("open_before"),
            F.max("open_after").alias("open_after"),
        )
    )


def health_report(readings: DataFrame, outage_seconds: int = 60) -> DataFrame:
    """Compute data quality counts and reporting gaps per sensor, including the null sensor id.

    Readings are pre-aggregated by distinct row, then by timestamp, then by hour and gap length,
    before the final per-sensor aggregation.
    """
    row_count = F.col("count")
    quality_metrics = {
        "row_count": row_count,
        "untimed_rows": F.when(F.col("event_time").isNull(), row_count).otherwise(0),
        "bad_temperatures": F.when(is_finite("temperature"), 0).otherwise(row_count),
        "bad_humidities": F.when(F.col("humidity").between(0, 100), 0).otherwise(
            row_count
        ),
        "repeated_rows": row_count - 1,
    }
    totals = [F.sum(name).alias(name) for name in quality_metrics]

    def count_gaps(df: DataFrame) -> DataFrame:
        hour_window = Window.partitionBy(*_SENSOR_HOUR_KEYS).orderBy("event_time")
        return (
            df.groupBy(*_SENSOR_HOUR_KEYS, "event_time", "temperature", "humidity")
            .count()
            .groupBy(*_SENSOR_HOUR_KEYS, "event_time")
            .agg(*(F.sum(count).alias(name) for name, count in quality_metrics.items()))
            .withColumn(
                "gap",
                seconds_between(F.lag("event_time").over(hour_window), "event_time"),
            )
            .groupBy(*_SENSOR_HOUR_KEYS, "gap")
            .agg(
                *totals,
                F.count("*").alias("times"),
                F.max("event_time").alias("latest"),
            )
        )

    gaps_by_hour = _apply_per_sensor_hour(readings, count_gaps)
    # Only the first timestamp of each hour has a null gap; compute it from the preceding hours.
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")
    preceding_hours = sensor_window.rangeBetween(Window.unboundedPreceding, -1)
    cross_hour_gap = seconds_between(F.max("latest").over(preceding_hours), "latest")
    return (
        gaps_by_hour.withColumn("gap", F.coalesce("gap", cross_hour_gap))
        .groupBy("sensor_id")
        .agg(
            *totals,
            F.sum(
                F.when(F.col("gap") > outage_seconds, F.col("times")).otherwise(0)
            ).alias("outages"),
            F.max("gap").alias("longest_gap"),
            F.percentile("gap", 0.5, F.col("times")).alias("median_gap"),
        )
    )


def compute_daily_drift(readings: DataFrame) -> DataFrame:
    """Compute the least-squares temperature slope, ``degrees_per_hour``, by sensor and UTC date."""
    second_of_day = seconds_between(floor_time("event_time", DAY), "event_time")
    hours_covered = seconds_between(F.min("event_time"), F.max("event_time")) / HOUR
    slope = F.when(
        hours_covered > 0,
        snap_to_zero(F.regr_slope("temperature", second_of_day) * HOUR),
    )
    daily_groups = filter_usable_readings(readings).groupBy(
        "sensor_id", utc_date("event_time").alias("reading_date")
    )
    return daily_groups.agg(
        F.count("*").alias("reading_count"),
        hours_covered.alias("hours_covered"),
        F.avg("temperature").alias("mean_temp"),
        slope.alias("degrees_per_hour"),
    )


def detect_clock_faults(
    readings: DataFrame, tolerance_seconds: int = HOUR
) -> DataFrame:
    """Find sensors with messages whose event time is missing or far from ``arrived_at``.

    Streaming detection never scores a reading timestamped far in the past, and keeps one
    timestamped far in the future in state until that time is reached.
    """
    clock_offset = seconds_between("arrived_at", "event_time")
    is_faulty = clock_offset.isNull() | (F.abs(clock_offset) > tolerance_seconds)
    return (
        readings.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(clock_offset.isNull()).alias("untimed"),
            F.count_if(clock_offset < -tolerance_seconds).alias("far_behind"),
            F.count_if(clock_offset > tolerance_seconds).alias("far_ahead"),
            F.max(F.when(is_faulty, F.col("arrived_at"))).alias("last_fault_at"),
        )
        .filter(F.col("last_fault_at").isNotNull())
    )
