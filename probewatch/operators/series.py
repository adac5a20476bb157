"""Time series for charts.

Readings are aggregated before any per-sensor sort. This avoids skew, because even the busiest
sensor then has at most one row per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from probewatch.functions.columns import finite_or_null
from probewatch.functions.times import (
    MINUTE,
    add_seconds,
    floor_time,
    explode_time_buckets,
    seconds_between,
)
from probewatch.operators.scoring import (
    DEFAULT_DETECTION_RULES,
    filter_keyed_readings,
    filter_usable_readings,
)

WINDOW_SECONDS = DEFAULT_DETECTION_RULES.window_seconds


def series_window_spec() -> WindowSpec:
    """Return a window spec partitioned by sensor and ordered by window start."""
    return Window.partitionBy("sensor_id").orderBy("window_start")


def compute_window_means(
    readings: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute ``mean_temp`` for each sensor and window with at least one usable reading."""
    window_start = floor_time("event_time", window_seconds).alias("window_start")
    grouped = filter_usable_readings(readings).groupBy("sensor_id", window_start)
    return grouped.agg(F.avg("temperature").alias("mean_temp"))


def build_chart_series(
    readings: DataFrame,
    sensor_id: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return numbered window means for one or all sensors. Each gap starts a new segment."""
    if sensor_id is not None:
        readings = readings.filter(F.col("sensor_id") == sensor_id)
    gap_seconds = seconds_between(
        F.lag("window_start").over(series_window_spec()), "window_start"
    )
    return (
        compute_window_means(readings, window_seconds)
        .withColumn("_after_gap", gap_seconds > window_seconds)
        .select(
            "sensor_id",
            "window_start",
            F.row_number()
            .over(series_window_spec())
            .cast("long")
            .alias("point_number"),
            (F.count_if("_after_gap").over(series_window_spec()) + 1).alias(
                "segment_number"
            ),
            "mean_temp",
        )
    )


def fill_gaps(
    window_means: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    max_gap_seconds: int = 300,
) -> DataFrame:
    """Linearly interpolate gaps up to ``max_gap_seconds``, flagging new rows as ``interpolated``."""
    gap_seconds = seconds_between(
        "window_start", F.lead("window_start").over(series_window_spec())
    )
    num_steps = F.when(
        gap_seconds <= max_gap_seconds, (gap_seconds / window_seconds).cast("int")
    ).otherwise(1)
    temp_delta = F.lead("mean_temp").over(series_window_spec()) - F.col("mean_temp")
    step = F.col("_step")
    temp_offset = F.when(step > 0, F.col("_rise") * step / F.col("_steps")).otherwise(
        0.0
    )
    return (
        window_means.withColumns({"_steps": num_steps, "_rise": temp_delta})
        .withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_steps") - 1)))
        .select(
            "sensor_id",
            add_seconds("window_start", step * window_seconds).alias("window_start"),
            (F.col("mean_temp") + temp_offset).alias("mean_temp"),
            (step > 0).alias("interpolated"),
        )
    )


def compute_rollups(readings: DataFrame) -> DataFrame:
    """Roll up temperature and humidity per sensor by UTC minute, hour and day from minute aggregates."""
    temperature = finite_or_null("temperature")
    humidity = finite_or_null("humidity")
    return (
        filter_keyed_readings(readings)
        .groupBy("sensor_id", floor_time("event_time", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(temperature).alias("min_temp"),
            F.max(temperature).alias("max_temp"),
            F.sum(temperature).alias("temp_sum"),
            F.count(temperature).alias("temp_count"),
            F.sum(humidity).alias("humidity_sum"),
            F.count(humidity).alias("humidity_count"),
        )
        .select("*", explode_time_buckets("minute"))
        .groupBy("grain", "sensor_id", "bucket_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            F.try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("mean_temp"),
            F.try_divide(F.sum("humidity_sum"), F.sum("humidity_count")).alias(
                "mean_humidity"
            ),
        )
    )
