"""Fleet-wide approximate aggregates using mergeable, bounded-size sketches built map-side."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.functions.columns import ColumnOrName
from probewatch.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    explode_time_buckets,
    seconds_between,
)
from probewatch.operators.scoring import filter_keyed_readings, filter_usable_readings

# A frequent-items sketch tracking m items has a count error of at most 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def estimate_temperature_bands(readings: DataFrame, accuracy: int = 400) -> DataFrame:
    """Estimate ``p05``, ``p50`` and ``p95`` per sensor and UTC hour, with rank error <= n / accuracy."""
    hour_start = floor_time("event_time", HOUR).alias("hour_start")
    quantile_cols = _approx_quantile_columns(
        "temperature", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, accuracy
    )
    grouped = filter_usable_readings(readings).groupBy("sensor_id", hour_start)
    return grouped.agg(F.count("*").alias("reading_count"), *quantile_cols)


def estimate_alert_delays(alerts: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate latency from reading to alert topic, in seconds, per UTC arrival hour and severity."""
    delay = seconds_between("event_time", "arrived_at")
    grouped = alerts.groupBy(
        floor_time("arrived_at", HOUR).alias("hour_start"), "severity"
    )
    return grouped.agg(
        F.count("*").alias("alert_count"),
        *_approx_quantile_columns(
            delay, {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}, accuracy
        ),
        F.max(delay).alias("max_delay"),
    )


def active_sensors(readings: DataFrame, log_sketch_size: int = 14) -> DataFrame:
    """Estimate distinct sensors per UTC minute, hour and day from one theta sketch per minute.

    The count is exact up to ``2 ** log_sketch_size`` sensors. Beyond that the default size has a
    standard error of 0.8%.
    """
    return (
        filter_keyed_readings(readings)
        .groupBy(floor_time("event_time", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("rows"),
            # Hash the ID first, because the sketch ignores empty strings.
            F.theta_sketch_agg(F.xxhash64("sensor_id"), log_sketch_size).alias(
                "sensors"
            ),
        )
        .select("*", explode_time_buckets("minute"))
        .groupBy("grain", "bucket_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.theta_union_agg("sensors", log_sketch_size).alias("sensors"),
        )
        .withColumn("active_sensors", F.theta_sketch_estimate("sensors"))
        .drop("sensors")
    )


def find_heavy_hitter_sensors(
    readings: DataFrame, min_share: float = 0.01, max_error: float = 0.0005
) -> DataFrame:
    """Find every sensor with more than ``min_share`` of all messages.

    Counts are accurate to within ``max_error`` times the total message count.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("The error must be positive and less than half the share")
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    max_results = math.ceil(1 / (min_share - 2 * max_error))
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_results})"
    return (
        readings.filter(F.col("sensor_id").isNotNull())
        # Merge in two stages so that no single task receives every partition's sketch.
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(sensor_id, {max_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("messages"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(top_k_expr).alias("leaders"),
            F.sum("messages").alias("total_messages"),
        )
        .select(
            F.inline("leaders").alias("sensor_id", "estimated_messages"),
            "total_messages",
        )
        .filter(
            F.col("estimated_messages")
            > (min_share - max_error) * F.col("total_messages")
        )
    )


def _approx_quantile_columns(
    column: ColumnOrName, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    estimates = F.percentile_approx(column, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
