"""Alternatives to the tumbling-window baseline: rolling, median-based and sigma-clipped."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from probewatch.functions.batches import (
    group_medians,
    is_group_start,
    range_moments,
    align_batches_to_groups,
)
from probewatch.functions.columns import (
    TOLERANCE,
    evaluate_once,
    exceeds,
    is_finite,
    explode_distinct_pair,
)
from probewatch.functions.moments import (
    merge_moment_pair,
    merge_moments,
    aggregate_moments,
)
from probewatch.functions.times import MICROS_PER_SECOND, add_seconds, floor_time
from probewatch.operators.quantiles import skewed_group_quantiles
from probewatch.operators.scoring import (
    DEFAULT_DETECTION_RULES,
    WINDOW_KEYS,
    DetectionRules,
    filter_abnormal_readings,
    filter_usable_readings,
    with_severity,
)
from probewatch.operators.skew import (
    apply_by_group_size,
    join_null_safe,
    join_summary,
    apply_within_groups,
)
from probewatch.sources.scratch import stage

# The median absolute deviation of a standard normal variable (Iglewicz and Hoaglin, 1993).
_NORMAL_MAD = 0.6745
_LOOKBACKS_PER_BLOCK = 20

_BLOCK_KEYS = ("sensor_id", "block")
_TIMESTAMP_KEYS = (*_BLOCK_KEYS, "at")
_CLIPPED_BASELINE_SCHEMA = (
    "sensor_id string, rounds bigint, kept_count bigint, removed_count bigint, mean_temp double, "
    "stddev_temp double"
)


def detect_rolling(
    readings: DataFrame, rules: DetectionRules = DEFAULT_DETECTION_RULES
) -> DataFrame:
    """Detect alerts by comparing each reading with its sensor's readings in ``[t - window, t)``.

    Readings are partitioned into time blocks, each overlapping the end of the previous one.
    Trailing windows are not aggregated from scratch for each reading, so the cost per reading is
    only slightly higher for dense data than for sparse data.
    """
    block_seconds = rules.window_seconds * _LOOKBACKS_PER_BLOCK
    event_block = floor_time("event_time", block_seconds)
    overlap_block = floor_time(
        add_seconds("event_time", rules.window_seconds), block_seconds
    )
    kwargs = {
        "measure": rules.measure,
        "length": rules.window_seconds * MICROS_PER_SECOND,
    }
    blocks = filter_usable_readings(readings, rules.measure).withColumn(
        "block", explode_distinct_pair(event_block, overlap_block)
    )
    with_stats = apply_within_groups(
        blocks,
        _BLOCK_KEYS,
        partial(_trailing_stats_by_reading, **kwargs),
        partial(_trailing_stats_by_timestamp, **kwargs),
    )
    without_overlap = with_stats.filter(F.col("block") == event_block).drop("block")
    return filter_abnormal_readings(with_severity(without_overlap, rules))


def _trailing_stats_by_reading(rows: DataFrame, measure: str, length: int) -> DataFrame:
    """Add trailing-window statistics to each reading, sorting each block only once.

    After sorting, a reading's window is a contiguous range of rows ending before its timestamp.
    """
    # Sensor ids share long prefixes, so sorting by hash first makes most comparisons much cheaper.
    keyed = rows.withColumns(
        {"_hash": F.xxhash64(*_BLOCK_KEYS), "at": F.unix_micros("event_time")}
    )
    block_window = Window.partitionBy("_hash", *_BLOCK_KEYS).orderBy("at")
    preceding_count, expired_count = (
        F.count("*").over(
            block_window.rangeBetween(Window.unboundedPreceding, -1 - offset)
        )
        for offset in (0, length)
    )
    with_counts = keyed.select(
        *rows.columns, (preceding_count - expired_count).alias("reading_count")
    )

    def add_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in align_batches_to_groups(batches, _BLOCK_KEYS):
            is_new_timestamp = is_group_start(blocks, [*_BLOCK_KEYS, "event_time"])
            end = np.maximum.accumulate(np.arange(len(blocks)) * is_new_timestamp)
            values = blocks[measure].to_numpy()
            count = blocks["reading_count"].to_numpy()
            for name, column in range_moments(
                values.astype(float), end - count, count
            ).items():
                blocks = blocks.append_column(name, column)
            yield from blocks.to_batches()

    return with_counts.mapInArrow(
        add_moments,
        _schema_with_double_fields(with_counts, "mean", "stddev", "low", "high"),
    )


def _trailing_stats_by_timestamp(
    rows: DataFrame, measure: str, length: int
) -> DataFrame:
    """Compute trailing-window statistics per distinct timestamp and join them to the readings.

    A trailing window spans the end of one tumbling window and the start of the next. Both parts
    are computed from running moments.
    """
    rows = rows.withColumn("at", F.unix_micros("event_time"))
    # Each timestamp gets a copy ("echo") shifted into the next tumbling window, where it counts
    # towards the trailing statistics of all timestamps at or before its shifted position.
    position = F.col("at") + F.when(F.col("echo"), length).otherwise(0)
    window = Window.partitionBy(*_BLOCK_KEYS, "window")
    preceding_frame = window.orderBy("place").rangeBetween(
        Window.unboundedPreceding, -1
    )
    partial_moments = F.struct(
        F.struct(*merge_moments(preceding_frame, ~F.col("echo"))).alias("start"),
        F.struct(*merge_moments(window.orderBy(F.desc("place")), F.col("echo"))).alias(
            "end"
        ),
    )
    trailing_moments = F.struct(
        *merge_moment_pair(F.col("sides.start"), F.col("sides.end"))
    )
    baselines = (
        rows.groupBy(*_TIMESTAMP_KEYS)
        .agg(*aggregate_moments(measure))
        .repartition(*_BLOCK_KEYS)
        .withColumn("echo", F.explode(F.lit([False, True])))
        .withColumns({"place": position, "window": position - F.pmod(position, length)})
        .withColumn("sides", partial_moments)
        .filter(~F.col("echo"))
        .withColumn("sides", evaluate_once(F.col("sides")))
        .withColumn("past", evaluate_once(trailing_moments))
        .select(*_TIMESTAMP_KEYS, "past.*")
    )
    return join_summary(rows, baselines, _TIMESTAMP_KEYS).drop("at")


def _schema_with_double_fields(rows: DataFrame, *names: str) -> StructType:
    return StructType(
        [*rows.schema, *(StructField(name, DoubleType()) for name in names)]
    )


def detect_robust(
    readings: DataFrame, window_seconds: int = 600, threshold: float = 3.5
) -> DataFrame:
    """Return the readings whose absolute modified z-score exceeds ``threshold``.

    The score uses each window's ``median_temp`` and median absolute deviation (``mad``).
    """
    abs_deviation = F.abs(F.col("temperature") - F.col("median_temp"))

    def add_medians_in_memory(rows: DataFrame) -> DataFrame:
        windows = rows.sortWithinPartitions(F.xxhash64(*WINDOW_KEYS), *WINDOW_KEYS)
        return windows.mapInArrow(
            _add_medians, _schema_with_double_fields(rows, "median_temp", "mad")
        )

    def compute_median(
        rows: DataFrame, value: Column, name: str, *extra_keys: str
    ) -> DataFrame:
        keys = [*WINDOW_KEYS, *extra_keys]
        quantiles = skewed_group_quantiles(
            rows.withColumn(name, value), keys, name, [0.5]
        )
        return stage(quantiles.select(*keys, F.col("quantiles")[0].alias(name)))

    def add_medians_distributed(rows: DataFrame) -> DataFrame:
        medians = compute_median(rows, F.col("temperature"), "median_temp")
        with_median = join_null_safe(rows, medians, WINDOW_KEYS, "left")
        window_stats = compute_median(with_median, abs_deviation, "mad", "median_temp")
        return join_null_safe(rows, window_stats, WINDOW_KEYS, "left")

    windowed = filter_usable_readings(readings).select(
        "sensor_id",
        "event_time",
        "temperature",
        floor_time("event_time", window_seconds).alias("window_start"),
    )
    robust_z = F.try_divide(
        _NORMAL_MAD * (F.col("temperature") - F.col("median_temp")), "mad"
    )
    return (
        apply_within_groups(
            windowed, WINDOW_KEYS, add_medians_in_memory, add_medians_distributed
        )
        .withColumn("robust_z", robust_z)
        .filter(exceeds(F.abs("robust_z"), threshold))
        .drop("window_start")
    )


def _add_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for windows in align_batches_to_groups(batches, WINDOW_KEYS):
        is_first = is_group_start(windows, WINDOW_KEYS)
        values = windows["temperature"].to_numpy().astype(float)
        median = group_medians(values, is_first)
        mad = group_medians(np.abs(values - median), is_first)
        with_median = windows.append_column("median_temp", pa.array(median))
        yield from with_median.append_column("mad", pa.array(mad)).to_batches()


def clip_baselines(readings: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iterative sigma clipping.

    Each round removes all readings more than ``deviations`` standard deviations from the mean of
    those remaining; ``rounds`` counts only the rounds that removed any. Clipping runs on a
    histogram of distinct temperatures: in one task per sensor, or as distributed Spark jobs for
    sensors with too many distinct values.
    """
    if deviations < 1:
        raise ValueError("Clipping at less than one deviation can remove every reading")
    usable = readings.filter(F.col("sensor_id").isNotNull() & is_finite("temperature"))
    histogram = stage(
        usable.groupBy("sensor_id", "temperature").agg(
            F.count("*").alias("reading_count")
        )
    )

    def clip_sensor(rows: pa.Table) -> pa.Table:
        return _clip_in_memory(rows, deviations)

    clipped = apply_by_group_size(
        histogram,
        ["sensor_id"],
        lambda rows: rows.groupBy("sensor_id").applyInArrow(
            clip_sensor, _CLIPPED_BASELINE_SCHEMA
        ),
        partial(_clip_distributed, deviations=deviations),
    )
    return clipped.withColumn("rounds", F.col("rounds").cast("int"))


def _clip_in_memory(histogram: pa.Table, deviations: float) -> pa.Table:
    values, counts = (
        histogram[name].to_numpy() for name in ("temperature", "reading_count")
    )
    total, rounds = counts.sum(), 0
    while len(values) > 1:
        mean = np.average(values, weights=counts)
        stddev = math.sqrt(np.sum(counts * (values - mean) ** 2) / (counts.sum() - 1))
        is_outlier = np.abs(values - mean) > deviations * stddev + TOLERANCE
        if not is_outlier.any():
            break
        values = values[~is_outlier]
        counts = counts[~is_outlier]
        rounds = rounds + 1
    if len(values) == 1:
        mean = values[0]
        stddev = 0.0 if counts[0] > 1 else None
    return pa.table(
        {
            "sensor_id": histogram["sensor_id"][:1],
            "rounds": [rounds],
            "kept_count": [counts.sum()],
            "removed_count": [total - counts.sum()],
            "mean_temp": [mean],
            "stddev_temp": pa.array([stddev], pa.float64()),
        }
    )


def _clip_distributed(histogram: DataFrame, deviations: float) -> DataFrame:
    """Run sigma clipping as iterative Spark jobs.

    A sensor's retained values always form an interval, so only its bounds need to be carried
    between jobs to identify them.
    """
    value = F.col("temperature")
    partial_moments = histogram.withColumns(
        {"mean": value, "stddev": F.lit(0.0), "low": value, "high": value}
    )
    state = stage(
        histogram.groupBy("sensor_id")
        .agg(F.sum("reading_count").alias("total"))
        .withColumns(
            {"rounds": F.lit(0), "floor": F.lit(-math.inf), "ceiling": F.lit(math.inf)}
        )
    )
    state_columns = state.columns
    margin = deviations * F.col("stddev") + TOLERANCE
    lower_bound = F.col("mean") - margin
    upper_bound = F.col("mean") + margin
    has_outliers = is_finite(margin) & (
        (F.col("low") < lower_bound) | (F.col("high") > upper_bound)
    )
    while True:
        state = stage(
            join_null_safe(
                partial_moments, state.select(*state_columns), ["sensor_id"], "inner"
            )
            .filter(value.between(F.col("floor"), F.col("ceiling")))
            .groupBy(*state_columns)
            .agg(*merge_moments())
            .withColumns(
                {
                    "removes": has_outliers,
                    "rounds": F.col("rounds") + F.when(has_outliers, 1).otherwise(0),
                    "floor": F.greatest("floor", F.when(has_outliers, lower_bound)),
                    "ceiling": F.least("ceiling", F.when(has_outliers, upper_bound)),
                }
            )
        )
        if state.filter("removes").isEmpty():
            return state.select(
                "sensor_id",
                "rounds",
                F.col("reading_count").alias("kept_count"),
                (F.col("total") - F.col("reading_count")).alias("removed_count"),
                F.col("mean").alias("mean_temp"),
                F.col("stddev").alias("stddev_temp"),
            )
