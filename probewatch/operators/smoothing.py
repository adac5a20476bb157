"""Exponential smoothing of each sensor's temperature, implemented as a parallel prefix scan.

Any sequence of readings updates a baseline ``b`` by the affine map ``decay * b + gain``. Readings
are range-partitioned into evenly sized slices regardless of sensor boundaries, and each slice
composes its maps independently. A second scan over one row per sensor and slice then computes each
slice's starting baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from probewatch.functions.columns import exceeds, is_finite
from probewatch.operators.skew import range_partition_and_sort
from probewatch.sources.scratch import stage

_SORT_KEYS = ["sensor_id", "arrived_at", "message_id"]
_SLICE_KEYS = ["sensor_id", "_slice"]


def smooth_readings(
    readings: DataFrame,
    baselines: DataFrame | None = None,
    weight: float = 0.1,
    spike_degrees: float = 8.0,
) -> tuple[DataFrame, DataFrame]:
    """Exponentially smooth readings in arrival order, with ``weight`` as the smoothing factor.

    Returns two DataFrames: every reading with its ``smoothed_temp`` and a ``spike`` flag relative to
    the previous baseline, and each sensor's final ``smoothed_temp``, to pass as ``baselines`` with
    the next batch. A sensor without a baseline starts at its first temperature.
    """
    rows = readings.filter(F.col("sensor_id").isNotNull() & is_finite("temperature"))
    rows = rows.select(*_SORT_KEYS, "temperature")
    if baselines is not None:
        # Treat the baseline as the first reading; its null arrival time sorts before the others.
        seed_rows = baselines.select(
            "sensor_id", F.col("smoothed_temp").alias("temperature")
        )
        rows = rows.unionByName(seed_rows, allowMissingColumns=True)

    coefficients = {"decay": F.lit(1.0 - weight), "gain": F.col("temperature") * weight}
    partitioned = range_partition_and_sort(rows, _SORT_KEYS).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    local_scan = stage(_compose_affine_maps(partitioned.withColumns(coefficients)))
    slice_baselines = stage(_with_baselines(local_scan))

    prev_baseline = F.col("decay_before") * F.col("entering") + F.col("gain_before")
    smoothed = (
        local_scan.filter(F.col("message_id").isNotNull())
        .join(slice_baselines.select(*_SLICE_KEYS, "entering"), _SLICE_KEYS, "left")
        .select(
            "message_id",
            "sensor_id",
            "temperature",
            (prev_baseline + (F.col("temperature") - prev_baseline) * weight).alias(
                "smoothed_temp"
            ),
            exceeds(F.abs(F.col("temperature") - prev_baseline), spike_degrees).alias(
                "spike"
            ),
        )
    )
    return smoothed, slice_baselines.filter("is_last").select(
        "sensor_id", "smoothed_temp"
    )


def _with_baselines(local_scan: DataFrame) -> DataFrame:
    """Compute the starting (``entering``) and final (``smoothed_temp``) baseline per sensor and slice."""
    slice_maps = local_scan.groupBy(*_SLICE_KEYS).agg(
        F.max_by("decay", "_row").alias("decay"),
        F.max_by("gain", "_row").alias("gain"),
        F.min_by("temperature", "_row").alias("first_temperature"),
    )
    composed = _compose_affine_maps(
        slice_maps.repartition("sensor_id").sortWithinPartitions(*_SLICE_KEYS)
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("_slice")
    initial_temp = F.first("first_temperature").over(sensor_window)
    return composed.select(
        *_SLICE_KEYS,
        (F.col("decay_before") * initial_temp + F.col("gain_before")).alias("entering"),
        (F.col("decay") * initial_temp + F.col("gain")).alias("smoothed_temp"),
        F.lead("_slice").over(sensor_window).isNull().alias("is_last"),
    )


def _compose_affine_maps(affine_maps: DataFrame) -> DataFrame:
    """Cumulatively compose each sensor's affine maps within each pre-sorted partition.

    ``decay`` and ``gain`` include the current row; ``decay_before`` and ``gain_before`` exclude it.
    """
    extra_fields = StructType.fromDDL("decay_before double, gain_before double")
    schema = StructType([*affine_maps.schema, *extra_fields])
    return affine_maps.mapInArrow(_compose_batches, schema)


def _compose_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_sensor = None
    last_decay = 1.0
    last_gain = 0.0
    for batch in filter(len, batches):
        sensor_ids = batch["sensor_id"]
        is_group_start = np.append(
            sensor_ids[0].as_py() != last_sensor,
            pc.not_equal(sensor_ids[1:], sensor_ids[:-1]),
        )
        # Index 0 holds the last composed map from the previous batch.
        group_ids = np.append(0, np.cumsum(is_group_start))
        decay = np.append(last_decay, batch["decay"])
        gain = np.append(last_gain, batch["gain"])
        stride = 1
        while (same_group := group_ids[stride:] == group_ids[:-stride]).any():
            gain[stride:] += np.where(same_group, decay[stride:] * gain[:-stride], 0.0)
            decay[stride:] *= np.where(same_group, decay[:-stride], 1.0)
            stride *= 2
        last_sensor = sensor_ids[-1].as_py()
        last_decay = decay[-1]
        last_gain = gain[-1]
        yield pa.record_batch(
            {
                **dict(zip(batch.schema.names, batch.columns)),
                "decay": decay[1:],
                "gain": gain[1:],
                "decay_before": np.where(is_group_start, 1.0, decay[:-1]),
                "gain_before": np.where(is_group_start, 0.0, gain[:-1]),
            }
        )
