"""Evaluate detectors against synthetic spikes injected into real readings at known positions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.models.forest import Forest
from probewatch.operators.baselines import detect_robust, detect_rolling
from probewatch.operators.scoring import (
    detect,
    score_usable_readings,
    filter_anomalies_by_threshold,
    filter_usable_readings,
)
from probewatch.operators.triage import backtest
from probewatch.sources.scratch import stage

Detector = Callable[[DataFrame], DataFrame]

_SMALLEST_SPIKE, _SPIKE_SIZES = 8, 5
_SLOTS_PER_WORD = 64


def standard_detectors(model: Forest) -> dict[str, Detector]:
    """Return the built-in detectors and the full alerting pipeline, keyed by query name."""
    return {
        "detect_alerts": detect,
        "store_threshold_anomalies": lambda readings: filter_anomalies_by_threshold(
            score_usable_readings(readings)
        ),
        "rolling_zscore_alerts": detect_rolling,
        "robust_outliers": detect_robust,
        "replay_alert_history": partial(backtest, model=model),
    }


def run_spike_backtest(
    readings: DataFrame, detectors: Mapping[str, Detector], one_in: int
) -> DataFrame:
    """Compute each detector's precision and recall with 8 to 12 degrees added to one slot in ``one_in``.

    A slot is a second in which a sensor has readings. Spikes are derived from a hash of the slot,
    so results are reproducible. A detector flags a slot by returning any of its readings.
    """
    spike_size = _SMALLEST_SPIKE + F.floor(_slot_hash() / one_in) % _SPIKE_SIZES
    spiked_temp = F.col("temperature") + F.when(F.col("planted"), spike_size).otherwise(
        0
    )
    spiked_readings = stage(
        filter_usable_readings(readings)
        .select(
            "sensor_id",
            "event_time",
            "temperature",
            _is_injected_spike(one_in).alias("planted"),
        )
        .withColumn("temperature", spiked_temp)
    )
    injected_slots = stage(
        _to_slot_bitmasks(spiked_readings.filter("planted"), "planted")
    )
    bitmasks = {"planted": F.bit_or("planted"), "flagged": F.bit_or("flagged")}
    bitmasks["hits"] = bitmasks["planted"].bitwiseAND(bitmasks["flagged"])

    def evaluate_detector(name: str, detector: Detector) -> DataFrame:
        return (
            _to_slot_bitmasks(detector(spiked_readings), "flagged")
            .unionByName(injected_slots, allowMissingColumns=True)
            .groupBy("sensor_id", "word")
            .agg(*(bitmask.alias(metric) for metric, bitmask in bitmasks.items()))
            .select(
                F.lit(one_in).alias("one_in"),
                F.lit(name).alias("detector"),
                *(
                    F.zeroifnull(F.sum(F.bit_count(metric))).alias(metric)
                    for metric in bitmasks
                ),
            )
        )

    counts = reduce(
        DataFrame.union, map(evaluate_detector, detectors, detectors.values())
    )
    denominators = {"spike_precision": "flagged", "spike_recall": "planted"}
    return counts.withColumns(
        {
            name: F.try_divide("hits", denominator)
            for name, denominator in denominators.items()
        }
    )


def _to_slot_bitmasks(readings: DataFrame, output_col: str) -> DataFrame:
    """Encode each reading's slot as one bit of a 64-bit word, so slot sets aggregate into few rows."""
    epoch_seconds = F.unix_seconds("event_time")
    bit_index = F.pmod(epoch_seconds, _SLOTS_PER_WORD)
    bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
    return readings.select(
        "sensor_id",
        (epoch_seconds - bit_index).alias("word"),
        bitmask.alias(output_col),
    )


def _slot_hash() -> Column:
    slot_key = F.concat_ws("|", "sensor_id", F.unix_seconds("event_time"))
    return F.conv(F.substring(F.md5(slot_key), 1, 8), 16, 10).cast("long")


def _is_injected_spike(one_in: int) -> Column:
    return _slot_hash() % one_in == 0
