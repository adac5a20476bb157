"""Feature drift between live alerts and the model's training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.functions.times import HOUR, floor_time
from probewatch.models.training import training_rows
from probewatch.models.trees import FEATURES
from probewatch.operators.skew import join_summary, running_sum, with_running_aggregates
from probewatch.sources.scratch import stage

_SAMPLE_KEY = ["hour_start", "feature"]


def compute_input_drift(stored: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` per UTC arrival hour and feature.

    ``outside_range`` counts live values outside the training range. Both metrics are null without
    training data. The largest gap between the empirical CDFs is at or just below a live value, so
    the training values are ranked once rather than once per hour.
    """
    training = training_rows(stored)
    n_training = training.count()
    hourly_counts = stage(
        _unpivot_features(
            live.withColumn("hour_start", floor_time("arrived_at", HOUR)), "hour_start"
        )
        .groupBy(*_SAMPLE_KEY, "value")
        .agg(F.count("*").alias("live_at"))
    )
    training_counts = stage(
        _unpivot_features(training.withColumn("trained_at", F.lit(1)), "trained_at")
        .unionByName(
            hourly_counts.select("feature", "value", F.lit(0).alias("trained_at"))
        )
        .groupBy("feature", "value")
        .agg(F.sum("trained_at").alias("trained_at"))
    )
    training_ranks = with_running_aggregates(
        training_counts, ["feature"], ["value"], trained_to=running_sum("trained_at")
    )
    live_ranks = with_running_aggregates(
        hourly_counts, _SAMPLE_KEY, ["value"], live_to=running_sum("live_at")
    )
    sizes = hourly_counts.groupBy(*_SAMPLE_KEY).agg(F.sum("live_at").alias("live_rows"))

    def cdf_gap(training_rows: Column, live_rows: Column) -> Column:
        return F.abs(
            F.try_divide(training_rows, F.lit(n_training))
            - live_rows / F.col("live_rows")
        )

    at_or_below = F.col("trained_to"), F.col("live_to")
    below = at_or_below[0] - F.col("trained_at"), at_or_below[1] - F.col("live_at")
    out_of_range = F.when(
        (at_or_below[0] == 0) | (below[0] == n_training), F.col("live_at")
    ).otherwise(0)
    return (
        join_summary(
            live_ranks.join(stage(sizes), _SAMPLE_KEY),
            training_ranks,
            ["feature", "value"],
        )
        .groupBy(
            *_SAMPLE_KEY,
            F.lit(n_training).cast("long").alias("training_rows"),
            "live_rows",
        )
        .agg(
            F.max(F.greatest(cdf_gap(*at_or_below), cdf_gap(*below))).alias("distance"),
            F.when(F.lit(n_training > 0), F.sum(out_of_range)).alias("outside_range"),
        )
    )


def _unpivot_features(alerts: DataFrame, id_col: str) -> DataFrame:
    return alerts.unpivot(id_col, list(FEATURES), "feature", "value")
