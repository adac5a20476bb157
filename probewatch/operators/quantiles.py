"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.operators.skew import (
    apply_by_group_size,
    get_skew_threshold,
    join_summary,
    running_sum,
    with_running_aggregates_in_slices,
)
from probewatch.sources.scratch import stage


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute a linearly interpolated ``quantiles`` array per group, ignoring null values."""
    return apply_by_group_size(
        df.select(*keys, value_col).filter(F.col(value_col).isNotNull()),
        keys,
        lambda regular_df: _quantiles_in_memory(
            regular_df, keys, value_col, probabilities, F.lit(1)
        ),
        lambda skewed_df: skewed_group_quantiles(
            skewed_df, keys, value_col, probabilities
        ),
    )


def global_quantiles(
    df: DataFrame, value_col: str, probabilities: Sequence[float]
) -> list[float] | None:
    """Return the exact quantiles of an entire column, or None if it has no non-null values."""
    values = df.select(F.lit(True).alias("_all"), value_col).filter(
        F.col(value_col).isNotNull()
    )
    if df.count() <= get_skew_threshold(df.sparkSession):
        result = _quantiles_in_memory(
            values, ["_all"], value_col, probabilities, F.lit(1)
        ).first()
    else:
        result = skewed_group_quantiles(
            values, ["_all"], value_col, probabilities
        ).first()
    return result["quantiles"] if result else None


def skewed_group_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute ``exact_quantiles`` for groups too large for one task.

    Values are first aggregated into a histogram, which is enough for limited-precision
    measurements. Groups that still have too many distinct values are ranked in slices.
    """
    histogram = stage(df.groupBy(*keys, value_col).agg(F.count("*").alias("_weight")))
    return apply_by_group_size(
        histogram,
        keys,
        lambda regular_df: _quantiles_in_memory(
            regular_df, keys, value_col, probabilities, F.col("_weight")
        ),
        lambda skewed_df: _quantiles_by_rank(skewed_df, keys, value_col, probabilities),
    )


def _quantiles_in_memory(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    weight: Column,
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.percentile(value_col, list(probabilities), weight).alias("quantiles")
    )


def _quantiles_by_rank(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
) -> DataFrame:
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_weight").alias("_size"))
    ranked = with_running_aggregates_in_slices(
        histogram, keys, [value_col], _through=running_sum("_weight")
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") > position, F.col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("_size") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        join_summary(ranked, group_sizes, keys)
        .groupBy(*keys, "_size")
        .agg(F.array(*map(interpolate_quantile, probabilities)).alias("quantiles"))
        .drop("_size")
    )
