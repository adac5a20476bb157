"""Mergeable mean and standard deviation aggregates that are exact for constant values.

A stuck sensor must have a standard deviation of exactly 0, since dividing by a rounding error
would flag all its readings as anomalies. This case is detected by checking that min equals max.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from probewatch.functions.columns import ColumnOrName

MOMENT_COLUMNS = ("reading_count", "mean", "stddev", "low", "high")

# Column names for the moments in temperature tables.
TEMPERATURE_ALIASES = {
    "mean": "mean_temp",
    "stddev": "stddev_temp",
    "low": "min_temp",
    "high": "max_temp",
}


def aggregate_moments(
    value: ColumnOrName, window: WindowSpec | None = None
) -> list[Column]:
    """Aggregate non-null values into ``MOMENT_COLUMNS``, per group or over a window.

    ``stddev`` is the sample standard deviation, and is null for fewer than two values.
    """
    aggregates = [
        agg_fn(value) for agg_fn in (F.count, F.avg, F.stddev_samp, F.min, F.max)
    ]
    return _alias_moments(
        *(agg if window is None else agg.over(window) for agg in aggregates)
    )


def merge_moment_pair(first: Column, second: Column) -> list[Column]:
    """Merge two structs of ``MOMENT_COLUMNS``, either of which may describe an empty set."""
    partials = (first, second)
    n = [F.zeroifnull(partial["reading_count"]) for partial in partials]
    count = n[0] + n[1]
    delta = F.zeroifnull(second["mean"] - first["mean"])
    weight = F.try_divide(n[1], count)
    ss_within = sum(
        F.zeroifnull(p["stddev"] * p["stddev"] * (p["reading_count"] - 1))
        for p in partials
    )
    return _alias_moments(
        count,
        F.coalesce(first["mean"] + delta * weight, second["mean"]),
        F.when(
            count > 1, F.sqrt((ss_within + delta * delta * n[0] * weight) / (count - 1))
        ),
        F.least(first["low"], second["low"]),
        F.greatest(first["high"], second["high"]),
    )


def merge_moments(
    window: WindowSpec | None = None, condition: Column | None = None
) -> list[Column]:
    """Merge rows of ``MOMENT_COLUMNS`` per group or window, optionally filtered by ``condition``.

    The between-group sum of squares, sum(n * (m - mean)^2), is computed from covariances. Unlike a
    difference of squares, this stays precise when the variance is tiny relative to the mean.
    """

    def over(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    n, m, s, low, high = (
        F.col(c) if condition is None else F.when(condition, F.col(c))
        for c in MOMENT_COLUMNS
    )
    count = over(F.sum(n))
    mean = F.try_divide(over(F.sum(n * m)), count)
    ss_within = over(F.sum(F.coalesce(s * s * (n - 1), F.lit(0.0))))
    ss_between = over(F.count(m)) * (
        over(F.covar_pop(n * m, m)) - mean * over(F.covar_pop(n, m))
    )
    stddev = F.when(
        count > 1, F.sqrt(F.greatest(ss_within + ss_between, F.lit(0.0)) / (count - 1))
    )
    return _alias_moments(count, mean, stddev, over(F.min(low)), over(F.max(high)))


def _alias_moments(
    count: Column, mean: Column, stddev: Column, low: Column, high: Column
) -> list[Column]:
    is_constant = low == high
    mean = F.when(is_constant, low).otherwise(mean)
    stddev = F.when(is_constant & (count > 1), 0.0).otherwise(stddev)
    return [
        value.alias(name)
        for name, value in zip(MOMENT_COLUMNS, (count, mean, stddev, low, high))
    ]
