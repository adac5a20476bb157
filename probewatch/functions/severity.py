"""Z-score calculation and severity classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from probewatch.functions.columns import ColumnOrName, as_column, exceeds, snap_to_zero

NORMAL = "NORMAL"
CRITICAL = "CRITICAL"

# Alert severities in ascending order, and the default threshold that |z| must exceed for each.
SEVERITIES = ("LOW", "MEDIUM", "HIGH", CRITICAL)
SEVERITY_THRESHOLDS = (0.5, 0.8, 1.2, 1.5)


def z_score(value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName) -> Column:
    """Return the signed z-score, or 0 if the standard deviation is zero or null."""
    stddev_col = as_column(stddev)
    z = (as_column(value) - as_column(mean)) / stddev_col
    return F.when(stddev_col > 0, snap_to_zero(z)).otherwise(0.0)


def classify_severity(
    z: ColumnOrName, thresholds: Sequence[float] = SEVERITY_THRESHOLDS
) -> Column:
    """Return the highest severity whose threshold ``|z|`` exceeds.

    Returns NORMAL if no threshold is exceeded, or if ``z`` is null or NaN.
    """
    if len(thresholds) != len(SEVERITIES) or list(thresholds) != sorted(thresholds):
        raise ValueError(
            f"Expected one rising bound for each of {SEVERITIES}, got {thresholds}"
        )
    abs_z = F.abs(z)
    severity = F.when(F.isnan(abs_z), NORMAL)
    for name, threshold in zip(reversed(SEVERITIES), reversed(thresholds)):
        severity = severity.when(exceeds(abs_z, threshold), name)
    return severity.otherwise(NORMAL)


def severity_rank(severity: ColumnOrName = "severity") -> Column:
    """Map a severity to its rank, from 1 (LOW) to 4 (CRITICAL). Other values map to null."""
    position = F.array_position(F.lit(list(SEVERITIES)), as_column(severity))
    return F.when(position > 0, position.cast("int"))


def severity_name(rank: ColumnOrName) -> Column:
    """Map a rank to its severity name, the inverse of ``severity_rank``."""
    return F.get(F.lit(list(SEVERITIES)), as_column(rank) - 1)


def is_critical(severity: ColumnOrName = "severity") -> Column:
    """Return whether the severity is CRITICAL, using null-safe equality."""
    return as_column(severity).eqNullSafe(CRITICAL)
