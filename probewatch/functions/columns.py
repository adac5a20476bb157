"""Column helpers shared by the other expression modules."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Computed values within this tolerance of a threshold are treated as equal to it, so that
# comparisons do not depend on the floating-point summation order across tasks.
TOLERANCE = 1e-9


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite, or null if null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def exceeds(value: ColumnOrName, threshold: Column | float) -> Column:
    """Return whether the value exceeds the threshold by more than ``TOLERANCE``."""
    return as_column(value) > threshold + TOLERANCE


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``TOLERANCE`` of zero with exactly 0."""
    return F.when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def explode_distinct_pair(first: Column, second: Column) -> Column:
    """Explode two values into rows, emitting only the first if they are equal or either is null."""
    return F.explode(
        F.when(first != second, F.array(first, second)).otherwise(F.array(first))
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every reference, which would parse a
    payload repeatedly. The generator acts as an optimizer barrier.
    """
    return F.explode_outer(F.array(value))
