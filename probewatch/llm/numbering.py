"""Row numbering for a few very large groups, without moving a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.columns import ColumnOrName
from probewatch.operators.skew import range_partition_and_sort
from probewatch.sources.scratch import stage


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each non-null ``key``.

    Rows are numbered within evenly sized, sorted range partitions. The window that computes the
    offsets runs only over the per-partition counts.
    """
    partitioned = range_partition_and_sort(df, [key, *order_by])
    numbered = stage(
        partitioned.withColumn(output_col, F.monotonically_increasing_id())
    )
    slice_sizes = numbered.groupBy(key, "_slice").agg(
        F.min(output_col).alias("first"), F.count("*").alias("n")
    )
    n_preceding = F.sum("n").over(Window.partitionBy(key).orderBy("_slice")) - F.col(
        "n"
    )
    offsets = stage(
        slice_sizes.select(
            key, "_slice", (n_preceding - F.col("first")).alias("_shift")
        )
    )
    row_number = (F.col(output_col) + F.col("_shift")).alias(output_col)
    return numbered.join(offsets, [key, "_slice"]).select(*df.columns, row_number)
