"""Grouped operations that stay exact and parallel under data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from probewatch.functions.columns import ColumnOrName
from probewatch.sources.scratch import stage

# A group with more rows than this threshold is treated as skewed and split across tasks.
SKEW_THRESHOLD_SETTING = "spark.probewatch.crowdedGroupRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 500_000

# Non-skewed groups are repartitioned so that tasks get at most this many rows on average.
TASK_ROWS_SETTING = "spark.probewatch.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Set this to "merge" if a shuffle partition of a summary would not fit in a task's memory.
SUMMARY_JOIN_SETTING = "spark.probewatch.summaryJoin"

_SAMPLES_PER_SKEWED_GROUP = 200
_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Map tasks stream their output for shuffles of up to this many partitions, and buffer it otherwise.
_BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_DEFAULT_BYPASS_MERGE_THRESHOLD = 200

Transform = Callable[[DataFrame], DataFrame]


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, keeping the left side's key columns.

    This condition also forces a separate shuffle on each side, which AQE skew handling requires:
    it splits a skewed partition only between two plain shuffles, not when one side is an aggregate
    that is already partitioned by the join keys.
    """
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its group's single summary row.

    The summary grows with the data, so it is never broadcast. With one row per key it partitions
    evenly, and the default shuffle hash join avoids sorting the rows.
    """
    strategy = rows.sparkSession.conf.get(SUMMARY_JOIN_SETTING, "shuffle_hash")
    return join_null_safe(rows, summary.hint(strategy), join_keys, how)


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, to process in a single task."""
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS)))


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    skewed_transform: Transform,
) -> DataFrame:
    """Apply ``transform`` to groups that fit in one task and ``skewed_transform`` to the rest.

    The two must be logically equivalent, and every row goes through one of them. Group sizes are
    estimated eagerly, in one pass that shuffles only a small sample.
    """
    return _apply_by_group_size(
        rows, keys, lambda df, _: transform(df), skewed_transform
    )


def apply_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    skewed_transform: Transform | None = None,
) -> DataFrame:
    """Apply ``transform``, whose aggregations and windows must all group by at least ``keys``.

    Non-skewed groups are shuffled once for the whole transform, with a partition count that scales
    with the row count. Skewed groups use ``skewed_transform`` if given. Otherwise they are shuffled
    at each step, so the first aggregation reduces them before any task receives a whole group.
    """
    return _apply_by_group_size(
        rows,
        keys,
        lambda df, row_count: transform(_repartition_by_row_count(df, keys, row_count)),
        skewed_transform or transform,
    )


def _apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, float], DataFrame],
    skewed_transform: Transform,
) -> DataFrame:
    """Implement ``apply_by_group_size``, also passing ``transform`` its estimated input row count."""
    threshold = get_skew_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SKEWED_GROUP / threshold)
    sample_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    is_skewed = F.col("count") > threshold * fraction
    skewed_group_count, non_skewed_row_count = sample_counts.agg(
        F.count_if(is_skewed),
        F.zeroifnull(F.sum(F.when(~is_skewed, F.col("count")))) / fraction,
    ).first()
    if not skewed_group_count:
        return transform(rows, non_skewed_row_count)
    skewed_keys = stage(sample_counts.filter(is_skewed).select(*keys))
    return transform(
        join_null_safe(rows, skewed_keys, keys, "anti"), non_skewed_row_count
    ).unionByName(skewed_transform(join_null_safe(rows, skewed_keys, keys, "semi")))


def _repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by ``keys``, sized by row count and rounded up to a multiple of the core count.

    By default, Spark sizes partitions by compressed bytes. Readings take tens of times that
    space in the sorts and hash tables of a multi-step transform.
    """
    spark = rows.sparkSession
    required_tasks = row_count / int(
        spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    if required_tasks <= 1:
        return rows.repartition(*keys)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = math.ceil(required_tasks / num_cores) * num_cores
    return _limit_map_task_size(rows, keys, num_partitions).repartition(
        num_partitions, *keys
    )


def _limit_map_task_size(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Limit the rows each map task buffers in a shuffle by ``keys`` into ``num_partitions``.

    One Parquet split can decompress to gigabytes of readings. If its task would have to buffer
    them, they are first streamed into smaller partitions, provided that this halves the largest.
    """
    conf = rows.sparkSession.conf
    bypass_threshold = int(
        conf.get(_BYPASS_MERGE_THRESHOLD_SETTING, str(_DEFAULT_BYPASS_MERGE_THRESHOLD))
    )
    if num_partitions <= bypass_threshold:
        return rows
    partition_sizes = (
        rows.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    if not partition_sizes.agg(
        F.max("count") * bypass_threshold > 2 * F.sum("count")
    ).first()[0]:
        return rows
    # Repartition by final partition ID so each map task writes a few large shuffle blocks. Dropping
    # the column also keeps Spark from collapsing the two shuffles into one.
    with_partition_id = rows.withColumn(
        "_partition", F.pmod(F.hash(*keys), F.lit(num_partitions))
    )
    return with_partition_id.repartitionById(bypass_threshold, "_partition").drop(
        "_partition"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Sort rows into evenly sized range partitions and add the partition ID as ``_slice``.

    If ``num_partitions`` is omitted, Spark chooses it by data size. Range boundaries are
    nondeterministic, so stage the result before reading it more than once.
    """
    partitioned = (
        rows.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else rows.repartitionByRange(*order_by)
    )
    return partitioned.sortWithinPartitions(*order_by).withColumn(
        "_slice", F.spark_partition_id()
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate within a group, optionally excluding the current row."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: ColumnOrName
    include_current: bool = True

    def over(self, window: WindowSpec) -> Column:
        """Apply the aggregate over an ordered window."""
        frame_end = Window.currentRow if self.include_current else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return a cumulative sum aggregate."""
    return RunningAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b), value)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return a cumulative minimum aggregate."""
    return RunningAggregate(F.min, F.least, value)


def running_max(value: ColumnOrName, include_current: bool = True) -> RunningAggregate:
    """Return a cumulative maximum aggregate."""
    return RunningAggregate(F.max, F.greatest, value, include_current)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates for groups of any size. Later columns may refer to earlier ones."""

    def aggregate_non_skewed(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        for name, running_agg in columns.items():
            df = df.withColumn(name, running_agg.over(window))
        return df

    def aggregate_skewed(df: DataFrame) -> DataFrame:
        return with_running_aggregates_in_slices(df, keys, order_by, **columns)

    return apply_by_group_size(rows, keys, aggregate_non_skewed, aggregate_skewed)


def with_running_aggregates_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **columns: RunningAggregate,
) -> DataFrame:
    """Compute ``with_running_aggregates`` for skewed groups as a parallel prefix scan.

    Each slice (range partition) is aggregated independently, then combined with the aggregate of
    the preceding slices.
    """
    rows = stage(
        range_partition_and_sort(
            rows, [*keys, *order_by], get_shuffle_partitions(rows.sparkSession)
        )
    )
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for name, running_agg in columns.items():
        slice_totals = rows.groupBy(*slice_keys).agg(
            running_agg.aggregate(running_agg.value).alias("_carry")
        )
        prefix_totals = stage(
            slice_totals.withColumn(
                "_carry", running_agg.aggregate("_carry").over(preceding_slices)
            )
        )
        rows = (
            join_null_safe(rows, prefix_totals, slice_keys, "left")
            .withColumn(
                name,
                running_agg.combine(F.col("_carry"), running_agg.over(slice_window)),
            )
            .drop("_carry")
        )
    return rows.drop("_slice")


def get_map_side_limit(spark: SparkSession) -> int:
    """Return the largest ``k`` for which ``top_k`` applies its limit before the shuffle."""
    return int(spark.conf.get(_MAP_SIDE_LIMIT_SETTING))


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For a small ``k``, Spark limits each group to ``k`` rows per task before the shuffle. A larger
    ``k`` disables that optimization, so rows are numbered with ``with_running_aggregates`` instead.
    """
    if k <= get_map_side_limit(rows.sparkSession):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = rows.withColumn(rank_col, F.row_number().over(window))
    else:
        ranked = with_running_aggregates(
            rows, keys, order_by, **{rank_col: running_sum(F.lit(1))}
        )
    return ranked.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
