"""Parquet runs bucketed and sorted by one key, so sort-merge joins need no shuffle or sort."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark settings required when reading runs.
BUCKETED_SCAN_CONF = {
    # Let joins reuse the sort order of single-file buckets instead of sorting them again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Otherwise Spark 4.1 plans a union of runs as bucketed but does not execute it that way,
    # which produces incorrect group counts.
    "spark.sql.unionOutputPartitioning": "false",
}


def write_run(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write one sorted file per bucket to a new directory."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_run(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a run, exposing its bucketing and sort order to the query planner."""
    with _temp_table_name(spark) as table_name:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Only catalog tables can declare bucketing. Dropping an external table keeps its files.
    """
    table_name = f"sorted_run_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
