"""Access to the tables in ``schemas.TABLE_SCHEMAS``, stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probewatch import schemas
from probewatch.sources.tables import read_parquet


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return read_parquet(
        spark, table_path(data_dir, table_name), schemas.TABLE_SCHEMAS[table_name]
    )
