"""Tables in a SQL database such as PostgreSQL. The JDBC driver must be on Spark's classpath."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from probewatch.sources.layouts import to_stored_names
from probewatch.sources.tables import Table, empty_dataframe


class JdbcTable(Table):
    """A database table that is interchangeable with ``ParquetTable`` for reads and appends.

    Delivery is at-least-once: a retried batch is inserted again.

    Args:
        options: Spark JDBC options, such as credentials, ``numPartitions`` to limit connections,
            and ``partitionColumn`` with its bounds for parallel reads.
        column_names: Mapping from canonical to database column names, for columns not covered
            by ``layouts.COLUMN_ALIASES``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        options: Mapping[str, str] | None = None,
        column_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        defaults = {"batchsize": "10000", "fetchsize": "10000"}
        self._options = {**defaults, **(options or {}), "url": url, "dbtable": table}
        self._stored_names = dict(column_names or {})

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._write(empty_dataframe(self.spark, schema), "ignore")

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Insert rows mapped by ``to_stored_names``. The database populates any other columns."""
        self.create(rows.schema)
        self._write(to_stored_names(self.read().columns, rows), "append")

    def read(self) -> DataFrame:
        """Read the table. Spark pushes filters and column pruning down to the database."""
        stored_to_canonical = {
            stored: canonical for canonical, stored in self._stored_names.items()
        }
        return self.spark.read.load(format="jdbc", **self._options).withColumnsRenamed(
            stored_to_canonical
        )

    def _write(self, rows: DataFrame, mode: str) -> None:
        renamed_df = rows.withColumnsRenamed(self._stored_names)
        renamed_df.write.save(format="jdbc", mode=mode, **self._options)
