"""Resolve location strings, such as command-line arguments, to topics and tables.

``kafka://host:9092/name`` is a Kafka topic, ``jdbc:postgresql://host/database#name`` is a database
table, and anything else is a folder. Connector options, including credentials, come from the
session config: ``spark.probewatch.jdbc.user`` sets the JDBC option ``user``, and likewise for
``kafka`` and ``files``. ``spark.probewatch.jdbcColumn.event_time`` sets the database column name
for ``event_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from probewatch.sources.jdbc import JdbcTable
from probewatch.sources.layouts import (
    to_stored_names,
    align_to_stored_schema,
    resolve_column_mapping,
    to_canonical_names,
)
from probewatch.sources.tables import ParquetTable, Table, empty_dataframe, read_parquet
from probewatch.sources.topics import FileTopic, KafkaTopic

DISORDER_SETTING = "spark.probewatch.disorderSeconds"

_KAFKA, _JDBC = "kafka://", "jdbc:"


class SchemaMappedTable(Table):
    """An adapter that maps canonical column names to the schema of a possibly pre-existing table.

    Columns missing from new rows are populated by the underlying table if ``fills_columns`` is
    true, and written as null otherwise.
    """

    def __init__(self, table: Table, fills_columns: bool):
        self._table = table
        self._fills_columns = fills_columns
        self._layout: StructType | None = None

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist, and fail fast if it lacks a required column."""
        if self._layout is None:
            self._table.create(schema)
            self._layout = self._table.read().schema
        resolve_column_mapping(self._layout.names, schema.names)

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Append rows, mapping them to the stored schema."""
        if not self._fills_columns:
            self.create(rows.schema)
            template_df = empty_dataframe(rows.sparkSession, self._layout)
            rows = align_to_stored_schema(
                template_df, to_stored_names(template_df.columns, rows)
            )
        self._table.append(rows, token)

    def holds(self, token: str) -> bool:
        """Return whether the write with this token is known to be committed."""
        return self._table.holds(token)

    def read(self) -> DataFrame:
        """Read the table with canonical column names."""
        return to_canonical_names(self._table.read())


def open_topic(spark: SparkSession, location: str) -> FileTopic | KafkaTopic:
    """Open the Kafka or file topic at ``location``."""
    disorder_seconds = spark.conf.get(DISORDER_SETTING, None)
    topic_kwargs = (
        {} if disorder_seconds is None else {"disorder_seconds": int(disorder_seconds)}
    )
    if not location.startswith(_KAFKA):
        return FileTopic(spark, location, _options(spark, "files"), **topic_kwargs)
    bootstrap_servers, _, topic_name = location.removeprefix(_KAFKA).partition("/")
    if not (bootstrap_servers and topic_name):
        raise ValueError(f"Expected {_KAFKA}SERVERS/TOPIC, got {location!r}")
    return KafkaTopic(
        spark, bootstrap_servers, topic_name, _options(spark, "kafka"), **topic_kwargs
    )


def open_table(
    spark: SparkSession, location: str, partition_by: str | None = None
) -> Table:
    """Open the table at ``location``. ``partition_by`` applies only to new Parquet tables."""
    if not location.startswith(_JDBC):
        return SchemaMappedTable(
            ParquetTable(spark, location, partition_by), fills_columns=False
        )
    url, _, table_name = location.rpartition("#")
    if not (url and table_name):
        raise ValueError("Expected a JDBC URL followed by #TABLE")
    table = JdbcTable(
        spark, url, table_name, _options(spark, "jdbc"), _options(spark, "jdbcColumn")
    )
    return SchemaMappedTable(table, fills_columns=True)


def read_location(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from the table or plain Parquet files at ``location``."""
    if location.startswith(_JDBC):
        parsed_schema = StructType.fromDDL(schema)
        return (
            open_table(spark, location)
            .read()
            .select(*parsed_schema.names)
            .to(parsed_schema)
        )
    return read_parquet(spark, location, schema)


def _options(spark: SparkSession, connector: str) -> dict[str, str]:
    prefix = f"spark.probewatch.{connector}."
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }
