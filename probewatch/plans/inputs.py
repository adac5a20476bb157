"""Helpers for reading query inputs from a data directory and creating scratch output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probewatch.jobs.readings import readings_table
from probewatch.models.forest import Forest, load_forest, require_model
from probewatch.operators.messages import parse_readings, parse_well_formed_alerts
from probewatch.sources.datasets import read_table, table_path
from probewatch.sources.scratch import create_scratch_folder
from probewatch.sources.tables import ParquetTable

CHAT_ID = "ops-room"


def read_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``sensor_readings`` table."""
    return read_table(spark, data_dir, "sensor_readings")


def read_stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``sensor_alerts`` table."""
    return read_table(spark, data_dir, "sensor_alerts")


def read_topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse messages from the reading topic."""
    return parse_readings(read_table(spark, data_dir, "reading_messages"))


def read_candidate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed alerts from the alert topic."""
    return parse_well_formed_alerts(read_table(spark, data_dir, "alert_messages"))


def load_deployed_model(spark: SparkSession, data_dir: str) -> Forest:
    """Load the deployed forest, raising an error if it is unreadable."""
    return require_model(load_forest(spark, table_path(data_dir, "forest_nodes")))


def make_scratch_table(spark: SparkSession, name: str) -> ParquetTable:
    """Return a handle to a new, unwritten table in scratch space."""
    return ParquetTable(spark, create_scratch_folder(spark, name))


def make_scratch_readings_table(spark: SparkSession) -> ParquetTable:
    """Return a handle to a new, unwritten readings table in scratch space."""
    return readings_table(spark, create_scratch_folder(spark, "readings"))
