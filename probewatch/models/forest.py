"""Persistence and alert scoring for the deployed isolation forest."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch import schemas
from probewatch.functions.columns import evaluate_once
from probewatch.models.trees import FEATURES, ForestScorer, to_feature_matrix
from probewatch.sources.tables import ParquetTable, read_parquet

log = logging.getLogger(__name__)

# The forest is shipped to every task, so exceeding this limit (about 1 GB) raises an error.
# Model size does not grow with the data: 100 trees from samples of 256 have at most 51,100 nodes.
MAX_NODES_SETTING = "spark.probewatch.maxForestNodes"
_DEFAULT_MAX_NODES = 20_000_000

# Spark and Parquet error substrings that indicate missing files, corruption or a schema mismatch.
_UNREADABLE_MODEL_ERRORS = (
    "PATH_NOT_FOUND",
    "UNRESOLVED_COLUMN",
    "CANNOT_READ_FILE_FOOTER",
    "PARQUET_COLUMN_DATA_TYPE_MISMATCH",
    "is not a Parquet file",
    "can not read class org.apache.parquet",
    "ParquetDecodingException",
    "FAILED_TO_UNCOMPRESS",
)


class ModelTooLargeError(RuntimeError):
    """Raised when a forest exceeds the session's node limit."""


class ModelNotLoadedError(RuntimeError):
    """Raised when a prediction is requested but no model is loaded."""


@dataclass(frozen=True)
class Forest:
    """An isolation forest over temperature and z-score. Scores above ``cutoff`` mark outliers."""

    nodes: pa.Table
    cutoff: float

    @classmethod
    def from_table(cls, nodes: DataFrame) -> Forest:
        """Collect and validate a forest from a table matching ``schemas.FOREST_NODE_SCHEMA``."""
        limit = int(
            nodes.sparkSession.conf.get(MAX_NODES_SETTING, str(_DEFAULT_MAX_NODES))
        )
        node_table = nodes.limit(limit + 1).toArrow()
        if len(node_table) > limit:
            raise ModelTooLargeError(
                f"The forest has over {limit} nodes; see {MAX_NODES_SETTING}"
            )
        cutoffs = node_table["score_cutoff"].unique().to_pylist()
        if len(cutoffs) != 1 or cutoffs[0] is None or not math.isfinite(cutoffs[0]):
            raise ValueError("A forest needs nodes that agree on one finite cutoff")
        trees = node_table.drop_columns("score_cutoff").combine_chunks()
        ForestScorer(trees)
        return cls(trees, cutoffs[0])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the forest to a DataFrame of nodes; the inverse of ``from_table``."""
        nodes = spark.createDataFrame(self.nodes, schemas.TREE_NODE_SCHEMA)
        return nodes.withColumn("score_cutoff", F.lit(self.cutoff))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest to ``path``, atomically replacing any existing model."""
        ParquetTable(spark, path).replace(self.to_table(spark).coalesce(1))

    def score(self) -> Column:
        """Return the anomaly score column, which is null unless both features are finite."""
        scorer = ForestScorer(self.nodes)

        @F.arrow_udf("double")
        def forest_score(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for features in batches:
                points = to_feature_matrix(pa.table(list(features), names=FEATURES))
                is_invalid = ~np.isfinite(points).all(axis=1)
                points[is_invalid] = 0.0
                yield pa.array(scorer.score(points), mask=is_invalid)

        return forest_score(*FEATURES)


def load_forest(spark: SparkSession, path: str) -> Forest | None:
    """Load the forest at ``path``, written by ``Forest.save`` or as plain Parquet.

    Logs a warning and returns None only if the model is missing or corrupt. Other failures are
    raised, since continuing without a valid model would confirm every alert.
    """
    try:
        return Forest.from_table(read_parquet(spark, path, schemas.FOREST_NODE_SCHEMA))
    except (PySparkException, Py4JJavaError, KeyError, ValueError) as error:
        is_spark_error = isinstance(error, PySparkException | Py4JJavaError)
        if is_spark_error and not any(
            marker in str(error) for marker in _UNREADABLE_MODEL_ERRORS
        ):
            raise
        log.warning("No readable model at %s: %s", path, str(error).partition("\n")[0])
        return None


def require_model(model: Forest | None) -> Forest:
    """Return the model, or raise ``ModelNotLoadedError`` if it is None."""
    if model is None:
        raise ModelNotLoadedError("Model not loaded")
    return model


def with_scores(rows: DataFrame, model: Forest | None) -> DataFrame:
    """Add ``anomaly_score`` and ``anomaly``, both null unless the features are finite.

    Raises ``ModelNotLoadedError`` if ``model`` is None.
    """
    forest = require_model(model)
    scored = rows.withColumn("anomaly_score", evaluate_once(forest.score()))
    return scored.withColumn("anomaly", F.col("anomaly_score") > forest.cutoff)


def with_confirmation(alerts: DataFrame, model: Forest | None) -> DataFrame:
    """Add ``anomaly_score`` and ``confirmed``. Without a model every alert is confirmed."""
    if model is None:
        null_score = F.lit(None).cast("double")
        return alerts.withColumns(
            {"anomaly_score": null_score, "confirmed": F.lit(True)}
        )
    return with_scores(alerts, model).withColumnRenamed("anomaly", "confirmed")


def filter_confirmed_alerts(alerts: DataFrame, model: Forest | None) -> DataFrame:
    """Return the alerts that the model confirms as outliers, or all alerts if there is no model."""
    return with_confirmation(alerts, model).filter("confirmed").drop("confirmed")


def compare_forests(alerts: DataFrame, deployed: Forest, new: Forest) -> DataFrame:
    """Add both forests' scores and outlier flags, and the new forest's cutoff."""
    scored = alerts.withColumns(
        {"deployed_score": deployed.score(), "new_score": new.score()}
    )
    return scored.select(
        *alerts.columns,
        "deployed_score",
        (F.col("deployed_score") > deployed.cutoff).alias("deployed_outlier"),
        "new_score",
        F.lit(new.cutoff).alias("new_cutoff"),
        (F.col("new_score") > new.cutoff).alias("new_outlier"),
    )
