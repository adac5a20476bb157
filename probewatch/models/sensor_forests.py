"""Per-sensor isolation forests, so that a freezer is not flagged just for being cold.

The number of forests grows with the fleet, so they are kept in a DataFrame of ``sensor_id``,
serialized ``nodes`` and ``score_cutoff``. Alerts are cogrouped with their forest; forests are
never collected or broadcast. A sensor without a forest gets null scores, and all its alerts are
flagged as anomalies so that none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from probewatch.models.training import (
    DEFAULT_TRAINING_CONFIG,
    TrainingConfig,
    training_rows,
)
from probewatch.models.trees import (
    FEATURES,
    ForestScorer,
    build_trees,
    serialize_nodes,
    to_feature_matrix,
    deserialize_nodes,
)
from probewatch.operators.quantiles import exact_quantiles
from probewatch.operators.skew import get_shuffle_partitions
from probewatch.sources.scratch import stage

_ROWS_PER_SHARD = 100_000
_FOREST_COLUMNS = ("sensor_id", "nodes", "score_cutoff")
_FIT_RESULT_SCHEMA = (
    "sensor_id string, training_rows bigint, nodes binary, score_cutoff double, "
    "pool array<struct<alert_id bigint, anomaly_score double>>"
)


def fit_sensor_forests(
    alerts: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    min_rows: int = 20,
) -> tuple[DataFrame, DataFrame]:
    """Fit a forest for each sensor with at least ``min_rows`` training rows.

    Returns the forests and a prediction for every training row. The task that fits a forest also
    scores its bounded sampling pool, which for most sensors contains every row. The remaining
    sensors are scored in shards afterwards, and their cutoffs are computed from those scores.
    """
    training_df = _filter_scorable(alerts).select("alert_id", "sensor_id", *FEATURES)
    row_counts = stage(
        training_df.groupBy("sensor_id").agg(F.count("*").alias("training_rows"))
    )
    pools = training_df.join(row_counts, "sensor_id", "left").where(
        config.is_drawn(config.trees, F.col("training_rows"))
    )

    def fit_sensor(pool: pa.Table) -> pa.Table:
        return _fit_sensor_forest(pool, config, min_rows)

    fitted = stage(
        _group_with_fixed_partitions(pools, "sensor_id")
        .applyInArrow(fit_sensor, _FIT_RESULT_SCHEMA)
        .withColumn("is_whole", F.size("pool") == F.col("training_rows"))
    )
    fully_scored = fitted.where("is_whole")
    sampled = fitted.where(~F.col("is_whole"))
    forests = fully_scored.select(*_FOREST_COLUMNS)
    scores = fully_scored.select(
        "sensor_id", "training_rows", "score_cutoff", F.inline("pool")
    )
    if not sampled.isEmpty():
        rows = training_df.join(
            sampled.select("sensor_id", "training_rows"), "sensor_id"
        )
        shard_scores = stage(_score_in_shards(rows, sampled).drop(*FEATURES))
        cutoffs = stage(
            exact_quantiles(
                shard_scores, ["sensor_id"], "anomaly_score", [config.cutoff_quantile]
            )
        ).select("sensor_id", F.col("quantiles")[0].alias("score_cutoff"))
        forests = forests.union(
            sampled.select("sensor_id", "nodes").join(cutoffs, "sensor_id")
        )
        scores = scores.unionByName(shard_scores.join(cutoffs, "sensor_id", "left"))
    predictions = scores.select(
        "alert_id", "sensor_id", "training_rows", "anomaly_score", _is_anomaly()
    )
    return forests.where(F.col("score_cutoff").isNotNull()), predictions


def apply_sensor_forests(alerts: DataFrame, forests: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``anomaly`` to the alerts with a sensor and finite features."""
    scores = _score_in_shards(_filter_scorable(alerts), forests)
    with_cutoffs = scores.join(
        forests.select("sensor_id", "score_cutoff"), "sensor_id", "left"
    )
    return with_cutoffs.select(*scores.columns, _is_anomaly())


def _filter_scorable(alerts: DataFrame) -> DataFrame:
    return training_rows(alerts).where(F.col("sensor_id").isNotNull())


def _is_anomaly() -> Column:
    return F.coalesce(
        F.col("anomaly_score") > F.col("score_cutoff"), F.lit(True)
    ).alias("anomaly")


def _fit_sensor_forest(
    pool: pa.Table, config: TrainingConfig, min_rows: int
) -> pa.Table:
    serialized = None
    cutoff = None
    scores = [None] * len(pool)
    if pool["training_rows"][0].as_py() >= min_rows:
        points = to_feature_matrix(pool)
        nodes = build_trees(
            points, range(config.trees), config.sample_size, config.seed
        )
        serialized = serialize_nodes(nodes)
        scores = ForestScorer(nodes).score(points)
        cutoff = np.quantile(scores, config.cutoff_quantile)
    scored = pa.StructArray.from_arrays(
        [pool["alert_id"].combine_chunks(), pa.array(scores, pa.float64())],
        ["alert_id", "anomaly_score"],
    )
    return pa.table(
        {
            "sensor_id": pool["sensor_id"][:1],
            "training_rows": pool["training_rows"][:1],
            "nodes": pa.array([serialized], pa.binary()),
            "score_cutoff": pa.array([cutoff], pa.float64()),
            "pool": pa.ListArray.from_arrays([0, len(pool)], scored),
        }
    )


def _score_in_shards(rows: DataFrame, forests: DataFrame) -> DataFrame:
    """Score each sensor's rows in shards of bounded size, replicating its forest to each shard."""
    num_shards = F.ceil(F.count("*") / _ROWS_PER_SHARD).alias("shards")
    shard_counts = stage(rows.groupBy("sensor_id").agg(num_shards))
    sharded_rows = rows.join(shard_counts, "sensor_id", "left").select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), "shards").alias("shard")
    )
    forest_copies = forests.join(shard_counts, "sensor_id").select(
        "sensor_id",
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        "nodes",
    )
    schema = rows.withColumn("anomaly_score", F.lit(None).cast("double")).schema
    arrow_schema = to_arrow_schema(schema)

    def score_shard(shard: pa.Table, forest: pa.Table) -> pa.Table:
        scores = pa.nulls(len(shard), pa.float64())
        if serialized := forest["nodes"].drop_null().to_pylist():
            scores = pa.array(
                ForestScorer(deserialize_nodes(serialized[0])).score(
                    to_feature_matrix(shard)
                )
            )
        return (
            shard.drop_columns("shard")
            .append_column("anomaly_score", scores)
            .cast(arrow_schema)
        )

    left, right = (
        _group_with_fixed_partitions(df, "sensor_id", "shard")
        for df in (sharded_rows, forest_copies)
    )
    return left.cogroup(right).applyInArrow(score_shard, schema)


def _group_with_fixed_partitions(rows: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count, as these groups are compute-heavy for their byte size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )
