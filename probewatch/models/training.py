"""Training for the fleet-wide isolation forest.

Each tree needs only a small sample. Rows are sampled by a seeded hash of ``alert_id``, so the same
alerts produce the same forest regardless of partitioning, and a retried task samples the same rows.
The cutoff is then an exact quantile of the scores of all training rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch import schemas
from probewatch.functions.columns import is_finite
from probewatch.models.forest import Forest
from probewatch.models.trees import FEATURES, build_trees, to_feature_matrix
from probewatch.operators.quantiles import global_quantiles
from probewatch.sources.scratch import stage

_TREES_PER_TASK = 10
_EXTRA_SAMPLE_ROWS = 1_000


@dataclass(frozen=True)
class TrainingConfig:
    """Forest hyperparameters. ``contamination`` is the fraction of training rows to flag."""

    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 1 or not 0 <= self.contamination <= 1:
            raise ValueError(f"Not a trainable setting: {self}")

    @property
    def cutoff_quantile(self) -> float:
        """The quantile of the training scores above which rows are outliers."""
        return 1 - self.contamination

    def is_drawn(self, num_trees: int, row_count: Column | int, *salt: str) -> Column:
        """Return a predicate selecting the sampling pool for ``num_trees`` trees.

        The pool is drawn from ``row_count`` alerts. Its expected size is at least twice
        ``sample_size`` plus a wide margin, so in practice it always holds a full sample.
        """
        pool_size = max(num_trees, 2) * self.sample_size + _EXTRA_SAMPLE_ROWS
        uniform_hash = F.xxhash64(F.lit(self.seed), *salt, "alert_id") / 2.0**64 + 0.5
        return uniform_hash * row_count <= pool_size


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def training_rows(alerts: DataFrame) -> DataFrame:
    """Return the alerts whose features are both finite."""
    return alerts.filter(is_finite("temperature") & is_finite("z_score"))


def fit_forest(
    alerts: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> tuple[Forest, DataFrame]:
    """Fit one forest on all alerts.

    Returns the forest and each training row's ``alert_id``, ``anomaly_score`` and ``anomaly``.
    """
    training_df = training_rows(alerts).select("alert_id", *FEATURES)
    row_count = training_df.count()
    if not row_count:
        raise ValueError(
            "Nothing to train on: no alert has a finite temperature and z_score"
        )

    def build_tree_batch(pool: pa.Table) -> pa.Table:
        first_tree_id = pool["first_tree"][0].as_py()
        tree_ids = range(
            first_tree_id, min(first_tree_id + _TREES_PER_TASK, config.trees)
        )
        return build_trees(
            to_feature_matrix(pool), tree_ids, config.sample_size, config.seed
        )

    first_tree_ids = F.sequence(
        F.lit(0), F.lit(config.trees - 1), F.lit(_TREES_PER_TASK)
    )
    nodes = (
        training_df.withColumn("first_tree", F.explode(first_tree_ids))
        .filter(config.is_drawn(_TREES_PER_TASK, row_count, "first_tree"))
        .groupBy("first_tree")
        .applyInArrow(build_tree_batch, schemas.TREE_NODE_SCHEMA)
    )
    uncalibrated = Forest.from_table(nodes.withColumn("score_cutoff", F.lit(1.0)))
    scores = stage(
        training_df.select("alert_id", uncalibrated.score().alias("anomaly_score"))
    )
    [cutoff] = global_quantiles(scores, "anomaly_score", [config.cutoff_quantile])
    predictions = scores.withColumn("anomaly", F.col("anomaly_score") > cutoff)
    return replace(uncalibrated, cutoff=cutoff), predictions
