"""Retraining feedback loop: each forest is trained on alerts that earlier forests confirmed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from probewatch.functions.times import HOUR, floor_time
from probewatch.models.forest import compare_forests
from probewatch.models.training import (
    DEFAULT_TRAINING_CONFIG,
    TrainingConfig,
    fit_forest,
    training_rows,
)
from probewatch.models.trees import FEATURES
from probewatch.operators.cooldown import (
    COOLDOWN_SECONDS,
    get_latest_sent,
    apply_cooldown,
)
from probewatch.sources.scratch import released_stages, create_scratch_folder, stage
from probewatch.sources.tables import ParquetTable

_SENT_SCHEMA = (
    "alert_id bigint, temperature double, z_score double, sensor_id string, severity string, "
    "arrived_at timestamp"
)
_REPORT_SCHEMA = (
    "hour bigint, model_number int, training_rows bigint, score_cutoff double, candidates bigint, "
    "confirmed bigint, confirmed_by_first_model bigint, changed_verdicts bigint, sent bigint"
)


def replay_retraining(
    stored: DataFrame,
    candidates: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Replay hourly retraining and report prediction drift, one row per UTC hour with candidates.

    Before each hour, a forest is fitted on ``stored`` plus all alerts sent so far. It filters that
    hour's candidates, and those that also pass the cooldown are added to the training data. The
    first forest scores every hour as well, as the baseline for ``changed_verdicts``.
    """
    spark = stored.sparkSession
    folder = create_scratch_folder(spark, "feedback")
    by_hour = ParquetTable(spark, f"{folder}/candidates", partition_by="hour")
    by_hour.append(
        candidates.withColumn("hour", F.unix_seconds(floor_time("arrived_at", HOUR)))
    )
    sent_table = ParquetTable(spark, f"{folder}/sent")
    sent_table.create(_SENT_SCHEMA)

    hours = sorted(
        row["hour"] for row in by_hour.read().select("hour").distinct().collect()
    )
    baseline_model, total_sent, report = None, 0, []
    n_stored = training_rows(stored).count()
    for model_number, hour in enumerate(hours, start=1):
        history = sent_table.read()
        training = stored.select("alert_id", *FEATURES).union(
            history.select("alert_id", *FEATURES)
        )
        with released_stages():
            model, _ = fit_forest(training, config)
            baseline_model = baseline_model or model
            hourly_candidates = by_hour.read().filter(F.col("hour") == hour)
            scored = stage(compare_forests(hourly_candidates, baseline_model, model))
            counts = _count_predictions(scored)
            sent_table.append(
                _select_sent_alerts(
                    scored, history, cooldown_seconds, counts["confirmed"]
                )
            )
        n_sent = sent_table.read().count() - total_sent
        report.append(
            (hour, model_number, n_stored + total_sent, model.cutoff, *counts, n_sent)
        )
        total_sent += n_sent

    report_df = spark.createDataFrame(report, _REPORT_SCHEMA)
    return report_df.select(
        F.timestamp_seconds("hour").alias("hour_start"), *report_df.columns[1:]
    )


def _count_predictions(scored: DataFrame) -> Row:
    return scored.agg(
        F.count("*"),
        F.count_if("new_outlier").alias("confirmed"),
        F.count_if("deployed_outlier"),
        F.count_if(F.col("new_outlier") != F.col("deployed_outlier")),
    ).first()


def _select_sent_alerts(
    scored: DataFrame, history: DataFrame, cooldown: int, max_rows: int
) -> DataFrame:
    # Invert message ids to avoid collisions with stored alert ids, which determine each tree's sample.
    return apply_cooldown(
        scored.filter("new_outlier").withColumn(
            "alert_id", F.bitwise_not("message_id")
        ),
        "arrived_at",
        cooldown_seconds=cooldown,
        last_sent=get_latest_sent(history, "arrived_at"),
        at_most=max_rows,
    )
