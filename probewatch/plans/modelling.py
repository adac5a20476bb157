"""Model training and inference queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from probewatch.functions.formats import prediction_label
from probewatch.jobs.alerts import retrain, retrain_per_sensor
from probewatch.models.climates import cluster_profiles, sensor_profiles
from probewatch.models.drift import compute_input_drift
from probewatch.models.feedback import replay_retraining
from probewatch.models.forecast import forecast_windows
from probewatch.models.forest import (
    compare_forests,
    load_forest,
    require_model,
    with_scores,
)
from probewatch.models.sensor_forests import apply_sensor_forests, fit_sensor_forests
from probewatch.models.sequences import fit_and_score_segments
from probewatch.plans.inputs import (
    read_candidate_alerts,
    load_deployed_model,
    make_scratch_table,
    read_stored_alerts,
    read_stored_readings,
)
from probewatch.sources.datasets import read_table
from probewatch.sources.scratch import create_scratch_folder, stage

FORECAST_FROM = datetime(2025, 3, 4, 2, tzinfo=UTC)

_PREDICTION_COLUMNS = ("anomaly_score", "anomaly")


def answer_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each request with the deployed model. Fails if there is no model."""
    requests = read_table(spark, data_dir, "predict_requests")
    predictions = with_scores(requests, load_deployed_model(spark, data_dir))
    return predictions.select(
        "request_id", *_PREDICTION_COLUMNS, prediction_label("anomaly").alias("label")
    )


def retrain_alert_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forest on all stored alerts, and return its prediction for each."""
    return retrain(
        read_stored_alerts(spark, data_dir), create_scratch_folder(spark, "model")
    )


def deploy_and_score(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Overwrite ``model_path`` with the deployed model, then reload it and score stored alerts."""
    load_deployed_model(spark, data_dir).save(spark, model_path)
    scored = with_scores(
        read_stored_alerts(spark, data_dir), load_forest(spark, model_path)
    )
    return scored.select("alert_id", *_PREDICTION_COLUMNS)


def retrain_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions from the deployed and retrained forests on candidate alerts."""
    deployed_model = load_deployed_model(spark, data_dir)
    path = create_scratch_folder(spark, "candidate-model")
    retrain(read_stored_alerts(spark, data_dir), path)
    new_model = require_model(load_forest(spark, path))
    return compare_forests(
        read_candidate_alerts(spark, data_dir), deployed_model, new_model
    ).select(
        "message_id",
        "deployed_score",
        "deployed_outlier",
        "new_score",
        "new_cutoff",
        "new_outlier",
    )


def per_sensor_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forest per sensor, and score each stored alert with its sensor's model."""
    return retrain_per_sensor(
        read_stored_alerts(spark, data_dir), make_scratch_table(spark, "models")
    )


def compare_sensor_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate with the deployed forest and one trained on its sensor's history."""
    forests, _ = fit_sensor_forests(read_stored_alerts(spark, data_dir))
    deployed_scores = with_scores(
        read_candidate_alerts(spark, data_dir), load_deployed_model(spark, data_dir)
    )
    aliases = {"anomaly_score": "deployed_score", "anomaly": "deployed_outlier"}
    scored = apply_sensor_forests(
        stage(deployed_scores.withColumnsRenamed(aliases)), forests
    )
    return scored.select(
        "message_id", "sensor_id", *aliases.values(), *_PREDICTION_COLUMNS
    )


def retrain_feedback_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate hourly feedback drift when each model trains on alerts accepted by earlier ones."""
    return replay_retraining(
        read_stored_alerts(spark, data_dir), read_candidate_alerts(spark, data_dir)
    )


def cluster_sensor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into five clusters by their typical temperature and humidity."""
    return cluster_profiles(sensor_profiles(read_stored_readings(spark, data_dir)))


def forecast_window_mean(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Forecast each 30-second mean from ``start`` onward, using a model trained on earlier data."""
    return forecast_windows(read_stored_readings(spark, data_dir), start)


def sequence_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each five-minute segment using its sensor's sequence model."""
    return fit_and_score_segments(read_stored_readings(spark, data_dir))


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly feature drift between live alerts and the training data."""
    return compute_input_drift(
        read_stored_alerts(spark, data_dir), read_candidate_alerts(spark, data_dir)
    )
