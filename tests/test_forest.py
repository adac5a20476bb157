"""Test isolation forest construction, scoring, training and deployment."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from probewatch import schemas
from probewatch.models import forest, sensor_forests
from probewatch.models.forest import (
    Forest,
    ModelNotLoadedError,
    filter_confirmed_alerts,
    load_forest,
    with_scores,
)
from probewatch.models.sensor_forests import apply_sensor_forests, fit_sensor_forests
from probewatch.models.training import TrainingConfig, fit_forest
from probewatch.models.trees import (
    FEATURES,
    ForestScorer,
    build_trees,
    serialize_nodes,
    deserialize_nodes,
)
from probewatch.plans import modelling
from probewatch.plans.inputs import read_candidate_alerts, read_stored_alerts
from tests.builders import make_df
from tests.comparison import as_tuples, assert_rows

RNG = np.random.default_rng(5)
INLIERS = RNG.uniform([20, -1.5], [25, 1.5], (1000, 2))
OUTLIERS = RNG.uniform([33, 2.5], [37, 2.85], (10, 2))
NODES = build_trees(INLIERS.round(1), range(8), 64, seed=1)


def make_alerts(spark, points, sensor="a", first_id=0):
    rows = [(n, sensor, t, z, "LOW", 0) for n, (t, z) in enumerate(points, first_id)]
    return make_df(spark, rows, schemas.ALERT_SCHEMA)


def compute_standardized_distance(features):
    return np.hypot(
        *((features - features.mean()) / features.std()).fillna(0).to_numpy().T
    )


def compute_expected_score(nodes, point):
    def average_path_length(n):
        return (
            n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        )

    def path_length(node):
        if node["feature"] == "leaf":
            return node["node_depth"] + average_path_length(node["sample_count"])
        goes_left = point[FEATURES.index(node["feature"])] <= node["split_value"]
        return path_length(nodes[node["left_id" if goes_left else "right_id"]])

    roots = [node for node in nodes.values() if node["node_depth"] == 0]
    return 2 ** (
        -np.mean([path_length(root) for root in roots])
        / average_path_length(roots[0]["sample_count"])
    )


def test_tree_structure_and_sample_counts_are_consistent():
    nodes = {node["node_id"]: node for node in NODES.to_pylist()}
    assert len(nodes) == len(NODES)
    for node in nodes.values():
        left = nodes[node["left_id"]]
        right = nodes[node["right_id"]]
        assert node["sample_count"] >= 1
        assert node["node_depth"] <= 6
        if node["feature"] == "leaf":
            assert left is right is node
        else:
            assert left["sample_count"] + right["sample_count"] == node["sample_count"]
    assert deserialize_nodes(serialize_nodes(NODES)) == NODES


def test_traversal_and_lookup_scores_match_reference_including_split_values():
    points = np.vstack(
        [INLIERS, RNG.choice(NODES["split_value"].to_numpy(), (1000, 2))]
    )
    scorer = ForestScorer(NODES)
    nodes = {node["node_id"]: node for node in NODES.to_pylist()}
    batched_scores = np.concatenate(
        [scorer.score(batch) for batch in np.array_split(points, 40)]
    )
    assert scorer.score(points).tolist() == batched_scores.tolist()
    assert batched_scores == pytest.approx(
        [compute_expected_score(nodes, point) for point in points]
    )


def test_flags_injected_outliers_regardless_of_partitioning(spark):
    alerts_df = make_alerts(
        spark, np.vstack([OUTLIERS, *[INLIERS + n / 1e3 for n in range(6)]])
    )
    model, predictions_df = fit_forest(alerts_df)
    flagged_ids = {row["alert_id"] for row in predictions_df.where("anomaly").collect()}
    assert flagged_ids >= set(range(len(OUTLIERS)))
    assert len(flagged_ids) == pytest.approx(0.05 * alerts_df.count(), abs=6)
    refit_model, refit_predictions_df = fit_forest(alerts_df.repartition(7))
    assert refit_model.cutoff == model.cutoff
    assert sorted(as_tuples(refit_predictions_df)) == sorted(as_tuples(predictions_df))


@pytest.mark.parametrize("rows", [1, 30])
def test_identical_rows_are_not_anomalies(spark, rows):
    _, predictions_df = fit_forest(
        make_alerts(spark, [(20.0, 1.0)] * rows), TrainingConfig(trees=3)
    )
    assert_rows(predictions_df.drop("alert_id"), [(0.5, False)] * rows)


def test_training_requires_row_with_finite_features(spark):
    with pytest.raises(ValueError, match="Nothing to train on"):
        fit_forest(make_alerts(spark, [(math.nan, 1.0), (20.0, None)]))


def test_save_overwrites_existing_model(spark, tmp_path):
    old_model = Forest(build_trees(OUTLIERS, range(20), 8, 2), 0.1)
    new_model = Forest(NODES, 0.55)
    old_model.save(spark, str(tmp_path))
    new_model.save(spark, str(tmp_path))
    loaded_model = load_forest(spark, str(tmp_path))
    assert loaded_model.cutoff == new_model.cutoff
    assert sorted(as_tuples(loaded_model.nodes)) == sorted(as_tuples(NODES))


def test_missing_or_corrupt_model_logs_warning(spark, tmp_path, caplog):
    # The corruption is synthetic.
    (tmp_path / "garbled").write_bytes(b"not a model")
    Forest(NODES.slice(0, 20), 0.5).save(spark, str(tmp_path / "truncated"))
    cyclic_nodes = NODES.set_column(
        5, "left_id", pa.repeat(NODES["node_id"][0], len(NODES))
    )
    Forest(cyclic_nodes, 0.5).save(spark, str(tmp_path / "cyclic"))
    for name in ("absent", "garbled", "truncated", "cyclic"):
        assert load_forest(spark, str(tmp_path / name)) is None
    assert caplog.text.count("No readable model") == 4


def test_replicated_million_node_forest_confirms_same_alerts(
    spark, tmp_path, configure
):
    small_model = Forest(NODES, 0.55)
    replicated_df = small_model.to_table(spark).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(1_000_000 // len(NODES))))
    )
    id_cols = ("node_id", "tree_id", "left_id", "right_id")
    rekeyed_df = replicated_df.withColumns(
        {name: F.xxhash64("copy", name) for name in id_cols}
    )
    rekeyed_df.drop("copy").write.parquet(path := str(tmp_path / "large"))
    alerts_df = make_alerts(spark, np.vstack([INLIERS[:40], OUTLIERS]))
    assert_rows(
        filter_confirmed_alerts(alerts_df, load_forest(spark, path)),
        as_tuples(filter_confirmed_alerts(alerts_df, small_model)),
    )

    configure(forest.MAX_NODES_SETTING, 1000)
    with pytest.raises(forest.ModelTooLargeError):
        load_forest(spark, path)


def test_load_forest_propagates_spark_errors(spark, monkeypatch):
    failing_df = (
        Forest(NODES, 0.5)
        .to_table(spark)
        .where(F.raise_error("executor lost").isNull())
    )
    monkeypatch.setattr(forest, "read_parquet", lambda *_: failing_df)
    with pytest.raises(PySparkException, match="executor lost"):
        load_forest(spark, "anywhere")


def test_filter_fails_open_and_scoring_raises_without_model(spark):
    alerts_df = make_alerts(spark, INLIERS[:5])
    assert filter_confirmed_alerts(alerts_df, None).count() == 5
    with pytest.raises(ModelNotLoadedError, match="Model not loaded"):
        with_scores(alerts_df, None)


def test_sensor_scores_are_independent_of_other_sensors(spark, monkeypatch):
    config = TrainingConfig(trees=4)
    room_df = make_alerts(spark, np.vstack([INLIERS, INLIERS, INLIERS]), "room")
    other_sensors_df = make_alerts(
        spark, INLIERS[:99] - [40, 0], "freezer", 5000
    ).union(make_alerts(spark, OUTLIERS, "new", 6000))
    _, room_scores_df = fit_sensor_forests(room_df, config)
    scores, flags = (
        column.to_numpy() for column in room_scores_df.toArrow().columns[-2:]
    )
    assert len(scores) == room_df.count()
    assert (flags == (scores > np.quantile(scores, 0.95))).all()
    monkeypatch.setattr(sensor_forests, "_ROWS_PER_SHARD", 400)
    forests_df, all_scores_df = fit_sensor_forests(
        other_sensors_df.union(room_df), config
    )
    assert sorted(as_tuples(all_scores_df.where("sensor_id = 'room'"))) == sorted(
        as_tuples(room_scores_df)
    )
    untrained_df = all_scores_df.where("sensor_id = 'new'").select(
        "training_rows", "anomaly_score", "anomaly"
    )
    assert_rows(untrained_df, [(10, None, True)] * 10)

    low_temp_dfs = [
        make_alerts(spark, [(-17.5, 0.0)], sensor) for sensor in ("room", "freezer")
    ]
    scored_df = apply_sensor_forests(low_temp_dfs[0].union(low_temp_dfs[1]), forests_df)
    scores = dict(scored_df.select("sensor_id", "anomaly_score").collect())
    assert scores["room"] > scores["freezer"]


def test_retrained_model_detects_outliers_in_sample_alerts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = modelling.retrain_alert_model(spark, data_dir)
    pdf = (
        predictions_df.join(read_stored_alerts(spark, data_dir), "alert_id")
        .toArrow()
        .to_pandas()
    )
    distance = compute_standardized_distance(pdf[list(FEATURES)])
    scores = pdf["anomaly_score"]
    assert (pdf["anomaly"] == (scores > scores.quantile(0.95))).all()
    assert scores[distance >= np.quantile(distance, 0.99)].median() > scores.quantile(
        0.9
    )
    assert pdf["anomaly"][distance < np.median(distance)].mean() < 0.01


def test_sensor_forests_detect_outliers_in_sample_alerts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = modelling.per_sensor_forests(spark, data_dir).where(
        "training_rows >= 20"
    )
    features_df = read_stored_alerts(spark, data_dir).select("alert_id", *FEATURES)
    detected = []
    for _, pdf in (
        predictions_df.join(features_df, "alert_id")
        .toArrow()
        .to_pandas()
        .groupby("sensor_id")
    ):
        scores = pdf["anomaly_score"]
        assert (pdf["anomaly"] == (scores > scores.quantile(0.95))).all()
        detected.append(
            scores.iloc[compute_standardized_distance(pdf[list(FEATURES)]).argmax()]
            > scores.quantile(0.75)
        )
    assert len(detected) >= 10
    assert np.mean(detected) >= 0.75


def test_retrained_model_broadly_agrees_with_deployed_model(spark, data_root):
    comparison_df = modelling.retrain_and_compare(spark, f"{data_root}/sf0.01")
    mean_scores = dict(
        comparison_df.groupBy("deployed_outlier").avg("new_score").collect()
    )
    assert mean_scores[True] > mean_scores[False]
    model, _ = fit_forest(read_stored_alerts(spark, f"{data_root}/sf0.01"))
    rescored_df = with_scores(
        read_candidate_alerts(spark, f"{data_root}/sf0.01"), model
    )
    assert_rows(
        comparison_df.select("message_id", "new_score", "new_outlier"),
        as_tuples(rescored_df.select("message_id", "anomaly_score", "anomaly")),
    )


def test_every_candidate_has_global_and_per_sensor_predictions(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    comparison_df = modelling.compare_sensor_forests(spark, data_dir)
    complete_df = comparison_df.dropna(subset=["deployed_outlier", "anomaly"]).select(
        "message_id"
    )
    assert_rows(
        complete_df,
        as_tuples(read_candidate_alerts(spark, data_dir).select("message_id")),
    )
    assert comparison_df.where(
        F.col("anomaly_score").isNull() & ~F.col("anomaly")
    ).isEmpty()

    joined_df = comparison_df.join(
        read_candidate_alerts(spark, data_dir).drop("sensor_id"), "message_id"
    )
    alerts_by_sensor = dict(list(joined_df.toArrow().to_pandas().groupby("sensor_id")))
    models = fit_sensor_forests(read_stored_alerts(spark, data_dir))[0].collect()
    matched_models = [
        model for model in models if model["sensor_id"] in alerts_by_sensor
    ]
    assert matched_models
    for model in matched_models:
        alerts = alerts_by_sensor[model["sensor_id"]]
        expected = ForestScorer(deserialize_nodes(model["nodes"])).score(
            alerts[list(FEATURES)].to_numpy()
        )
        assert np.allclose(alerts["anomaly_score"], expected)


def test_hourly_retraining_includes_previously_sent_alerts(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    hours = (
        modelling.retrain_feedback_rounds(spark, data_dir)
        .orderBy("hour_start")
        .collect()
    )
    assert (
        sum(hour["candidates"] for hour in hours)
        == read_candidate_alerts(spark, data_dir).count()
    )
    assert hours[0]["changed_verdicts"] == 0
    assert all(
        hour["sent"] <= hour["confirmed"] <= hour["candidates"] for hour in hours
    )
    for previous, current in zip(hours, hours[1:]):
        assert current["training_rows"] == previous["training_rows"] + previous["sent"]
