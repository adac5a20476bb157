"""K-means clustering of sensors into climates by mean temperature and humidity.

MLlib's k-means samples its initial centres per partition, so its results depend on how the input
is partitioned. This module initialises with hash-based, distance-weighted sampling over all sensors
(k-means||; Bahmani et al., 2012), then runs Lloyd's algorithm with one aggregation per update.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from probewatch.functions.columns import is_finite
from probewatch.sources.scratch import stage

log = logging.getLogger(__name__)

_PROFILE_FEATURES = ("mean_temp", "mean_humidity")
_DRAW_PASSES = 4
_SAMPLES_PER_CLUSTER = 4
_SEED_TRIALS = 10
_MAX_ITERATIONS = 100
# Round means so that floating-point summation order does not make equal profiles distinct.
_DECIMALS = 9
# Clip extreme means to this magnitude so that their squares stay finite.
_MAX_MAGNITUDE = 1e100


def sensor_profiles(readings: DataFrame) -> DataFrame:
    """Return each sensor's mean temperature and humidity over readings where both are finite."""
    is_valid = (
        F.col("sensor_id").isNotNull()
        & is_finite("temperature")
        & is_finite("humidity")
    )
    by_sensor = readings.filter(is_valid).groupBy("sensor_id")
    return by_sensor.agg(
        F.avg("temperature").alias("mean_temp"),
        F.avg("humidity").alias("mean_humidity"),
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 5, seed: int = 42, tolerance: float = 0.002
) -> DataFrame:
    """Add each profile's ``cluster_id``, ``centre_temp`` and ``centre_humidity``.

    Features are scaled by their standard deviation. No cluster is empty, so there are fewer than
    ``k`` only if there are fewer distinct profiles. The fit converges when the fraction of sensors
    that would be reassigned in the next iteration is at most ``tolerance``.
    """
    profiles = stage(profiles)
    points = _scale_features(profiles)
    centres = _init_centres(
        *_sample_weighted_candidates(points, k, seed), k, seed
    ).tolist()

    position = F.struct("x", "y")
    for _ in range(_MAX_ITERATIONS):
        assigned = points.withColumn("nearest", _nearest_centre(centres))
        cluster_stats = sorted(
            assigned.groupBy("nearest.cluster")
            .agg(
                F.array(F.avg("x"), F.avg("y")).alias("centre"),
                F.array(*map(F.avg, _PROFILE_FEATURES)).alias("profile"),
                F.max(F.struct("nearest.distance", "x", "y")).alias("farthest"),
                (F.min(position) != F.max(position)).alias("can_split"),
            )
            .collect()
        )
        centres = [row["centre"] for row in cluster_stats]
        farthest_points = [row["farthest"] for row in cluster_stats if row["can_split"]]
        if len(cluster_stats) < k and farthest_points:
            centres.append(max(farthest_points)[1:])
        elif (
            not farthest_points
            or _reassigned_fraction(assigned, cluster_stats) <= tolerance
        ):
            break
    else:
        log.warning("The clusters had not settled after %d iterations", _MAX_ITERATIONS)

    nonempty_ids = F.lit([row["cluster"] for row in cluster_stats]).cast("array<int>")
    cluster_id = (F.array_position(nonempty_ids, F.col("nearest.cluster")) - 1).cast(
        "int"
    )
    centre = F.lit([row["profile"] for row in cluster_stats]).cast(
        "array<array<double>>"
    )[cluster_id]
    return assigned.select(
        *profiles.columns,
        cluster_id.alias("cluster_id"),
        centre[0].alias("centre_temp"),
        centre[1].alias("centre_humidity"),
    )


def _scale_features(profiles: DataFrame) -> DataFrame:
    """Add the two features as ``x`` and ``y``, each divided by its standard deviation."""
    features = [
        F.greatest(
            F.lit(-_MAX_MAGNITUDE),
            F.least(F.lit(_MAX_MAGNITUDE), F.round(name, _DECIMALS)),
        )
        for name in _PROFILE_FEATURES
    ]
    stddevs = profiles.agg(
        *(F.round(F.stddev(feature), _DECIMALS) for feature in features)
    ).first()
    x, y = (feature / (stddev or 1.0) for feature, stddev in zip(features, stddevs))
    return profiles.withColumns({"x": x, "y": y})


def _reassigned_fraction(assigned: DataFrame, cluster_stats: list[Row]) -> float:
    """Return the fraction of sensors that would change cluster with the updated centres."""
    nearest = _nearest_centre([row["centre"] for row in cluster_stats])["cluster"]
    is_reassigned = F.lit([row["cluster"] for row in cluster_stats])[nearest] != F.col(
        "nearest.cluster"
    )
    return assigned.agg(F.avg(is_reassigned.cast("int"))).first()[0]


def _nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its ``cluster`` index."""
    candidates = [
        F.struct(
            ((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2).alias("distance"),
            F.lit(i).alias("cluster"),
        )
        for i, (x, y) in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))


def _nearest_centre_large_k(centres: Sequence[Sequence[float]]) -> Column:
    """Arrow UDF version of ``_nearest_centre``, for too many centres to compile efficiently."""
    centre_x, centre_y = np.array(centres).T

    @F.arrow_udf("distance double, cluster long")
    def nearest(x: pa.Array, y: pa.Array) -> pa.Array:
        sq_dists = (x.to_numpy()[:, None] - centre_x) ** 2 + (
            y.to_numpy()[:, None] - centre_y
        ) ** 2
        result = {"distance": sq_dists.min(axis=1), "cluster": sq_dists.argmin(axis=1)}
        return pa.record_batch(result).to_struct_array()

    return nearest("x", "y")


def _sample_weighted_candidates(
    points: DataFrame, k: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Sample candidate centres and weight each by the number of sensors nearest to it.

    Each pass samples sensors in proportion to their squared distance from the existing candidates,
    so even small, distant clusters are represented.
    """
    candidates: list[Sequence[float]] = []
    for pass_index in range(_DRAW_PASSES):
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(pass_index), "sensor_id"), 11
        )
        distance = (
            _nearest_centre_large_k(candidates)["distance"]
            if candidates
            else F.lit(1.0)
        )
        sort_key = F.try_divide(-F.log((bits + 0.5) / 2**53), distance)
        ranked = points.select("x", "y", sort_key.alias("turn")).orderBy(
            F.asc_nulls_last("turn")
        )
        candidates += [row[:2] for row in ranked.take(_SAMPLES_PER_CLUSTER * k)]
    if not candidates:
        return np.zeros((1, 2)), np.ones(1)
    assignments = points.select(
        _nearest_centre_large_k(candidates)["cluster"].alias("owner")
    )
    indices, weights = zip(*sorted(assignments.groupBy("owner").count().collect()))
    return np.array(candidates)[list(indices)], np.array(weights, float)


def _init_centres(
    sample: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the centres of the best of several k-means++ fits (Arthur and Vassilvitskii, 2007).

    Centres are sorted by ascending temperature.
    """
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((sample[:, None] - centres) ** 2).sum(axis=2)

    def point_costs(centres: np.ndarray) -> np.ndarray:
        return weights * squared_distances(centres).min(axis=1)

    def fit() -> np.ndarray:
        centres = rng.choice(sample, 1, p=weights / weights.sum())
        while len(centres) < k and (costs := point_costs(centres)).any():
            centres = np.vstack([centres, rng.choice(sample, p=costs / costs.sum())])
        for _ in range(_MAX_ITERATIONS):
            labels, previous = squared_distances(centres).argmin(axis=1), centres
            cluster_weights = [
                weights * (labels == label) for label in np.unique(labels)
            ]
            centres = np.array([np.average(sample, 0, w) for w in cluster_weights])
            if np.array_equal(centres, previous):
                break
        return centres

    best = min(
        (fit() for _ in range(_SEED_TRIALS)),
        key=lambda centres: point_costs(centres).sum(),
    )
    return np.unique(best, axis=0)
