"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.operators.skew import join_null_safe
from probewatch.sources.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the minimum reachable id) for a two-column edge list.

    The minimum id of each component has no row. Every step is an aggregation or a join that Spark
    can split, so a component of any size is distributed across all tasks.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("child"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = stage(edges.filter("child != parent").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star_step(stage(_large_star_step(edges))))
    return edges.toDF("doc_id", "component_id")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (id, is_child)"
    )
    is_non_leaf_child = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_non_leaf_child.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = join_null_safe(edges, grandparents, ["parent"], "left")
    return joined.select("child", F.coalesce("least", "parent").alias("parent"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = join_null_safe(edges, _min_parents(edges), ["child"], "inner")
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(
        new_child.alias("child"), F.col("least").alias("parent")
    ).distinct()
