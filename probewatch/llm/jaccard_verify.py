"""Exact verification of Jaccard join candidates in blocks of bounded size.

Each task compares a tile (one or two blocks of texts) using matrix products. For connected
components it emits at most one edge per text. A neighbourhood (the documents sharing an anchor)
that exceeds one block is first hash-partitioned in two different ways, which connects a cluster of
near-duplicates in linear time. Documents outside its largest component are then compared with every
block, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probewatch.llm.components import connected_components
from probewatch.llm.kernels.shingles import jaccard_matrix
from probewatch.operators.skew import join_null_safe
from probewatch.sources.scratch import stage

# A document uses one unit of block capacity, plus one for every this many shingles.
_SHINGLES_PER_UNIT = 1000


@dataclass(frozen=True)
class Verifier:
    """Compares documents that share an ``anchor``. ``texts`` has their text and ``n_shingles``."""

    texts: DataFrame
    width: int
    threshold: Fraction
    block_size: int

    def components(self, candidates: DataFrame) -> DataFrame:
        """Return the ``connected_components`` of the document similarity graph."""

        def find_edges(tiles: DataFrame) -> DataFrame:
            return self._compare(
                tiles, _links_to_component_min, "doc_id long, component_id long"
            )

        members = self._members(candidates)
        components = connected_components(find_edges(_assign_blocks(members)))
        oversized = members.filter("blocks > 1")
        if (
            oversized.isEmpty()
            or (tiles := stage(_unsettled_tiles(oversized, components))).isEmpty()
        ):
            return components
        return connected_components(find_edges(tiles).unionByName(components))

    def pairs(self, candidates: DataFrame) -> DataFrame:
        """Return all similar pairs by comparing every pair of blocks in each neighbourhood."""
        block = F.pmod(F.xxhash64("doc_id"), "blocks")
        tiles = _assign_tiles(self._members(candidates), block, F.col("blocks"))
        schema = "doc_id long, other_id long, similarity double"
        return self._compare(tiles, _all_links, schema).distinct()

    def _members(self, candidates: DataFrame) -> DataFrame:
        """Return candidates with their block ``load`` and neighbourhood size in ``blocks``."""
        load = ((1 + F.col("n_shingles") / _SHINGLES_PER_UNIT) / self.block_size).alias(
            "load"
        )
        merged = _merge_overlapping_neighbourhoods(candidates)
        members = stage(merged.join(self.texts.select("doc_id", load), "doc_id"))
        sizes = members.groupBy("anchor").agg(F.count("*"), F.ceil(F.sum("load")))
        return members.join(
            stage(sizes.toDF("anchor", "n", "blocks").filter("n > 1")), "anchor"
        )

    def _compare(
        self,
        tiles: DataFrame,
        to_edges: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        width, threshold = self.width, self.threshold

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            similarity = jaccard_matrix(tile["text"].combine_chunks(), width, threshold)
            return to_edges(tile["doc_id"].to_numpy(), similarity)

        tiles_with_text = tiles.join(self.texts.select("doc_id", "text"), "doc_id")
        return tiles_with_text.groupBy("anchor", "x", "y").applyInArrow(
            compare_tile, schema
        )


def _merge_overlapping_neighbourhoods(candidates: DataFrame) -> DataFrame:
    """Merge each neighbourhood into the ``home`` shared by a majority of its members, if any.

    A document's ``home`` is its smallest anchor. A cluster of near-duplicates has many anchors, so
    merging lets it be compared only once.
    """
    min_anchor = F.min("anchor").over(Window.partitionBy("doc_id"))
    members = stage(
        candidates.repartition("doc_id").distinct().withColumn("home", min_anchor)
    )
    merge_targets = (
        members.groupBy("anchor", "home")
        .count()
        .groupBy("anchor")
        .agg(
            F.when(
                2 * F.max("count") > F.sum("count"), F.max_by("home", "count")
            ).alias("target")
        )
    )
    joined = join_null_safe(members, merge_targets, ["anchor"], "inner")
    return joined.select(
        F.coalesce("target", "anchor").alias("anchor"), "doc_id"
    ).distinct()


def _assign_blocks(members: DataFrame) -> DataFrame:
    salts = F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    block = F.pmod(F.xxhash64("doc_id", "anchor", "x"), "blocks")
    return members.withColumn("x", salts).select(
        "anchor", "doc_id", "x", block.alias("y")
    )


def _unsettled_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign members to block pairs ``x <= y`` where ``x`` is outside the largest component."""
    members = stage(
        members.join(components, "doc_id", "left").select(
            "anchor",
            "doc_id",
            "load",
            F.coalesce("component_id", "doc_id").alias("component"),
        )
    )
    block_counts = stage(
        members.groupBy("anchor", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("anchor")
        .agg(
            F.max_by("component", "load").alias("largest"),
            F.ceil(F.max("load")).alias("inner"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer"),
        )
        .filter(F.col("outer") > 0)
    )
    doc_hash = F.xxhash64("doc_id")
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
        F.pmod(doc_hash, n_outer)
    )
    n_paired_blocks = F.when(in_largest, n_outer).otherwise(n_outer + n_inner)
    return _assign_tiles(members.join(block_counts, "anchor"), block, n_paired_blocks)


def _assign_tiles(
    members: DataFrame, block: Column, n_paired_blocks: Column
) -> DataFrame:
    """Replicate members to tiles pairing their block with the first ``n_paired_blocks`` blocks."""
    paired_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("partner")
    return members.select(
        "anchor", "doc_id", block.alias("own"), paired_block
    ).selectExpr(
        "anchor", "doc_id", "least(own, partner) AS x", "greatest(own, partner) AS y"
    )


def _links_to_component_min(ids: np.ndarray, similarity: np.ndarray) -> pa.Table:
    """Link each id to its component's minimum, omitting self-loops. ``ids`` must be ascending."""
    indices = labels = np.arange(len(ids))
    while (
        (min_labels := np.where(similarity > 0, labels, labels[:, None]).min(1))
        != labels
    ).any():
        labels = min_labels[min_labels]
    return pa.table(
        {
            "doc_id": ids[labels != indices],
            "component_id": ids[labels[labels != indices]],
        }
    )


def _all_links(ids: np.ndarray, similarity: np.ndarray) -> pa.Table:
    left, right = pairs = np.nonzero(np.triu(similarity, 1))
    return pa.table(
        {"doc_id": ids[left], "other_id": ids[right], "similarity": similarity[pairs]}
    )
