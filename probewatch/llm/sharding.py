"""Assign documents to shards balanced by byte size, token count and row count.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). The few heavy
groups are assigned first. Light groups are hash-partitioned into lanes that are packed in parallel,
each into its own share of every shard's remaining capacity. Groups far above the average size go
into separate lanes, where they can be balanced against each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.llm.documents import dedupe_by_doc_id
from probewatch.llm.expressions import or_empty, word_count
from probewatch.llm.numbering import with_row_number
from probewatch.sources.scratch import stage

ROW_OVERHEAD_BYTES = 16

_LOAD_DIMENSIONS = ("size", "n_tokens", "n_rows")
_ITEM_KEY = ["group_hash", "piece"]
# Items above this share of a shard's capacity are heavy. There are at most 3 * shards / share.
_HEAVY_SHARE = 1 / 256
_MIN_SPLIT_ROWS = 20
_LANE_SIZE_RATIO = 16.0


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    tokens: Column | None = None,
    lane_depth: int = 500,
) -> DataFrame:
    """Deduplicate documents by ``doc_id`` and assign each a ``shard`` and a consecutive ``slot``.

    Also returns ``size`` (UTF-8 bytes of the text plus ``ROW_OVERHEAD_BYTES``), ``n_tokens`` (the
    word count by default) and ``text_crc32``, for validating the written shards.

    Rows with the same ``group_key`` (the text by default) go to the same shard, unless the group
    has many rows and exceeds a shard's capacity, in which case it is split into pieces of about
    half a shard. Slots are ordered by a hash of ``doc_id``. With fewer groups than shards, some
    shards stay empty. Each task packs about ``lane_depth`` groups per shard at a time.
    """
    text = or_empty("text")
    rows = stage(
        dedupe_by_doc_id(docs).select(
            "doc_id",
            (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            F.zeroifnull(word_count(text) if tokens is None else tokens).alias(
                "n_tokens"
            ),
            F.lit(1).alias("n_rows"),
            F.crc32(text).alias("text_crc32"),
            _digest(text if group_key is None else group_key).alias("group_hash"),
        )
    )
    totals = rows.select(*map(F.sum, _LOAD_DIMENSIONS)).first()
    capacity = [max(total or 0, 1) / n_shards for total in totals]

    oversized = _compute_loads(rows, ["group_hash"], capacity).filter(
        (F.array_max("load") > 1) & (F.col("n_rows") >= _MIN_SPLIT_ROWS)
    )
    splits = oversized.select(
        "group_hash", F.ceil(2 * F.array_max("load")).alias("pieces")
    )
    # Safe to broadcast: fewer than n_shards groups can exceed shard capacity in each dimension.
    rows = rows.join(F.broadcast(stage(splits)), "group_hash", "left").withColumn(
        "piece", F.zeroifnull(F.pmod(F.hash("doc_id"), "pieces"))
    )
    assignments = stage(
        _place_items(
            stage(_compute_loads(rows, _ITEM_KEY, capacity)),
            n_shards,
            lane_depth * n_shards,
        )
    )
    assigned_docs = rows.join(assignments, _ITEM_KEY).select(
        "doc_id", "size", "n_tokens", "text_crc32", "shard"
    )
    return with_row_number(
        assigned_docs, "shard", [F.xxhash64("doc_id"), "doc_id"], "slot"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write Parquet to a new directory partitioned by shard, with a sorted slot range per file."""
    shard_slots = assignments.select("doc_id", "shard", "slot")
    rows = dedupe_by_doc_id(docs).drop("shard", "slot").join(shard_slots, "doc_id")
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def pack_bins(
    loads: np.ndarray, free_capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack loads into bins and return each load's bin index and each bin's remaining capacity.

    Loads are processed largest first. Among the bins where a load fits in the first dimension, it
    goes to the one whose free capacity has the highest dot product with it. If it fits in none,
    it goes to the bin that overflows least.
    """
    free_capacity = free_capacity.copy()
    bins = np.zeros(len(loads), np.int32)
    for item_index in np.argsort(-loads[:, 0], kind="stable"):
        load = loads[item_index]
        fits = free_capacity[:, 0] >= load[0]
        best_bin = np.where(fits, free_capacity @ load, -np.inf).argmax()
        bins[item_index] = best_bin = (
            best_bin if fits[best_bin] else free_capacity[:, 0].argmax()
        )
        free_capacity[best_bin] -= load
    return bins, free_capacity


def _digest(value: Column) -> Column:
    return F.unhex(F.md5(or_empty(value.cast("string"))))


def _compute_loads(
    rows: DataFrame, keys: list[str], capacity: list[float]
) -> DataFrame:
    """Compute each key's row count and its load vector as fractions of one shard's capacity."""
    shares = [
        F.sum(name) / limit
        for name, limit in zip(_LOAD_DIMENSIONS, capacity, strict=True)
    ]
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.array(*shares).alias("load")
    )


def _place_items(items: DataFrame, n_shards: int, groups_per_lane: int) -> DataFrame:
    schema = "group_hash binary, piece long, shard int"
    is_heavy = F.array_max("load") > _HEAVY_SHARE
    heavy_keys, heavy_loads = _sort_by_key(items.filter(is_heavy).toArrow())
    bins, free_capacity = pack_bins(
        heavy_loads, np.ones((n_shards, len(_LOAD_DIMENSIONS)))
    )
    free_capacity = np.maximum(free_capacity, np.finfo(float).eps)
    shares = free_capacity / free_capacity.sum(0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        keys, lane_loads = _sort_by_key(lane)
        return keys.append_column(
            "shard", [pack_bins(lane_loads, shares * lane_loads.sum(0))[0]]
        )

    light_items = _with_lanes(
        items.filter(~is_heavy), n_shards / max(items.count(), 1), groups_per_lane
    )
    heavy_assignments = items.sparkSession.createDataFrame(
        heavy_keys.append_column("shard", [bins]), schema
    )
    return (
        light_items.groupBy("magnitude", "lane")
        .applyInArrow(pack_lane, schema)
        .union(heavy_assignments)
    )


def _with_lanes(
    items: DataFrame, average_load: float, groups_per_lane: int
) -> DataFrame:
    magnitude = F.floor(F.log(_LANE_SIZE_RATIO, F.array_max("load") / average_load))
    items = items.withColumn("magnitude", F.greatest(magnitude, F.lit(0)))
    lane_counts = items.groupBy("magnitude").agg(
        F.ceil(F.count("*") / groups_per_lane).alias("lanes")
    )
    # Safe to broadcast: sizes below 2^64 span at most 16 magnitudes.
    with_counts = items.join(F.broadcast(lane_counts), "magnitude")
    return with_counts.withColumn("lane", F.pmod(F.xxhash64(*_ITEM_KEY), "lanes"))


def _sort_by_key(items: pa.Table) -> tuple[pa.Table, np.ndarray]:
    items = items.sort_by([(key, "ascending") for key in _ITEM_KEY])
    loads = items["load"].combine_chunks().flatten().to_numpy()
    return items.select(_ITEM_KEY), loads.reshape(-1, len(_LOAD_DIMENSIONS))
