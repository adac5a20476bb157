"""Candidate generation for the Jaccard join, using the pigeonhole principle over segments.

A set differs from any similar set in fewer elements than its quota. Each segment has two probes:
the first finds sets with an identical segment, and the second finds those that differ by one
element, using one-deletion neighbourhoods. Each probe that misses a set proves one more difference,
so any probes that meet the quota find all similar sets. Each set meets its quota with the probes
that have the shortest posting lists.

Candidates are rows of ``anchor`` and ``doc_id``: similar documents share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.llm.kernels.arrays import group_into_lists, parent_indices
from probewatch.llm.kernels.segments import BAND_MASK, SizeBands, Segments
from probewatch.llm.kernels.shingles import hash_shingle_sets
from probewatch.llm.kernels.words import split_batch
from probewatch.operators.skew import join_null_safe
from probewatch.sources.scratch import stage, staged

_ENTRY_KEY = ["doc_id", "band"]
_SIGNATURE_SCHEMA = "doc_id long, digest binary, n_shingles long, band long, quota long, signatures array<long>"


def build_signature_entries(
    texts: DataFrame, width: int, bands: SizeBands
) -> DataFrame:
    """Compute ``digest``, ``n_shingles``, ``quota`` and ``signatures`` per document and ``band``."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            sizes, hashes = hash_shingle_sets(chunk["text"], width)
            set_indices, band_ids = bands.memberships(sizes)
            segments = Segments(sizes, hashes, set_indices, band_ids, bands)
            signatures = pa.array(segments.signatures())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(set_indices),
                    "digest": chunk["digest"].take(set_indices),
                    "n_shingles": sizes[set_indices],
                    "band": band_ids,
                    "quota": bands.quotas(sizes[set_indices], band_ids),
                    "signatures": group_into_lists(
                        segments.owners, signatures, len(set_indices)
                    ),
                }
            )

    with_digest = texts.select("doc_id", "text", F.unhex(F.md5("text")).alias("digest"))
    return with_digest.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)


def count_short_posting_lists(entries: DataFrame) -> DataFrame:
    """Count posting lists of at most two entries, per ``band`` and (``doc_id``, ``other``) pair.

    The two ids are equal for a singleton list. Only aggregations are used, so a hot signature
    shuffles just one row per task.
    """
    return (
        entries.select("doc_id", F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.count("*"), F.min("doc_id"), F.max("doc_id"))
        .toDF("signature", "n", "doc_id", "other")
        .filter(F.col("n") <= 2)
        .groupBy(
            "doc_id", "other", F.col("signature").bitwiseAND(BAND_MASK).alias("band")
        )
        .agg(F.count("*").alias("lists"))
    )


def find_candidate_entries(entries: DataFrame, short_lists: DataFrame) -> DataFrame:
    """Return the entries that cannot meet their quota with singleton posting lists.

    Only these can have a similar set. An entry is flagged ``crowded`` if it still falls short of
    its quota when two-entry lists are included.
    """
    doc_ids = F.explode(F.array_distinct(F.array("doc_id", "other")))
    singleton_count = F.when(F.col("doc_id") == F.col("other"), F.col("lists"))
    counts = (
        short_lists.select(
            doc_ids.alias("doc_id"), "band", "lists", singleton_count.alias("alone")
        )
        .groupBy(*_ENTRY_KEY)
        .agg(F.sum("alone").alias("alone"), F.sum("lists").alias("short"))
    )
    return (
        entries.join(counts, _ENTRY_KEY, "left")
        .filter(F.zeroifnull("alone") < F.col("quota"))
        .select(
            *entries.columns, (F.zeroifnull("short") < F.col("quota")).alias("crowded")
        )
    )


def find_pair_candidates(
    candidate_entries: DataFrame, short_lists: DataFrame
) -> DataFrame:
    """Return candidates from posting lists that consist of exactly two candidate entries.

    These cover every similar pair unless both entries are ``crowded``.
    """
    entry_keys = candidate_entries.select(*_ENTRY_KEY)
    return (
        short_lists.filter(F.col("doc_id") != F.col("other"))
        .join(entry_keys, _ENTRY_KEY, "semi")
        .join(
            entry_keys.withColumnRenamed("doc_id", "other"), ["other", "band"], "semi"
        )
        .selectExpr("doc_id AS anchor", "explode(array(doc_id, other)) AS doc_id")
    )


def find_dense_candidates(
    candidate_entries: DataFrame, texts: DataFrame, width: int, bands: SizeBands
) -> DataFrame:
    """Find candidates among ``crowded`` entries, using a separate index with deletion neighbourhoods.

    A posting list's anchor is its minimum id, so near-duplicates share many lists but far fewer
    anchors.
    """
    dense_entries = candidate_entries.filter("crowded")
    doc_bands = dense_entries.groupBy("doc_id").agg(
        F.collect_list("band").alias("bands")
    )
    with staged(
        _build_postings(texts.join(doc_bands, "doc_id"), width, bands)
    ) as postings:
        list_stats = postings.groupBy("signature").agg(
            F.count("*").alias("n_all"),
            F.count_if("whole").alias("n_whole"),
            F.min("doc_id").alias("anchor"),
        )
        shared_lists = stage(list_stats.filter("n_all > 1 AND n_whole > 0"))
        shared_postings = stage(postings.join(shared_lists, "signature"))

    n_segments = F.get(F.lit(bands.n_segments.tolist()), F.col("band").cast("int"))
    spare_count = (2 * n_segments - F.col("quota")).alias("spare")
    probes = stage(
        _select_cheapest_probes(
            shared_postings, dense_entries.select(*_ENTRY_KEY, spare_count)
        )
    )

    # All entries rank first probes in the same order, so two similar entries select a common
    # posting list, which only needs to contain the entries that selected it.
    first_probes = probes.filter("NOT second")
    anchors = first_probes.groupBy("signature").agg(F.min("doc_id").alias("anchor"))
    exact_matches = join_null_safe(first_probes, anchors, ["signature"], "inner")

    # Second probes use full posting lists. Lists with the same anchor and size bucket merge first.
    bucket_cols = ["anchor", F.floor(F.log2("n_all")).alias("magnitude")]
    probed_lists = shared_lists.join(
        probes.filter("second").select("signature").distinct(), "signature"
    )
    bucket_members = shared_postings.select(*bucket_cols, "doc_id").distinct()
    probed_buckets = probed_lists.select(*bucket_cols).distinct()
    neighbour_matches = join_null_safe(
        bucket_members, probed_buckets, probed_buckets.columns, "inner"
    )
    return exact_matches.select("anchor", "doc_id").union(
        neighbour_matches.select("anchor", "doc_id")
    )


def _build_postings(texts: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Build signature postings for every ``whole`` segment and each of its one-deletion variants."""

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            set_indices = parent_indices(
                pc.list_value_length(chunk["bands"]).to_numpy()
            )
            band_ids = chunk["bands"].flatten().to_numpy()
            segments = Segments(
                *hash_shingle_sets(chunk["text"], width), set_indices, band_ids, bands
            )
            for is_whole, segment_indices, signatures in (
                (True, slice(None), segments.signatures()),
                (False, segments.of_members, segments.deletion_signatures()),
            ):
                entry_indices = segments.owners[segment_indices]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(set_indices[entry_indices]),
                        "band": band_ids[entry_indices],
                        "segment": segments.numbers[segment_indices],
                        "whole": np.full(len(entry_indices), is_whole),
                        "signature": signatures,
                    }
                )

    schema = "doc_id long, band long, segment long, whole boolean, signature long"
    return texts.select("doc_id", "text", "bands").mapInArrow(generate_postings, schema)


def _select_cheapest_probes(
    shared_postings: DataFrame, spare_counts: DataFrame
) -> DataFrame:
    """Return the posting lists each entry must read after dropping its ``spare`` costliest probes.

    Probes with no matches have zero cost and need no row. A second probe includes the cost of the
    first, so it is never selected without it.
    """
    is_whole = F.col("whole")
    n_all = F.col("n_all")
    n_whole = F.col("n_whole")
    has_neighbours = ~is_whole | (n_all > n_whole)
    segments = (
        shared_postings.repartition(*_ENTRY_KEY)
        .groupBy(*_ENTRY_KEY, "segment")
        .agg(
            F.max(F.when(is_whole, F.col("signature"))).alias("own"),
            F.zeroifnull(F.max(F.when(is_whole, n_whole - 1))).alias("equal"),
            F.zeroifnull(F.sum(F.when(has_neighbours, n_all))).alias("apart"),
            F.collect_list(F.when(has_neighbours, F.col("signature"))).alias(
                "neighbours"
            ),
        )
    )
    is_second_probe = F.col("second")
    probes = segments.withColumn("second", F.explode(F.lit([False, True]))).withColumns(
        {
            "cost": F.col("equal")
            + F.when(is_second_probe, F.col("apart")).otherwise(0),
            "lists": F.when(is_second_probe, F.col("neighbours")).otherwise(
                F.array("own")
            ),
        }
    )
    cost_desc_window = Window.partitionBy(*_ENTRY_KEY).orderBy(
        *map(F.desc, ("cost", "own", "second"))
    )
    return (
        probes.filter("cost > 0")
        .withColumn("rank", F.row_number().over(cost_desc_window))
        .join(spare_counts, _ENTRY_KEY)
        .filter("rank > spare")
        .select(F.explode("lists").alias("signature"), "second", "doc_id")
    )
