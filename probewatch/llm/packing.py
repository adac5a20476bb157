"""Batch token sequences by length, using bucket bounds that minimise padding."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.llm.documents import dedupe_by_doc_id, sanitized_text
from probewatch.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from probewatch.llm.kernels.tokenizer import Tokenizer
from probewatch.llm.kernels.words import split_at_offsets, split_batch
from probewatch.llm.numbering import with_row_number
from probewatch.sources.scratch import stage

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Repeated words in a chunk are encoded only once, so larger chunks are more efficient.
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class BatchingConfig:
    """Batching settings: up to ``max_length`` tokens per sequence and ``token_budget`` per padded batch."""

    max_length: int = 4096
    buckets: int = 32
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "A batch must have room for the longest sequence, in some bucket"
            )


def pack_documents(
    docs: DataFrame,
    config: BatchingConfig = BatchingConfig(),
    rank_file: str | None = None,
) -> DataFrame:
    """Tokenize documents with ``tokenize_documents`` and assign batches with ``with_batches``."""
    return with_batches(
        stage(tokenize_documents(docs, config.max_length, rank_file)), config
    )


def tokenize_documents(
    docs: DataFrame, max_length: int, rank_file: str | None = None
) -> DataFrame:
    """Deduplicate documents by ``doc_id`` and tokenize them into sequences of up to ``max_length``.

    Returns ``doc_id``, ``piece``, ``n_tokens`` and ``tokens``. The end-of-text token is appended to
    every text, so an empty text yields only that token. Long texts are split into pieces numbered
    from 0. ``tokens`` holds little-endian unsigned ids, two bytes each if the vocabulary fits and
    four otherwise. The rank file defaults to ``DEFAULT_RANK_FILE`` in the directory set by the
    ``TOKENIZER_DIR`` environment variable.
    """
    ranks = Path(
        rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    ).read_bytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks)
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, _CHUNK_BYTES)
        ):
            token_ids, token_counts = tokenizer.encode(chunk["text"])
            n_pieces = -(-token_counts // max_length)
            doc_indices = parent_indices(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "n_tokens": lengths.astype(np.int32),
                    "tokens": split_at_offsets(
                        token_ids, lengths_to_offsets(lengths) * token_ids.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = dedupe_by_doc_id(docs).select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    return texts.mapInArrow(
        encode_batches, "doc_id long, piece int, n_tokens int, tokens binary"
    )


def with_batches(
    sequences: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` to each sequence.

    Bucket bounds are computed from the length histogram, which has at most ``max_length`` rows.
    Within a bucket, sequences fill batches in a seeded random order, so only the last batch can be
    partial. Batch ids, and slots within each batch, are consecutive from 0.
    """
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bounds = optimal_bounds(histogram, config.buckets)
    batch_sizes = [config.token_budget // bound for bound in bounds]
    bucket_counts = [
        sum(count for length, count in histogram.items() if low < length <= high)
        for low, high in pairwise([0, *bounds])
    ]
    n_batches = [
        -(-count // size)
        for count, size in zip(bucket_counts, batch_sizes, strict=True)
    ]

    bucket = sum(
        ((F.col("n_tokens") > bound).cast("int") for bound in bounds), F.lit(0)
    )
    keys = sequences.select("doc_id", "piece", bucket.alias("bucket"))
    order_by = [F.xxhash64(F.lit(config.seed), "doc_id", "piece"), "doc_id", "piece"]
    assignments = (
        with_row_number(keys, "bucket", order_by, "position")
        .withColumn("batch_size", _lookup_by_bucket(batch_sizes))
        .withColumn(
            "first_batch", _lookup_by_bucket([*accumulate(n_batches, initial=0)])
        )
        .select(
            *keys.columns,
            _lookup_by_bucket(bounds).cast("int").alias("padded_length"),
            F.expr("first_batch + position div batch_size").alias("batch_id"),
            F.expr("position % batch_size").cast("int").alias("slot"),
        )
    )
    return sequences.drop(*assignments.columns[2:]).join(
        assignments, ["doc_id", "piece"]
    )


def collate(packed: DataFrame) -> DataFrame:
    """Return one row per batch, with ``lengths`` by slot and ``tokens`` as a zero-padded matrix."""
    padded_bytes = F.expr("int(padded_length * (length(tokens) div n_tokens))")
    row = F.struct(
        "slot", "n_tokens", F.rpad("tokens", padded_bytes, F.lit(b"\0")).alias("tokens")
    )
    batches = packed.groupBy("batch_id", "padded_length")
    return batches.agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        "batch_id",
        "padded_length",
        F.col("rows.n_tokens").alias("lengths"),
        F.unhex(F.array_join(F.transform("rows.tokens", F.hex), "")).alias("tokens"),
    )


def optimal_bounds(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending upper bounds that minimise total padding.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded size of the ``j`` shortest
    lengths split into ``k`` buckets.
    """
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    n_buckets = min(n_buckets, len(lengths))
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    cost[0, 0] = 0
    best_start = np.zeros(cost.shape, int)
    for end, bound in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + bound * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        best_start[1:, end], cost[1:, end] = candidate_costs.argmin(
            1
        ), candidate_costs.min(1)
    bounds, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = best_start[bucket, end]
    return bounds[::-1]


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return F.get(F.lit(list(values)).cast("array<long>"), "bucket")
