"""Detect benchmark contamination in a corpus using Wu-Manber search over word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.llm.documents import (
    temp_column_name,
    sanitized_text,
    with_text_analysis,
)
from probewatch.llm.expressions import or_empty
from probewatch.llm.kernels.arrays import (
    distinct_pairs,
    group_into_lists,
    number_pairs,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_struct_array,
)
from probewatch.llm.kernels.words import ALPHANUMERIC_RUNS, SPANS_TYPE, Words
from probewatch.llm.kernels.wu_manber import WuManber
from probewatch.operators.skew import running_sum, with_running_aggregates_in_slices
from probewatch.sources.scratch import stage

_CONTAMINATION_SCHEMA = f"n_words long, hit_words array<int>, hit_spans {SPANS_TYPE}, item_ids array<string>"


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
    item yields its n-grams of ``window`` words, a single n-gram if it is shorter, or none if it has
    no words. A hit is a document word covered by any matching n-gram. Added columns:

    * ``n_words`` and ``n_hit``: the word and hit counts;
    * ``hit_words`` and ``hit_spans``: the hits' zero-based indices and half-open code point ranges;
    * ``item_ids``: the matched items' ids as sorted strings; a null id becomes an empty string;
    * ``contaminated``: whether there are hits and they cover at least ``min_hit_percent`` of words.

    The benchmark is sent to tasks in blocks of ``block_bytes`` plus at most one item. The corpus
    is scanned once per block, and is not shuffled if there is only one block.
    """
    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    no_hits = F.array().cast("array<int>"), F.array().cast("array<string>")
    if earlier_blocks:
        texts = docs.select("text")
        hits = _aggregate_hits_by_digest(
            _search_block(texts, block, window, *no_hits) for block in earlier_blocks
        )
        prior_hits = F.col(temp_col := temp_column_name(docs))
        hits = hits.select(F.struct("*").alias(temp_col))
        joined = docs.join(hits, F.md5("text") == prior_hits["digest"], "left")
        annotated = _search_block(
            joined, last_block, window, prior_hits["words"], prior_hits["items"]
        ).drop(temp_col)
    else:
        annotated = _search_block(docs, last_block, window, *no_hits)
    n_hit = F.size("hit_words").cast("long")
    return annotated.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct("item_ids")),
            "n_hit": n_hit,
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_hit_percent * F.col("n_words")),
        }
    )


class _WindowIndex:
    """Index of distinct benchmark n-grams. Words are dictionary-encoded, so matching is exact."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(
            items["text"].combine_chunks(), ALPHANUMERIC_RUNS, ascii_lower=True
        )
        encoded = words.strings().dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy() + 1

        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        item_indices = parent_indices(ngram_counts)
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        lengths = np.minimum(words.counts, window)[item_indices]
        ngram_ids = np.zeros(len(starts), np.int64)
        for offset in range(window):
            next_symbols = symbols.take(starts + offset, mode="clip")
            ngram_ids = number_pairs(
                ngram_ids, np.where(offset < lengths, next_symbols, 0)
            )

        posting_ngram_ids, self._holders = distinct_pairs(ngram_ids, item_indices)
        self._holder_offsets = lengths_to_offsets(np.bincount(posting_ngram_ids))
        first_occurrences = np.unique(ngram_ids, return_index=True)[1]
        starts = starts[first_occurrences]
        self._lengths = lengths[first_occurrences]
        length_buckets = np.log2(self._lengths).astype(int)
        self._searchers = []
        for bucket in np.unique(length_buckets):
            bucket_ngram_ids = np.flatnonzero(length_buckets == bucket)
            searcher = WuManber(
                symbols, starts[bucket_ngram_ids], self._lengths[bucket_ngram_ids]
            )
            self._searchers.append((bucket_ngram_ids, searcher))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a per-word hit mask and the distinct (text, item) index pairs that match."""
        symbols = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        match_batches = [
            np.stack([positions, bucket_ngram_ids[patterns]])
            for bucket_ngram_ids, searcher in self._searchers
            for positions, patterns in searcher.search(symbols)
        ]
        starts, ngram_ids = np.hstack([np.zeros((2, 0), int), *match_batches])
        ends = starts + self._lengths[ngram_ids]
        within_text = words.owners[starts] == words.owners[ends - 1]
        starts, ends, ngram_ids = (
            starts[within_text],
            ends[within_text],
            ngram_ids[within_text],
        )

        start_counts, end_counts = (
            np.bincount(positions, minlength=len(words) + 1)
            for positions in (starts, ends)
        )
        text_indices, ngram_ids = distinct_pairs(words.owners[starts], ngram_ids)
        posting_starts = self._holder_offsets[ngram_ids]
        counts = self._holder_offsets[ngram_ids + 1] - posting_starts
        pairs = distinct_pairs(
            np.repeat(text_indices, counts),
            self._holders[concat_ranges(posting_starts, counts)],
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0, *pairs


def _search_block(
    docs: DataFrame,
    block: DataFrame,
    window: int,
    prior_words_col: Column,
    prior_items_col: Column,
) -> DataFrame:
    """Search the documents for one benchmark block and merge its hits with the prior hits."""
    index = _WindowIndex(block.toArrow(), window)

    def find_hits(
        texts: pa.Array, prior_words: pa.Array, prior_items: pa.Array
    ) -> pa.StructArray:
        words = Words(texts, ALPHANUMERIC_RUNS, ascii_lower=True)
        hit_mask, text_indices, item_indices = index.find(words)
        hit_mask[
            words.offsets[_list_parent_indices(prior_words)]
            + prior_words.flatten().to_numpy()
        ] = True
        text_indices = np.concatenate([text_indices, _list_parent_indices(prior_items)])
        item_ids = pa.concat_arrays(
            [index.item_ids.take(item_indices), prior_items.flatten()]
        )
        hit_text_indices = words.owners[hit_mask]
        word_indices = pa.array(
            np.flatnonzero(hit_mask) - words.offsets[hit_text_indices], pa.int32()
        )
        return to_struct_array(
            n_words=words.counts,
            hit_words=group_into_lists(hit_text_indices, word_indices, len(texts)),
            hit_spans=words.spans(hit_mask),
            item_ids=group_into_lists(
                text_indices, item_ids.take(np.argsort(text_indices)), len(texts)
            ),
        )

    return with_text_analysis(
        docs, find_hits, _CONTAMINATION_SCHEMA, prior_words_col, prior_items_col
    )


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return parent_indices(pc.list_value_length(lists).fill_null(0).to_numpy())


def _aggregate_hits_by_digest(block_results: Iterator[DataFrame]) -> DataFrame:
    """Merge the matched ``words`` and ``items`` of all blocks by each matched text's ``digest``."""
    merged = None
    for result in block_results:
        hits = result.filter(F.size("hit_words") > 0).select(
            F.md5("text"), "hit_words", "item_ids"
        )
        hits = hits.toDF("digest", "words", "items").dropDuplicates(["digest"])
        if merged is not None:
            agg_exprs = [
                F.array_distinct(F.flatten(F.collect_list(c)))
                for c in ("words", "items")
            ]
            hits = (
                hits.unionByName(merged)
                .groupBy("digest")
                .agg(*agg_exprs)
                .toDF(*hits.columns)
            )
        merged = stage(hits)
    return merged


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    item_id = or_empty(F.col("item_id").cast("string"))
    items = benchmark.select(item_id.alias("item_id"), sanitized_text().alias("text"))
    item_bytes = F.octet_length("item_id") + F.octet_length("text") + 1
    total_bytes = items.select(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    one_group = items.withColumn("group", F.lit(0))
    with_offsets = stage(
        with_running_aggregates_in_slices(
            one_group, ["group"], ["item_id"], end=running_sum(item_bytes)
        )
    )
    return [
        with_offsets.filter(
            F.col("end").between(start + 1, start + block_bytes)
        ).select(*items.columns)
        for start in range(0, total_bytes, block_bytes)
    ]
