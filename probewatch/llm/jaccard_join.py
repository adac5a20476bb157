"""An exact self-join of documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.llm import jaccard_index as index
from probewatch.llm.documents import (
    join_document_results,
    dedupe_by_doc_id,
    sanitized_text,
)
from probewatch.llm.jaccard_verify import Verifier
from probewatch.llm.kernels.segments import SizeBands
from probewatch.operators.skew import join_null_safe
from probewatch.sources.scratch import stage, staged


def similarity_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_size: int = 500
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    The input is first deduplicated with ``dedupe_by_doc_id``. Two documents are connected if their
    sets of ``width``-word shingles (see ``kernels.shingles``) have a Jaccard similarity of at least
    ``threshold``. ``component_id`` is the minimum id in the connected component. A document without
    words has an empty set and matches nothing.

    There are no false negatives or false positives. ``jaccard_index`` generates the candidates, and
    ``jaccard_verify`` compares them in blocks of about ``block_size`` short documents.
    """
    return _compute_classes(dedupe_by_doc_id(docs), width, threshold, block_size)


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_size: int = 500
) -> DataFrame:
    """Keep the document with the minimum id in each cluster (see ``similarity_classes``)."""
    docs = dedupe_by_doc_id(docs)
    duplicates = _compute_classes(docs, width, threshold, block_size).filter(
        "doc_id != component_id"
    )
    return join_document_results(docs, duplicates.select("doc_id"), "anti")


def similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_size: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs (``doc_id < other_id``, with ``similarity``) and a canonical id mapping.

    Pairs are between distinct texts, each identified by its minimum id. The second DataFrame maps
    every ``doc_id`` to that canonical id, ``original``. Unlike cluster assignments, the number of
    pairs grows quadratically with cluster size.
    """
    with _candidate_search(
        dedupe_by_doc_id(docs), width, threshold, block_size
    ) as search_result:
        canonical_ids, candidates, verifier = search_result
        return stage(verifier.pairs(candidates)), canonical_ids


def _compute_classes(
    docs: DataFrame, width: int, threshold: float, block_size: int
) -> DataFrame:
    with _candidate_search(docs, width, threshold, block_size) as (
        canonical_ids,
        candidates,
        verifier,
    ):
        components = verifier.components(candidates)
    return canonical_ids.join(
        components.toDF("original", "least"), "original", "left"
    ).select(
        "doc_id", "n_shingles", F.coalesce("least", "original").alias("component_id")
    )


@contextmanager
def _candidate_search(
    docs: DataFrame, width: int, threshold: float, block_size: int
) -> Iterator[tuple[DataFrame, DataFrame, Verifier]]:
    """Yield the canonical id mapping, the candidates among canonical documents, and a verifier."""
    if not 0.01 <= threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be from 0.01 to 1, and a shingle one word at least"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    bands = SizeBands(exact_threshold)
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))

    with staged(index.build_signature_entries(texts, width, bands)) as entries:
        canonical_ids = stage(_with_canonical_ids(entries))
        non_empty_entries = entries.filter("n_shingles > 0")
        short_lists = stage(index.count_short_posting_lists(non_empty_entries))
        # From here on, exact duplicates are represented by their canonical document.
        canonical_entries = non_empty_entries.join(
            canonical_ids.filter("doc_id = original"), "doc_id", "semi"
        )
        candidate_entries = stage(
            index.find_candidate_entries(
                canonical_entries.drop("signatures", "digest"), short_lists
            )
        )

    shingle_counts = candidate_entries.select("doc_id", "n_shingles").distinct()
    with staged(
        join_document_results(texts, shingle_counts, "inner")
    ) as candidate_docs:
        candidates = index.find_pair_candidates(
            candidate_entries, short_lists
        ).unionByName(
            index.find_dense_candidates(candidate_entries, candidate_docs, width, bands)
        )
        yield canonical_ids, candidates, Verifier(
            candidate_docs, width, exact_threshold, block_size
        )


def _with_canonical_ids(entries: DataFrame) -> DataFrame:
    """Map each document to ``original``, the minimum id among documents with identical text.

    A document without words maps to itself.
    """
    documents = entries.select("doc_id", "digest", "n_shingles").distinct()
    min_ids = entries.groupBy("digest").agg(F.min("doc_id").alias("least"))
    canonical_id = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(
        F.col("doc_id")
    )
    joined = join_null_safe(documents, min_ids, ["digest"], "inner")
    return joined.select("doc_id", "n_shingles", canonical_id.alias("original"))
