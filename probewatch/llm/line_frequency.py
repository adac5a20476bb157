"""Remove boilerplate lines repeated across a host's documents, such as menus and footers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.functions.columns import evaluate_once
from probewatch.llm.documents import join_document_results, dedupe_by_doc_id
from probewatch.llm.expressions import (
    split_lines,
    normalize_whitespace,
    squeezed_word_count,
    remove_lines,
    word_count,
)
from probewatch.sources.scratch import stage, staged


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents after cleaning.

    A line is removed if it appears in more than ``max_documents`` of its host's documents. To
    cover small hosts, it is also removed if it appears in more than ``max_share`` of them and in
    at least ``min_documents``. A document is flagged as ``depleted`` if fewer than ``min_words``
    words, or less than ``min_kept_share`` of its words, remain.
    """

    max_documents: int = 10
    max_share: float = 0.1
    min_documents: int = 3
    min_words: int = 20
    min_kept_share: float = 0.2


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Deduplicate documents by ``doc_id`` and remove lines that are frequent within their host.

    Lines are compared by hash after normalising case, whitespace and numbers. Blank lines are
    always kept, and null hosts are treated as a single host. Adds these columns:

    * ``n_words`` and ``n_removed_words``: word counts of the full text and the removed lines;
    * ``removed_lines``: zero-based indices of the removed lines;
    * ``kept_text``: the remaining lines. Text is only shuffled if this or ``text`` is selected;
    * ``depleted``: whether to reject the document; true for documents with no words.
    """
    docs = dedupe_by_doc_id(docs)
    docs_with_host = docs.select("doc_id", "text", F.xxhash64(host_col).alias("host"))
    with staged(_hash_lines(docs_with_host)) as lines:
        frequent_lines = stage(_find_frequent_lines(lines, docs_with_host, limits))
        removals = stage(
            lines.join(frequent_lines, ["host", "line_hash"], "semi")
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_list("number")).alias("removed_lines"),
                F.sum("n_words").alias("n_removed_words"),
            )
        )
    n_kept_words = F.col("n_words") - F.col("n_removed_words")
    min_kept_words = F.greatest(
        F.lit(limits.min_words), limits.min_kept_share * F.col("n_words")
    )
    docs = docs.drop("removed_lines", "n_removed_words").withColumn(
        "n_words", word_count("text")
    )
    return (
        join_document_results(docs, removals, "left")
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array()))
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .withColumn("kept_text", remove_lines("text", "removed_lines"))
        .withColumn("depleted", n_kept_words < min_kept_words)
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    line = F.col("line")
    normalised = F.regexp_replace(F.lower(line), "[0-9]+", "0")
    return (
        docs.select(
            "doc_id", "host", F.posexplode(split_lines("text")).alias("number", "line")
        )
        .withColumn("line", evaluate_once(normalize_whitespace(line)))
        .filter(line != "")
        .withColumns(
            {"line_hash": F.xxhash64(normalised), "n_words": squeezed_word_count(line)}
        )
        .drop("line")
    )


def _find_frequent_lines(
    lines: DataFrame, docs: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Return the ``(host, line_hash)`` pairs whose document frequency exceeds the thresholds.

    Aggregating per document first avoids skew from common lines and large hosts.
    """
    doc_frequency = F.col("holders")
    candidate_lines = (
        lines.groupBy("host", "line_hash")
        .agg(F.count_distinct("doc_id").alias("holders"))
        .filter(doc_frequency >= min(limits.min_documents, limits.max_documents + 1))
    )
    host_sizes = stage(docs.groupBy("host").agg(F.count("*").alias("host_size")))
    return (
        candidate_lines.join(host_sizes, "host")
        .filter(
            (doc_frequency > limits.max_documents)
            | (doc_frequency > limits.max_share * F.col("host_size"))
        )
        .select("host", "line_hash")
    )
