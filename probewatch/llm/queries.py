"""Predefined corpus reports over a data directory, with one row per document or packed sequence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.llm.decontamination import with_contamination
from probewatch.llm.expressions import or_empty
from probewatch.llm.jaccard_join import similarity_classes
from probewatch.llm.line_dedup import dedupe_lines
from probewatch.llm.line_frequency import remove_frequent_lines
from probewatch.llm.packing import pack_documents
from probewatch.llm.quality import fit_quality_model, with_quality
from probewatch.llm.sharding import assign_shards
from probewatch.llm.tables import read_corpus_table
from probewatch.llm.text_stats import is_short_or_repetitive, with_text_stats
from probewatch.llm.toxicity import fit_toxicity_model, with_toxicity


@dataclass(frozen=True)
class LabelConfig:
    """Label column, held-out fold and decision threshold for a classifier."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        """Return whether a document is in the fold held out for evaluation."""
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.folds == self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for documents in the training folds."""
        labels = read_corpus_table(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", F.col(self.column).alias("label"))

    def report(self, scored: DataFrame, *extra_cols: str) -> DataFrame:
        """Select ``doc_id``, ``held_out``, ``score``, the ``predicted`` label and ``extra_cols``."""
        predicted = (F.col("score") >= self.threshold).cast("int").alias("predicted")
        return scored.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted, *extra_cols
        )


TOXICITY = LabelConfig("toxic", folds=3, held_out_fold=1, threshold=0.7)
QUALITY = LabelConfig("quality", folds=5, held_out_fold=0, threshold=0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, TOXICITY.training_labels(spark, data_dir))
    return TOXICITY.report(with_toxicity(docs, model), "toxic_spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, QUALITY.training_labels(spark, data_dir))
    return QUALITY.report(with_quality(docs, model))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive or mostly their source's boilerplate."""
    docs = with_text_stats(read_corpus_table(spark, data_dir, "documents"))
    base_failed = is_short_or_repetitive()
    return remove_frequent_lines(docs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts.

    Assignments depend on the whole corpus, so ``grown_shard`` (the assignment after adding one
    more shard) cannot be derived and is always null.
    """
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), shards
    ).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def deduped_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's dropped line count and remaining text digest."""
    return dedupe_lines(read_corpus_table(spark, data_dir, "documents")).select(
        *("doc_id", "n_lines"),
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2(or_empty("kept_text"), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign the sequences to length-bucketed batches."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return similarity_classes(docs, width=4, threshold=0.85)
