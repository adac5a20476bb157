"""From raw documents to training batches: filter, deduplicate, decontaminate and pack.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage takes the session, the
previous stage's output, and the data directory containing the labels and benchmark tables. Every
stage except the last preserves its input columns. Null text is treated as empty, and empty input
produces empty output. From the second stage on, rows are deduplicated with ``dedupe_by_doc_id``.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.llm.decontamination import with_contamination
from probewatch.llm.expressions import WORD_PATTERN
from probewatch.llm.jaccard_join import remove_near_duplicates
from probewatch.llm.line_dedup import dedupe_lines
from probewatch.llm.packing import pack_documents
from probewatch.llm.quality import fit_quality_model, with_quality
from probewatch.llm.queries import QUALITY
from probewatch.llm.tables import read_corpus_table
from probewatch.session import build_session
from probewatch.sources.scratch import released_stages, stage, staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Keep all if there are no labels."""
    model = fit_quality_model(docs, QUALITY.training_labels(spark, sf_dir))
    scored_df = with_quality(_pack_row(docs), model)
    return _unpack_row(scored_df.filter(F.col("score") >= QUALITY.threshold))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, and drop documents left with no words as a result.

    ``n_chars`` is recomputed for documents that had lines removed.
    """
    has_dropped_lines = F.size("dropped_lines") > 0
    kept_text = F.col("kept_text")
    n_chars = F.when(has_dropped_lines, F.length(kept_text)).otherwise(
        F.col("row.n_chars")
    )
    deduped_df = dedupe_lines(_pack_row(docs)).filter(
        ~has_dropped_lines | kept_text.rlike(WORD_PATTERN)
    )
    updates = {"text": kept_text, "row": F.col("row").withField("n_chars", n_chars)}
    return _unpack_row(deduped_df.withColumns(updates))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per group of exact or near duplicates, and all documents with no words."""
    return remove_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    flagged_df = with_contamination(
        _pack_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_row(flagged_df.filter(~F.col("contaminated")))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token sequences and assign each sequence a batch and slot."""
    return pack_documents(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    A stage's intermediate files are deleted as soon as the next stage has written its output.
    """
    *filter_stages, final_stage = (stage_fn for _, stage_fn in PIPELINE_STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    with cleanup_stack:
        for stage_fn in filter_stages:
            with cleanup_stack.pop_all(), released_stages():
                docs = cleanup_stack.enter_context(
                    staged(stage_fn(spark, docs, sf_dir))
                )
        return stage(final_stage(spark, docs, sf_dir))


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting the other columns in ``row`` so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_row(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new folder for the packed sequences")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
