"""Shared helpers for normalizing document DataFrames and adding columns to them."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.functions.columns import evaluate_once
from probewatch.llm.kernels.words import split_batch
from probewatch.sources.scratch import stage


def dedupe_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Among rows with the same id, the one with the lexicographically greatest text is kept. Rows with
    a null id cannot be referenced and are dropped. Texts are shuffled only if duplicate ids exist.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    max_text_row = F.max_by(F.struct("*"), F.struct("text"))
    return docs.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents on ``doc_id`` to ``results``, which has at most one narrow row per document.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join builds its hash
    tables from the results and avoids sorting the texts.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` labelled documents, with their ``text`` and boolean ``label``.

    ``labels`` has ``doc_id`` and a 0/1 ``label``. Null labels are ignored, and conflicting labels
    resolve to 1. Documents are selected in order of ``draw``, a hash of their id, so the sample is
    deterministic. For duplicate ids, the lexicographically greatest text is used.
    """
    resolved_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("boolean")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled = (
        resolved_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(stage(sampled)), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max(sanitized_text()).alias("text"))
    )


def sanitized_text() -> Column:
    """Return ``text`` as non-null, valid UTF-8 that is safe to pass to Python code."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns. The struct is not evaluated if none is used."""
    temp_col = temp_column_name(df)
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def with_text_analysis(
    docs: DataFrame,
    analyse: Callable[..., pa.StructArray],
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Run ``analyse`` as an Arrow UDF and add the fields in its output ``schema`` as columns.

    Each call receives an array with a few megabytes of texts, plus one for each of ``extra_cols``.
    """

    @F.arrow_udf(schema)
    def analysis_udf(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        return pa.concat_arrays(
            [analyse(*chunk.columns) for chunk in split_batch(batch)]
        )

    return with_struct_fields(
        docs, evaluate_once(analysis_udf(sanitized_text(), *extra_cols))
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))
