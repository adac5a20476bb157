"""Test that each corpus pipeline stage removes exactly the test data it is meant to filter."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from probewatch.sources.scratch import stage
from tests.builders import make_arrow_table
from tests.comparison import as_tuples, assert_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_dirty_data,
)

RNG = random.Random(0)
CLEAN_TEXTS = [generate_text(RNG, 80) for _ in range(60)]
FOOTER = generate_text(RNG, 10)
QUESTION = generate_text(RNG, 15)
LOW_QUALITY_TEXTS = [
    generate_text(RNG, 30).upper().replace(" ", "!! ") for _ in range(15)
]


@pytest.fixture
def data_dir(tmp_path):
    labels = [
        (doc_id, int(doc_id < len(CLEAN_TEXTS)), 0)
        for doc_id in range(len(CLEAN_TEXTS) + len(LOW_QUALITY_TEXTS))
    ]
    tables = {
        "labels": make_arrow_table(labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": make_arrow_table([(1, QUESTION)], "item_id bigint, text string"),
        "documents": make_arrow_table([], DOCUMENTS_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, data_dir):
    texts = (
        [f"{text}\n{FOOTER}" for text in CLEAN_TEXTS[:10]]
        + CLEAN_TEXTS[10:]
        + LOW_QUALITY_TEXTS
    )
    texts[7], texts[20], texts[21] = (
        FOOTER,
        CLEAN_TEXTS[11],
        f"{CLEAN_TEXTS[12]} indeed",
    )
    texts[30] += f" {QUESTION}"
    docs_df = source_df = with_dirty_data(
        make_documents(spark, texts + EDGE_CASE_TEXTS)
    )
    remaining_ids, removed_by_stage = set(range(len(texts))), []
    for _, transform in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes
        removed_by_stage.append(
            remaining_ids
            - {doc_id for (doc_id,) in as_tuples(docs_df.select("doc_id"))}
        )
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [set(range(60, 75)), {7}, {20, 21}, {30}]

    expected = {
        doc_id: texts[9] if doc_id == 9 else CLEAN_TEXTS[doc_id]
        for doc_id in remaining_ids
    }
    assert_rows(
        docs_df.filter(f"doc_id < {len(texts)}").select(
            "doc_id", "text", "n_chars", "score"
        ),
        [(doc_id, text, len(text), "mine") for doc_id, text in expected.items()],
    )
    packed_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, data_dir)
    assert_rows(
        packed_df.select("doc_id").distinct(), as_tuples(docs_df.select("doc_id"))
    )


def test_pipeline_handles_empty_input(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
