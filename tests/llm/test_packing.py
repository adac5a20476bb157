"""Test that packed batches preserve every token and stay within the token budget."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest

from probewatch.llm.kernels.tokenizer import Tokenizer
from probewatch.llm.packing import (
    DEFAULT_RANK_FILE,
    BatchingConfig,
    collate,
    optimal_bounds,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_dirty_data,
)

BATCHING = BatchingConfig(max_length=256, buckets=4, token_budget=1000)
TEXTS = (
    EDGE_CASE_TEXTS
    + [generate_text(random.Random(n), n) for n in range(100)]
    + ["all alike"] * 400
)


@pytest.fixture(scope="module")
def packed(spark):
    return pack_documents(with_dirty_data(make_documents(spark, TEXTS)), BATCHING)


def test_document_chunks_decode_to_original_text(packed):
    tokenizer = Tokenizer(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes()
    )
    chunks_by_doc = (
        packed.toArrow().to_pandas().sort_values("piece").groupby("doc_id")["tokens"]
    )
    for text, (_, tokens) in zip(TEXTS, chunks_by_doc, strict=True):
        *token_ids, last_token = np.frombuffer(b"".join(tokens), "<u2").tolist()
        assert (tokenizer.encoding.decode(token_ids), last_token) == (
            text or "",
            tokenizer.end_of_text,
        )


def test_batches_are_full_contiguous_and_within_token_budget(packed):
    pdf = packed.toArrow().to_pandas()
    bounds = np.array(
        optimal_bounds(pdf["n_tokens"].value_counts().to_dict(), BATCHING.buckets)
    )
    assert (
        pdf["padded_length"] == bounds[np.searchsorted(bounds, pdf["n_tokens"])]
    ).all()
    batches = (
        pdf.groupby(["batch_id", "padded_length"])["slot"].agg(sorted).reset_index()
    )
    assert batches["batch_id"].tolist() == list(range(len(batches)))
    assert all(slots == list(range(len(slots))) for slots in batches["slot"])
    unused_budget = (
        BATCHING.token_budget - batches["slot"].map(len) * batches["padded_length"]
    )
    assert unused_budget.min() >= 0
    assert batches["padded_length"][unused_budget >= batches["padded_length"]].is_unique


def test_collated_batches_are_padded_matrices(packed):
    batches = {row["batch_id"]: row for row in collate(packed).collect()}
    for row in packed.collect():
        batch = batches[row["batch_id"]]
        matrix = np.frombuffer(batch["tokens"], "<u2").reshape(
            -1, batch["padded_length"]
        )
        assert batch["lengths"][row["slot"]] == row["n_tokens"]
        assert matrix[row["slot"]].tobytes() == row["tokens"].ljust(
            2 * row["padded_length"], b"\0"
        )


def test_pack_documents_handles_empty_input(spark):
    assert pack_documents(make_documents(spark, [])).isEmpty()


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="room"):
        BatchingConfig(max_length=100, token_budget=99)
