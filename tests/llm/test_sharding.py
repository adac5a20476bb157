"""Test shard completeness, balance (bytes, tokens, rows) and co-location of duplicates that fit."""

from __future__ import annotations

import random
import zlib

import pytest

from probewatch.llm import sharding
from probewatch.llm.sharding import assign_shards, write_shards
from tests.comparison import as_tuples, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    split_words,
    with_dirty_data,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    multi_token = [" ".join(generate_text(rng, rng.randint(2, 30))) for _ in range(900)]
    single_token = [
        generate_text(rng, rng.randint(2, 60)).replace(" ", "") for _ in range(900)
    ]
    return (
        multi_token
        + single_token
        + [generate_text(rng, 30) for _ in range(50)] * 4
        + [generate_text(rng, 30)] * 1000
    )


@pytest.fixture(scope="module")
def assignment(spark, texts):
    return assign_shards(make_documents(spark, texts), 8, lane_depth=60)


def test_balances_bytes_tokens_and_rows_despite_duplicate_skew(assignment, texts):
    pdf = assignment.toArrow().to_pandas()
    assert sorted(pdf["doc_id"]) == list(range(len(texts)))
    loads = pdf.assign(rows=1).groupby("shard")[["size", "n_tokens", "rows"]].sum()
    assert loads.index.tolist() == list(range(8))
    assert ((loads.max() / loads.mean()).to_numpy() < [1.01, 1.1, 1.1]).all()
    for _, slots in pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_only_oversized_duplicate_group(assignment, texts):
    pdf = assignment.toArrow().to_pandas()
    shards_per_text = pdf.groupby([texts[doc_id] for doc_id in pdf["doc_id"]])[
        "shard"
    ].nunique()
    assert shards_per_text[shards_per_text > 1].index.tolist() == [texts[-1]]


def test_assignment_is_independent_of_partitioning(
    spark, small_pieces, assignment, texts
):
    reassigned_df = assign_shards(
        make_documents(spark, texts).repartition(5), 8, lane_depth=60
    )
    assert_rows(reassigned_df, as_tuples(assignment))


def test_large_groups_across_lanes_do_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_HEAVY_SHARE", 1.0)
    texts = [str(doc_id) + "x" * (20_000 * (doc_id < 40)) for doc_id in range(4000)]
    sizes_df = (
        assign_shards(make_documents(spark, texts), 4, lane_depth=25)
        .groupBy("shard")
        .sum("size")
    )
    assert [size for _, size in as_tuples(sizes_df)] == pytest.approx(
        [219_722] * 4, rel=0.01
    )


def test_edge_case_documents_round_trip_through_shard_files(spark, tmp_path):
    docs_df = with_dirty_data(make_documents(spark, EDGE_CASE_TEXTS))
    assigned_df = assign_shards(docs_df, 40)
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert_rows(
        assigned_df.select("size", "n_tokens", "text_crc32"),
        [
            (len(data) + 16, len(split_words(data.decode())), zlib.crc32(data))
            for data in encoded_texts
        ],
    )
    write_shards(docs_df, assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select("doc_id", "text"), enumerate(EDGE_CASE_TEXTS))
    assignment_cols = ["doc_id", "shard", "slot"]
    assert_rows(
        written_df.select(assignment_cols),
        as_tuples(assigned_df.select(assignment_cols)),
    )


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(make_documents(spark, []), 3).isEmpty()
