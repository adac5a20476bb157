"""Tests for benchmark contamination detection, checked against a brute-force search."""

from __future__ import annotations

import random
import re

import pytest

from probewatch.llm.decontamination import with_contamination
from tests.builders import make_df
from tests.comparison import as_tuples, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_hits(text, items, ngram_size):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        pattern = tokenize(item_text)
        width = min(ngram_size, len(pattern))
        ngrams = {
            tuple(pattern[i : i + width]) for i in range(len(pattern) - width + 1)
        }
        for i in range(len(words) if width else 0):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        sorted(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_hits_match_brute_force(spark, small_pieces, block_bytes):
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice("aAbéÉ") + rng.choice(" ,\n_") for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(3, 12))) for item_id in range(15)]
    items += [
        (20, items[0][1]),
        items[1],
        (21, None),
        (22, "?!"),
        (None, "one"),
        (23, "w5 w6"),
    ]
    texts = (
        EDGE_CASE_TEXTS
        + [random_text(rng.randint(0, 80)) for _ in range(60)]
        + [items[2][1]] * 2
    )
    docs = with_conflicting_columns(make_documents(spark, texts))
    result_df = with_contamination(
        docs, make_df(spark, items, ITEMS_SCHEMA), window=5, block_bytes=block_bytes
    )
    columns = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated", "digest")
    expected = [
        (n, *compute_expected_hits(text, items, 5), "mine")
        for n, text in enumerate(texts)
    ]
    assert sorted(as_tuples(result_df.select(*columns))) == expected


def test_hit_spans_index_original_text_and_do_not_cross_documents(spark):
    texts = [
        "😀 said: To BE, or… not! Or to be",
        "or… not",
        "x " * 76 + "to be or… not",
    ]
    texts.append(f"x {texts[2]}")
    benchmark = make_df(spark, [(1, "to be or… not")], ITEMS_SCHEMA)
    result_df = with_contamination(make_documents(spark, texts).coalesce(1), benchmark)
    rows = result_df.orderBy("doc_id").collect()
    assert [texts[0][start:end] for start, end in rows[0]["hit_spans"]] == [
        "To BE, or… not"
    ]
    assert [row["contaminated"] for row in rows] == [True, False, True, False]


def test_empty_tables(spark):
    clean_df = with_contamination(
        make_documents(spark, ["a b"]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert_rows(clean_df.select("n_words", "n_hit", "contaminated"), [(2, 0, False)])
    assert with_contamination(
        make_documents(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
