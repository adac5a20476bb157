"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest

from probewatch.llm import jaccard_verify
from probewatch.llm.components import connected_components
from probewatch.llm.jaccard_join import (
    similar_pairs,
    similarity_classes,
    remove_near_duplicates,
)
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    split_words,
    with_dirty_data,
)


def get_shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def compute_expected_edges(shingles, threshold):
    pairs = itertools.combinations(enumerate(shingles), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def find_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_near_duplicate_corpus(rng):
    """Generate near-threshold pairs and clusters, a chain, exact duplicates and boilerplate."""
    texts = EDGE_CASE_TEXTS + [
        None,
        "",
        "ONE",
        "two  words",
        f"{EDGE_CASE_TEXTS[-1]} more",
    ]
    for cluster_size, n_words in [(2, n) for n in range(5, 125, 4)] + [
        (45, 30),
        (45, 70),
        (10, 9),
    ]:
        base_text = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 4))
            for _ in range(cluster_size)
        ]
    chain_words = generate_text(rng, 120).split()
    boilerplate = generate_text(rng, 40)
    texts += [" ".join(chain_words[i : i + 60]) for i in range(0, 60, 3)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 20))}" for _ in range(40)
    ] + [boilerplate] * 60
    return texts[:6] + rng.sample(texts[6:], len(texts) - 6)


@pytest.mark.parametrize(
    ("width", "threshold", "block_size"), [(4, "0.85", 500), (1, "0.8", 8)]
)
def test_similarity_classes_match_brute_force(spark, width, threshold, block_size):
    texts = make_near_duplicate_corpus(random.Random(width))
    result_df = similarity_classes(
        with_dirty_data(make_documents(spark, texts)),
        width,
        float(threshold),
        block_size,
    )
    shingles = [get_shingles(text, width) for text in texts]
    edges = compute_expected_edges(shingles, Fraction(threshold))
    assert_rows(
        result_df,
        zip(
            itertools.count(),
            map(len, shingles),
            find_connected_components(len(shingles), edges),
        ),
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_size"), [(5, "0.8", 20), (2, "0.6", 500)]
)
def test_similar_pairs_has_no_false_negatives_or_positives(
    spark, width, threshold, block_size
):
    texts = make_near_duplicate_corpus(random.Random(width))
    pairs, members = similar_pairs(
        make_documents(spark, texts), width, float(threshold), block_size
    )
    shingles = [get_shingles(text, width) for text in texts]
    canonical_ids = [
        texts.index(text) if shingles[n] else n for n, text in enumerate(texts)
    ]
    assert_rows(members.select("doc_id", "original"), enumerate(canonical_ids))
    edges = [
        edge
        for edge in compute_expected_edges(shingles, Fraction(threshold))
        if {*edge} <= {*canonical_ids}
    ]
    assert_rows(
        pairs,
        [
            (i, j, len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j]))
            for i, j in edges
        ],
    )


def test_deduplicates_large_cluster_without_comparing_all_blocks(spark, monkeypatch):
    tile_counts = []
    original_fn = jaccard_verify._unsettled_tiles

    def record_tile_count(*args):
        tile_counts.append((tiles_df := original_fn(*args)).count())
        return tiles_df

    monkeypatch.setattr(jaccard_verify, "_unsettled_tiles", record_tile_count)
    rng = random.Random(0)
    base_text = generate_text(rng, 200)
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(300)] + [
        generate_text(rng, 200),
        None,
        None,
    ]
    deduplicated_df = remove_near_duplicates(
        make_documents(spark, texts), block_size=30
    )
    assert_rows(deduplicated_df.select("doc_id"), [(0,), (300,), (301,), (302,)])
    assert tile_counts == [0]


def test_empty_input(spark):
    assert similarity_classes(make_documents(spark, [])).isEmpty()


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [
        *itertools.pairwise(path),
        *((60, leaf) for leaf in range(30, 60)),
        (25, 25),
    ]
    result_df = connected_components(make_df(spark, edges, "one bigint, other bigint"))
    expected = enumerate(find_connected_components(61, edges))
    assert_rows(
        result_df,
        [
            (node, component_id)
            for node, component_id in expected
            if node != component_id
        ],
    )
