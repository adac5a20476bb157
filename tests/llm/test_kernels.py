"""Tests for the numerical kernels against brute-force implementations, without Spark."""

from __future__ import annotations

import itertools
import os
import re
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from probewatch.llm.kernels.arrays import mix64, lengths_to_offsets
from probewatch.llm.kernels.chain import fit_crf, forward_backward
from probewatch.llm.kernels.nbsvm import fit_nbsvm, log_count_ratios
from probewatch.llm.kernels.segments import SizeBands, Segments
from probewatch.llm.kernels.tokenizer import Tokenizer
from probewatch.llm.kernels.words import NON_SPACE_RUNS, Words, split_batch
from probewatch.llm.kernels.wu_manber import WuManber
from probewatch.llm.packing import DEFAULT_RANK_FILE, optimal_bounds
from probewatch.llm.sharding import pack_bins
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("abA1's<|>é😀\0\u00a0 \n", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_strings_hashes_and_spans_match_reference(texts):
    words = Words(pa.array(["skipped", *texts])[1:], NON_SPACE_RUNS)
    expected = [word for text in texts for word in split_words(text)]
    assert [word.decode() for word in words.strings().to_pylist()] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    even_word_spans = words.spans(words.positions() % 2 == 0).to_pylist()
    for text, spans in zip(texts, even_word_spans, strict=True):
        matches = list(re.finditer(r"[^ \n]+", text))[::2]
        assert [(span["start"], span["end"]) for span in spans] == [
            m.span() for m in matches
        ]


def test_split_batch_yields_each_row_exactly_once():
    batch = pa.record_batch({"text": ["", "abc", "x" * 50, "", "de", "f" * 9]})
    chunks = [chunk["text"].to_pylist() for chunk in split_batch(batch, 10)]
    assert len(chunks) > 1
    assert sum(chunks, []) == batch["text"].to_pylist()


@pytest.mark.parametrize("lengths", [[1], [7], [3, 1, 4, 2], [6, 5]])
def test_forward_backward_matches_sum_over_all_tag_sequences(lengths):
    rng = np.random.default_rng(sum(lengths))
    emissions = rng.normal(0, 3, sum(lengths))
    transitions = rng.normal(0, 2, (2, 2))
    is_start = np.isin(np.arange(len(emissions)), lengths_to_offsets(np.array(lengths)))
    expected = np.zeros((2, 2, len(emissions)))
    for tags in map(np.array, itertools.product([0, 1], repeat=len(emissions))):
        prev_tags = np.roll(tags, 1) * ~is_start
        weight = np.exp(emissions @ tags + transitions[prev_tags, tags].sum())
        expected[prev_tags, tags, np.arange(len(tags))] += weight
    pair_marginals, log_partition = forward_backward(emissions, transitions, is_start)
    assert np.allclose(pair_marginals, expected / expected[..., 0].sum())
    assert log_partition == pytest.approx(np.log(expected[..., 0].sum()))


def test_crf_learns_from_adjacent_tokens():
    # Token 2 is tagged only after token 1, which a model without context cannot learn.
    features = np.array([[0, 1, 2, 0, 2, 0] * 200])
    is_start = np.arange(1200) % 6 == 0
    tags = np.isin(np.arange(1200) % 6, [1, 2])
    marginals = fit_crf(features, is_start, tags, 3, 0.01).marginals(features, is_start)
    assert np.abs(marginals - tags).max() < 0.05


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.random((120, 10)) < 0.4
    labels = features[:, :3].sum(1) + rng.normal(0, 0.5, 120) > 1
    rows = [np.flatnonzero(row) for row in features]
    counts = [features[labels == label].sum(0) + 1 for label in (False, True)]
    frequencies = [count / count.sum() for count in counts]
    assert np.allclose(
        log_count_ratios(rows, labels, 10), np.log(frequencies[1] / frequencies[0])
    )

    model = fit_nbsvm(rows, labels, 10, cost=1.0)
    scaled = features * model.ratios
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    design_matrix = np.column_stack([scaled / np.maximum(norms, 1e-12), np.ones(120)])

    def loss(weights):
        return (
            weights @ weights / 2
            + np.maximum(
                0, 1 - np.where(labels, 1, -1) * (design_matrix @ weights)
            ).sum()
        )

    fitted = np.append(model.weights, model.bias)
    assert min(
        loss(fitted + rng.normal(0, 0.05, 11)) for _ in range(2000)
    ) > 0.98 * loss(fitted)


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 1), (2, 3), (4, 7), (8, 13), (70, 80)]
)
def test_wu_manber_matches_brute_force(shortest, longest):
    rng = np.random.default_rng(shortest)
    text = rng.integers(1, 4, 1500)
    starts = rng.integers(0, 1400, 25)
    lengths = rng.integers(shortest, longest + 1, 25)
    starts[0] = len(text) - lengths[0]
    matches = [
        pair
        for batch in WuManber(text, starts, lengths).search(text)
        for pair in zip(*batch)
    ]
    symbols = text.tolist()
    assert sorted(matches) == [
        (pos, pattern_id)
        for pos in range(len(text))
        for pattern_id, (start, length) in enumerate(zip(starts, lengths))
        if symbols[pos : pos + length] == symbols[start : start + length]
    ]


def test_wu_manber_yields_few_candidates_for_unrelated_text():
    rng = np.random.default_rng(1)
    matcher = WuManber(rng.integers(1, 500, 2000), np.arange(1980), np.full(1980, 13))
    assert len(matcher.candidates(rng.integers(1, 500, 100_000))) < 200


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (30, 80, 85, 100)]
)
def test_similar_sets_share_band_with_hamming_distance_below_quota(threshold):
    bands = SizeBands(threshold)
    sizes = np.arange(1, 90)
    set_ids, band_ids = bands.memberships(sizes)
    quotas = dict(
        zip(zip(sizes[set_ids], band_ids), bands.quotas(sizes[set_ids], band_ids))
    )
    for small, large in itertools.combinations_with_replacement(range(1, 90), 2):
        band = band_ids[set_ids == large - 1][0]
        for overlap in range(small + 1):
            if overlap >= threshold * (small + large - overlap):
                distance = small + large - 2 * overlap
                assert (
                    distance
                    < quotas[small, band]
                    <= quotas[large, band]
                    <= bands.n_segments[band]
                )


def test_deletion_signature_matches_segment_without_element():
    hashes = mix64(np.arange(40))
    bands = SizeBands(Fraction(4, 5))
    full, reduced = (
        Segments(np.array([size]), hashes[:size], np.array([0]), np.array([6]), bands)
        for size in (40, 39)
    )
    [changed_segment] = np.flatnonzero(full.signatures() != reduced.signatures())
    assert full.of_members[39] == changed_segment
    assert full.deletion_signatures()[39] == reduced.signatures()[changed_segment]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes())


@given(
    texts=TEXTS, marker=st.sampled_from(["", "<|end |>", "<|pause |>", "<|endoftext|>"])
)
@settings(deadline=None)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, texts, marker):
    texts = [text + marker + text for text in texts]
    ids, counts = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encoding.encode_ordinary(t), tokenizer.end_of_text] for t in texts
    ]
    assert ids.tolist() == sum(expected, [])
    assert counts.tolist() == [len(tokens) for tokens in expected]


def test_long_character_runs_encode_losslessly(tokenizer):
    text = "é" * 300_000 + " " * 1_200_000
    ids, _ = tokenizer.encode(pa.array([text]))
    assert tokenizer.encoding.decode(ids[:-1].tolist()) == text


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), max_size=8),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_optimal_bounds_minimize_padding(histogram, n_buckets):
    def padded_size(bounds):
        return sum(
            min(b for b in bounds if b >= length) * n for length, n in histogram.items()
        )

    actual = optimal_bounds(histogram, n_buckets)
    candidates = itertools.combinations_with_replacement(
        [*histogram, 40], n_buckets - 1
    )
    assert len(actual) <= n_buckets
    assert padded_size(actual) == min(
        padded_size([*inner, max(histogram, default=1)]) for inner in candidates
    )


def test_pack_bins_assigns_loads_to_bins_with_matching_capacity():
    capacity = np.array([[1.0, 0.1, 0.9], [1.0, 0.9, 0.1], [0.05, 5.0, 5.0]])
    bins, remaining = pack_bins(np.array([[0.1, 0.5, 0.0], [0.1, 0.0, 0.5]]), capacity)
    assert bins.tolist() == [1, 0]
    assert np.allclose(remaining[0], [0.9, 0.1, 0.4])
    assert pack_bins(np.array([[3.0, 1.0, 1.0]]), capacity)[0].tolist() == [0]
