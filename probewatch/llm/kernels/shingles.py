"""Conversion of texts to sets of word shingles.

Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
shingle width yields a single shingle of all its words. A text with no words yields no shingles.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from probewatch.llm.kernels.arrays import (
    distinct_pairs,
    mix64,
    mix_pairs,
    number_pairs,
    concat_ranges,
)
from probewatch.llm.kernels.words import NON_SPACE_RUNS, Words

_MATRIX_CELLS = 1 << 22


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a flat array of the 64-bit shingle hashes."""
    words = Words(texts, NON_SPACE_RUNS, ascii_lower=True)
    text_ids, hashes = _build_shingles(words, words.hashes(), width, mix_pairs)
    is_first = ~pd.Series(hashes + mix64(text_ids)).duplicated().to_numpy()
    return np.bincount(text_ids[is_first], minlength=len(texts)), hashes[is_first]


def jaccard_matrix(texts: pa.Array, width: int, threshold: Fraction) -> np.ndarray:
    """Return pairwise Jaccard similarities, with values below the threshold set to 0.

    The comparison is exact: it uses the actual words rather than hashes, and integer arithmetic.
    """
    words = Words(texts, NON_SPACE_RUNS, ascii_lower=True)
    symbols = words.strings().dictionary_encode().indices.to_numpy() + 1
    text_ids, shingles = _build_shingles(words, symbols, width, number_pairs)
    shingles, text_ids = distinct_pairs(shingles, text_ids)
    sizes = np.bincount(text_ids, minlength=len(texts))
    intersection = _intersection_sizes(shingles, text_ids, len(texts))
    union = sizes[:, None] + sizes - intersection
    meets_threshold = (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return np.where(meets_threshold, intersection / np.maximum(union, 1), 0.0)


def _build_shingles(
    words: Words, symbols: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - width + 1, words.counts > 0)
    )
    text_ids = words.owners[starts]
    shingles = symbols[starts]
    word_counts = words.counts[text_ids]
    for offset in range(1, width):
        next_symbols = symbols.take(starts + offset, mode="clip")
        shingles = combine(shingles, np.where(offset < word_counts, next_symbols, 0))
    return text_ids, shingles


def _intersection_sizes(
    shingles: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary matrices of shared shingles."""
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    columns = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
    rows = text_ids[shared_mask]
    n_columns = is_shared.sum()
    chunk_size = _MATRIX_CELLS // n_texts
    intersections = np.zeros((n_texts, n_texts), np.int64)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        matrix = np.zeros((n_texts, min(chunk_size, n_columns - start)), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections
