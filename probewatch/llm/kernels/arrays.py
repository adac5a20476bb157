"""Helpers for ragged data stored in flat arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def mix_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned integers."""
    return mix64(first * _GOLDEN + second)


def number_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Factorise ordered pairs of integers below 2^32 into collision-free, zero-based ids."""
    return pd.factorize(first.astype(np.uint64) << 32 | second.astype(np.uint64))[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def distinct_pairs(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct (group id, value) pairs. Both must be between 0 and 2^31 - 1."""
    keys = np.sort(group_ids.astype(np.int64) << 32 | values)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys & 0xFFFFFFFF


def count_pairs(group_ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the ``distinct_pairs`` and their occurrence counts."""
    keys, counts = np.unique(
        group_ids.astype(np.int64) << 32 | values, return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


def group_into_lists(
    group_ids: np.ndarray, values: pa.Array, n_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. ``values`` must be sorted by group id."""
    offsets = lengths_to_offsets(np.bincount(group_ids, minlength=n_groups))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()
