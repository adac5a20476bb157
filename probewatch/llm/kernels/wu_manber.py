"""Multi-pattern search over integer symbols (Wu and Manber, 1994)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from probewatch.llm.kernels.arrays import mix_pairs

# Symbols per stripe. The scan uses one cursor per stripe and advances them all together.
_STRIPE = 128
_MAX_SPAN = 64
_MAX_TABLE_BITS = 24


class WuManber:
    """Matches the patterns ``symbols[starts[i] : starts[i] + lengths[i]]``. Requires at least one.

    Shifts cannot exceed the length of the shortest pattern, so group patterns of similar length.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._symbols = symbols
        self._starts = starts
        self._lengths = lengths
        self._span = span = min(int(lengths.min()), _MAX_SPAN)
        self._block = 3 if span >= 8 else min(span, 2)
        self._bits = min((16 * span * len(starts)).bit_length(), _MAX_TABLE_BITS)

        # Shift table: each block's minimum distance to the end of any pattern span containing it.
        self._shifts = np.full(1 << self._bits, span - self._block + 1, np.uint8)
        for block_end in range(self._block - 1, span):
            self._shifts[self._block_hashes(symbols, starts + block_end)] = (
                span - 1 - block_end
            )

        keys = self._bucket_keys(symbols, starts)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (start positions, pattern indices)."""
        positions = self.candidates(text)
        keys = self._bucket_keys(text, positions)
        cursors = np.searchsorted(self._keys, keys)
        bucket_ends = np.searchsorted(self._keys, keys, "right")
        while (active := cursors < bucket_ends).any():
            positions = positions[active]
            cursors = cursors[active]
            bucket_ends = bucket_ends[active]
            yield self._confirmed(text, positions, self._by_key[cursors])
            cursors += 1

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions that the shift table cannot rule out."""
        cursors = np.arange(self._span - 1, len(text), _STRIPE)
        limits = np.minimum(cursors + _STRIPE, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidate_ends) - (self._span - 1)

    def _confirmed(
        self, text: np.ndarray, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._starts[pattern_ids]
        lengths = self._lengths[pattern_ids]
        is_match = positions + lengths <= len(text)
        for offset in range(lengths.max()):
            rows = np.flatnonzero(is_match & (offset < lengths))
            is_match[rows] = (
                text[positions[rows] + offset] == self._symbols[starts[rows] + offset]
            )
        return positions[is_match], pattern_ids[is_match]

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket spans by last-block hash and sort buckets by first-block hash."""
        suffix_hashes = self._block_hashes(symbols, starts + self._span - 1)
        return suffix_hashes << self._bits | self._block_hashes(
            symbols, starts + self._block - 1
        )

    def _block_hashes(self, symbols: np.ndarray, block_ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(block_ends), np.uint64)
        for offset in range(self._block):
            hashes = mix_pairs(hashes, symbols[block_ends - offset].astype(np.uint64))
        return (hashes >> (64 - self._bits)).view(np.int64)
