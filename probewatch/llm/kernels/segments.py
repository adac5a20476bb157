"""Set segmentation by partitioning the element universe (Deng, Li, Wen and Feng, 2015)."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from probewatch.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# The low bits of a signature store its band index.
BAND_MASK = 63

_BAND_GROWTH = Fraction(3, 2)
# Having more segments than it must probe lets a set skip empty or high-frequency ones.
_SPARE_SEGMENTS = 1.25


class SizeBands:
    """Ranges of set sizes, each with its own partition of the universe.

    Two sets are compared in the band of the larger one. Each set is therefore assigned to its own
    band, and also to the next if that band can contain a similar set.
    """

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        upper_bounds = [4]
        while upper_bounds[-1] < 1 << 32:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / threshold))
            )
        self._tops = np.array(upper_bounds)
        max_quotas = self.quotas(self._tops, np.arange(len(upper_bounds)))
        self.n_segments = np.ceil(_SPARE_SEGMENTS * max_quotas).astype(np.int64) + 1

    def memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a (set index, band) pair for every band each set is assigned to."""
        base_bands = np.searchsorted(self._tops, sizes)
        counts = (
            np.searchsorted(self._tops, self._largest_partners(sizes)) - base_bands + 1
        )
        return parent_indices(counts), concat_ranges(base_bands, counts)

    def quotas(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return one plus the maximum symmetric difference size with a similar set in the band."""
        max_match_sizes = np.minimum(self._largest_partners(sizes), self._tops[bands])
        intersection, union = self._threshold.as_integer_ratio()
        return (sizes + max_match_sizes) * (union - intersection) // (
            union + intersection
        ) + 1

    def _largest_partners(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self._threshold.denominator // self._threshold.numerator


class Segments:
    """The segments of set ``set_ids[i]`` in band ``bands[i]``, concatenated over all i.

    Sets use the format returned by ``hash_shingle_sets``. A segment's signature is derived from the
    sum of its members' hashes, so deleting a member takes one subtraction.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        hashes: np.ndarray,
        set_ids: np.ndarray,
        bands: np.ndarray,
        size_bands: SizeBands,
    ):
        self.counts = size_bands.n_segments[bands]
        self.owners, self.numbers = parent_indices(self.counts), concat_ranges(
            0, self.counts
        )
        self._bands = bands[self.owners].astype(np.int64)
        self._members = hashes[
            concat_ranges(lengths_to_offsets(sizes)[set_ids], sizes[set_ids])
        ]

        parent_ids = parent_indices(sizes[set_ids])
        segment_ids = (self._members >> 32).view(np.int64) * self.counts[
            parent_ids
        ] >> 32
        self.of_members = lengths_to_offsets(self.counts)[parent_ids] + segment_ids
        self._sums = mix64(self.numbers)
        np.add.at(self._sums, self.of_members, self._members)

    def signatures(self) -> np.ndarray:
        """Return one signature per segment, equal for sets with the same members in it."""
        return _make_signatures(self._sums, self._bands)

    def deletion_signatures(self) -> np.ndarray:
        """For each member, return the signature of its segment (see ``of_members``) without it."""
        return _make_signatures(
            self._sums[self.of_members] - self._members, self._bands[self.of_members]
        )


def _make_signatures(sums: np.ndarray, bands: np.ndarray) -> np.ndarray:
    return sums.view(np.int64) & ~BAND_MASK | bands
