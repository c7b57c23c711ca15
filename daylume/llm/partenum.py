"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

The 64-bit feature space is split into equal ranges, called parts, which are arranged in groups. A signature is a hash
of a set's features in one subset of a group's parts, and all subsets of a given size are enumerated. Similar sets
differ in few features, and each such feature affects only the subsets containing its part, so all other signatures
match.

The number of groups depends on the size band: band b covers sizes 2**(b - 1) to 2**b - 1. Two sets are compared in the
band of the smaller one, so a set also emits signatures for every lower band that could contain a similar set.

Prefix filtering avoids emitting every signature. Given an order consistent across all sets (here, by descending feature
count), if at most s signatures differ, then the two sets' prefixes of length s + e have at least e in common.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np

from daylume.llm.numeric import hash_uint64

# Groups added to the minimum a band requires. They spread out the few features of a small set, so that it does not
# emit empty signatures, which would collide with those of unrelated sets.
EXTRA_GROUPS = 16

# Number of bits used to encode the band number.
BAND_BITS = 6


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for Jaccard similarity >= ``threshold``, using every ``subset``-of-``parts`` combination."""

    threshold: Fraction
    parts: int = 3
    subset: int = 2

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.subset <= self.parts:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a subset must hold 1 to all parts"
            )

    def bands(self, size: int) -> range:
        """Return the bands in which a set of this size emits signatures. The empty set has none."""
        return range(
            max(1, self._least_partner(size).bit_length()), size.bit_length() + 1
        )

    def given(self, size: int, band: int) -> int:
        """Return the number of signatures a set emits in a band (its prefix length)."""
        max_smaller_size = min(size, (1 << band) - 1)
        return self._spoilt(max_smaller_size) + self._spare(max_smaller_size)

    def shared(self, size: int, band: int) -> int:
        """Return the minimum number of emitted signatures a set shares with any similar set in a band."""
        return self._spare(max(self._least_partner(size), 1 << band - 1))

    def rules_out(self, size: int, unique_counts: Mapping[int, int]) -> bool:
        """Return whether a set can be pruned, given the per-band counts of signatures that no other set has."""
        return all(
            self.given(size, b) - unique_counts.get(b, 0) < self.shared(size, b)
            for b in self.bands(size)
        )

    def sign(self, features: np.ndarray, band: int) -> np.ndarray:
        """Compute a set's 64-bit signatures for a band from its sorted unsigned 64-bit feature hashes."""
        num_groups = (
            -(-self.given(1 << band, band) // self._subsets.shape[1]) + EXTRA_GROUPS
        )
        part_idx = (((features >> 32) * (num_groups * self.parts)) >> 32).astype(
            np.intp
        )
        part_counts = np.bincount(part_idx, minlength=num_groups * self.parts)
        part_sums = np.zeros(len(part_counts), np.uint64)
        np.add.at(part_sums, part_idx, features)

        subset_counts = (
            part_counts.reshape(num_groups, self.parts) @ self._subsets
        ).ravel()
        by_count_desc = np.argsort(
            -np.minimum(subset_counts, 127).astype(np.int8), kind="stable"
        )
        prefix = by_count_desc[: self.given(len(features), band)]
        subset_sums = (
            part_sums.reshape(num_groups, self.parts) @ self._subsets.astype(np.uint64)
        ).ravel()[prefix]
        return (
            subset_sums + hash_uint64((prefix << BAND_BITS | band).astype(np.uint64))
        ).view(np.int64)

    def sign_all(
        self, sets: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the signatures of all sets in all their bands, as parallel arrays of set index, band and hash."""
        set_bands = [
            (i, band)
            for i, features in enumerate(sets)
            for band in self.bands(len(features))
        ]
        signatures = [self.sign(sets[i], band) for i, band in set_bands]
        set_idx, band = np.repeat(
            np.array(set_bands, np.int64).reshape(-1, 2).T,
            list(map(len, signatures)),
            axis=1,
        )
        return set_idx, band, np.concatenate([np.empty(0, np.int64), *signatures])

    @cached_property
    def _subsets(self) -> np.ndarray:
        """Incidence matrix with a row per part and a column per subset, with 1 where the subset contains the part."""
        subsets = list(combinations(range(self.parts), self.subset))
        return np.array(
            [[part in subset for subset in subsets] for part in range(self.parts)],
            np.int64,
        )

    def _least_partner(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _spoilt(self, smaller_size: int) -> int:
        """Return the maximum number of signatures in which two similar sets can differ, given the smaller size."""
        max_diff = (
            smaller_size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )
        return max_diff * comb(self.parts - 1, self.subset - 1)

    def _spare(self, smaller_size: int) -> int:
        return self._spoilt(smaller_size) // 2 + 1
