"""Exact intersection sizes and Jaccard-similar pairs for a bounded number of sets, computed within a single task.

Sets are passed as a concatenated ``features`` array and an array of their ``sizes``.
"""

from fractions import Fraction

import numpy as np

from daylume.llm.numeric import enumerate_runs

# Features that occur in at most this many sets are counted pairwise; more frequent ones use matrix multiplication.
_RARE_FEATURE_THRESHOLD = 12
_COLUMNS_PER_PRODUCT = 2048


def find_similar_pairs(
    features: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and higher set index of each pair with a Jaccard similarity of at least ``threshold``."""
    intersections = compute_intersection_sizes(features, sizes)
    left, right = np.nonzero(
        intersections
        >= np.maximum(1, sizes * threshold.numerator // threshold.denominator)
    )
    overlap = intersections[left, right].astype(np.int64)
    is_similar = (
        overlap * threshold.denominator
        >= (sizes[left] + sizes[right] - overlap) * threshold.numerator
    )
    return left[is_similar], right[is_similar]


def compute_intersection_sizes(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes as a strictly upper triangular matrix."""
    num_sets = len(sizes)
    order = np.argsort(features, kind="stable")
    features = features[order]
    set_ids = np.repeat(np.arange(num_sets, dtype=np.int32), sizes)[order]
    starts = np.flatnonzero(np.concatenate(([True], features[1:] != features[:-1])))
    frequencies = np.diff(starts, append=len(features))
    intersections = np.zeros((num_sets, num_sets), np.int32)

    for frequency in range(2, min(frequencies.max(), _RARE_FEATURE_THRESHOLD) + 1):
        postings = set_ids[
            starts[frequencies == frequency][:, None] + np.arange(frequency)
        ]
        for j in range(1, frequency):
            np.add.at(
                intersections.ravel(),
                (postings[:, :j] * num_sets + postings[:, j, None]).ravel(),
                np.int32(1),
            )

    frequent_features = np.flatnonzero(frequencies > _RARE_FEATURE_THRESHOLD)
    for chunk_start in range(0, len(frequent_features), _COLUMNS_PER_PRODUCT):
        chunk = frequent_features[chunk_start : chunk_start + _COLUMNS_PER_PRODUCT]
        column, offset = enumerate_runs(frequencies[chunk])
        incidence = np.zeros((num_sets, len(chunk)), np.float32)
        incidence[set_ids[starts[chunk][column] + offset], column] = 1
        intersections += np.triu(incidence @ incidence.T, 1).astype(np.int32)
    return intersections
