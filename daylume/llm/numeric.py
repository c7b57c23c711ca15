"""Small NumPy building blocks for the code that runs inside tasks."""

import numpy as np

# The constants of the SplitMix64 generator: its increment and the two multipliers of its output function.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers in which every bit depends on every bit."""
    values = values + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths laid end to end: each item's run, and its position within that."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - (np.cumsum(lengths) - lengths)[run]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Link each of ``left`` with the same of ``right``. ``roots`` holds, before and after, each set's least item."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
