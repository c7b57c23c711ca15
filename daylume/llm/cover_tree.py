"""Cover trees over unit vectors and dual-tree traversal, run within a single task.

Distances are angular. A tree is a list of nested levels. Its points are ordered so that every node's descendants are
contiguous, with the node's own point first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from daylume.llm.numeric import enumerate_runs, union_sets

# Error margin for angles computed from cosines. Bounds are widened by it so that only cosines decide borderline cases.
ANGLE_TOLERANCE = 1e-6

# Number of times the radius is halved below the first level. Points that still share a node become sibling leaves.
RADIUS_HALVINGS = 5

# Maximum number of cosines held in memory at once, and the minimum for which a matrix multiplication is worthwhile.
_MAX_COSINES = 1 << 20
_MATMUL_THRESHOLD = 512


def cosines_to_angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))


def build_greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of a centre within ``radius`` of each point.

    Centres are more than ``radius`` apart and precede the points assigned to them.
    """
    assignments = np.arange(len(points))
    pending = assignments.copy()
    while len(pending):
        batch_size = max(1, _MAX_COSINES // len(pending))
        within_radius = points[pending[:batch_size]] @ points[pending].T >= np.cos(
            min(radius, np.pi)
        )
        np.fill_diagonal(within_radius, False)
        uncovered = np.ones(len(pending), bool)
        for candidate in np.flatnonzero(within_radius.any(axis=1)):
            if uncovered[candidate]:
                covered = candidate + np.flatnonzero(
                    within_radius[candidate, candidate:] & uncovered[candidate:]
                )
                assignments[pending[covered]], uncovered[covered] = (
                    pending[candidate],
                    False,
                )
        pending = pending[batch_size:][uncovered[batch_size:]]
    return assignments


def build_tree(
    points: np.ndarray, initial_radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree order of the points and, in that order, the first level at which each point is a node.

    Level 0 is the root. Level 1 covers all points with ``initial_radius``, and each subsequent level covers every
    node's points with half the previous radius.
    """
    order = np.arange(len(points))
    level = np.full(len(points), RADIUS_HALVINGS + 2, np.int8)
    level[0] = 0
    for depth in range(1, RADIUS_HALVINGS + 2):
        bounds = np.append(np.flatnonzero(level < depth), len(points))
        for node in np.flatnonzero(np.diff(bounds) > 1):
            members = slice(bounds[node], bounds[node + 1])
            assignments = build_greedy_net(
                points[order[members]], initial_radius / 2 ** (depth - 1)
            )
            sort_order = np.argsort(assignments, kind="stable")
            order[members] = order[members][sort_order]
            level[
                members.start + 1 + np.flatnonzero(np.diff(assignments[sort_order]))
            ] = depth
    return order, level


@dataclass(frozen=True)
class _Level:
    """A tree level. Node i holds the points ``bounds[i]:bounds[i + 1]``, all within ``radii[i]`` of the first."""

    bounds: np.ndarray
    radii: np.ndarray


class CoverTree:
    """A tree from ``build_tree`` that accumulates per-point link counts. Point i represents ``weights[i]`` vectors."""

    def __init__(self, points: np.ndarray, level: np.ndarray, weights: np.ndarray):
        self.points = points
        self.levels = [
            self._level(np.flatnonzero(level <= depth))
            for depth in range(RADIUS_HALVINGS + 3)
        ]
        self.children = [
            np.searchsorted(lower.bounds, upper.bounds)
            for upper, lower in pairwise(self.levels)
        ]
        self._weight_before = np.concatenate(([0], np.cumsum(weights)))
        self._link_steps = np.zeros(len(points) + 1, np.int64)

    def centres(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.levels[depth].bounds[nodes]]

    def weights(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        bounds = self.levels[depth].bounds
        return (
            self._weight_before[bounds[nodes + 1]] - self._weight_before[bounds[nodes]]
        )

    def add_links(self, depth: int, nodes: np.ndarray, link_counts: np.ndarray) -> None:
        """Add each node's entry in ``link_counts`` to the link count of every point in its subtree."""
        np.add.at(self._link_steps, self.levels[depth].bounds[nodes], link_counts)
        np.subtract.at(
            self._link_steps, self.levels[depth].bounds[nodes + 1], link_counts
        )

    def links(self) -> np.ndarray:
        return np.cumsum(self._link_steps[:-1])

    def _level(self, starts: np.ndarray) -> _Level:
        bounds = np.append(starts, len(self.points))
        node, offset = enumerate_runs(np.diff(bounds))
        descendants = np.flatnonzero(offset)
        radii = np.zeros(len(starts))
        np.maximum.at(
            radii,
            node[descendants],
            cosines_to_angles(
                _rowwise_dot(
                    self.points[descendants], self.points[starts[node[descendants]]]
                )
            ),
        )
        return _Level(
            bounds, np.where(np.diff(bounds) > 1, radii + ANGLE_TOLERANCE, 0.0)
        )


class DualTraversal:
    """Finds all pairs of points from ``left`` and ``right`` with a cosine similarity of at least ``threshold``.

    A node pair is pruned if its covering radii rule out any match in the subtrees, and accepted in bulk if they
    guarantee that all pairs match. Link counts are added to the trees; a self-join counts each point's link to itself.
    ``roots`` holds the connected components, for the points of ``left`` followed by those of ``right``.
    """

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self._left = left
        self._right = right
        self._threshold = threshold
        self._right_offset = 0 if left is right else len(left.points)
        self.roots = np.arange(self._right_offset + len(right.points))
        root = np.zeros(1, np.intp)
        self._visit(
            0, root, root, _rowwise_dot(left.centres(0, root), right.centres(0, root))
        )

    def _visit(
        self,
        depth: int,
        left_nodes: np.ndarray,
        right_nodes: np.ndarray,
        cosines: np.ndarray,
    ) -> None:
        if self._left is self._right:
            cosines = np.where(left_nodes == right_nodes, 1.0, cosines)
        radius_sum = (
            self._left.levels[depth].radii[left_nodes]
            + self._right.levels[depth].radii[right_nodes]
        )
        excess_angle = cosines_to_angles(cosines) - cosines_to_angles(self._threshold)
        accepted = np.where(
            radius_sum == 0, cosines >= self._threshold, excess_angle + radius_sum <= 0
        )
        if accepted.any():
            self._accept(depth, left_nodes[accepted], right_nodes[accepted])
        undecided = (radius_sum > 0) & ~accepted & (excess_angle <= radius_sum)
        if undecided.any():
            for child_pairs in self._child_pairs(
                depth, left_nodes[undecided], right_nodes[undecided]
            ):
                self._visit(depth + 1, *child_pairs)

    def _accept(
        self, depth: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> None:
        left, right = self._left, self._right
        left.add_links(depth, left_nodes, right.weights(depth, right_nodes))
        if left is not right:
            right.add_links(depth, right_nodes, left.weights(depth, left_nodes))
        left_bounds = left.levels[depth].bounds
        right_bounds = right.levels[depth].bounds + self._right_offset
        union_sets(self.roots, left_bounds[left_nodes], right_bounds[right_nodes])
        for bounds, nodes in (
            (left_bounds, np.unique(left_nodes)),
            (right_bounds, np.unique(right_nodes)),
        ):
            node, offset = enumerate_runs(bounds[nodes + 1] - bounds[nodes])
            union_sets(self.roots, bounds[nodes][node], bounds[nodes][node] + offset)

    def _child_pairs(
        self, depth: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the child pairs of the given node pairs with their cosines, in batches of bounded size."""
        left, right = self._left, self._right
        left_starts = left.children[depth][left_nodes]
        right_starts = right.children[depth][right_nodes]
        left_counts = left.children[depth][left_nodes + 1] - left_starts
        right_counts = right.children[depth][right_nodes + 1] - right_starts
        pair_counts = left_counts * right_counts

        for large_pair in np.flatnonzero(pair_counts >= _MATMUL_THRESHOLD):
            rows = left_starts[large_pair] + np.arange(left_counts[large_pair])
            columns = right_starts[large_pair] + np.arange(right_counts[large_pair])
            yield from self._near_pairs(depth + 1, rows, columns)

        small_pairs = np.flatnonzero(pair_counts < _MATMUL_THRESHOLD)
        batch_ids = (
            np.cumsum(pair_counts[small_pairs]) * left.points.shape[1] // _MAX_COSINES
        )
        for batch in np.split(small_pairs, np.flatnonzero(np.diff(batch_ids)) + 1):
            parent, offset = enumerate_runs(pair_counts[batch])
            row, column = np.divmod(offset, right_counts[batch][parent])
            rows = left_starts[batch][parent] + row
            columns = right_starts[batch][parent] + column
            yield rows, columns, _rowwise_dot(
                left.centres(depth + 1, rows), right.centres(depth + 1, columns)
            )

    def _near_pairs(
        self, depth: int, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate pairs by batched matrix multiplication, pruning with the largest radius on the right side."""
        right_centres = self._right.centres(depth, columns).T
        max_angle = (
            cosines_to_angles(self._threshold)
            + self._right.levels[depth].radii[columns].max()
            + ANGLE_TOLERANCE
        )
        for batch in np.array_split(rows, -(-len(rows) * len(columns) // _MAX_COSINES)):
            cosines = self._left.centres(depth, batch) @ right_centres
            min_cosines = (
                np.cos(
                    np.minimum(max_angle + self._left.levels[depth].radii[batch], np.pi)
                )
                - ANGLE_TOLERANCE
            )
            row, column = np.divmod(
                np.flatnonzero(cosines >= min_cosines[:, None]), len(columns)
            )
            yield batch[row], columns[column], cosines[row, column]


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
