"""Task-local Voronoi partitioning and triangle-inequality pruning under the Jaccard distance.

If x and y are within `radius` of each other and y's nearest pivot is p, then x is at most twice `radius` farther from p
than from its own nearest pivot. Replicating x to every cell whose pivot lies in that window therefore misses no pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from wickline.llm.support.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)

PIVOTS_PER_SPLIT = 16

# A split only justifies its replication cost if it reduces the work to at most this fraction.
REQUIRED_SHRINK_RATIO = 0.75

# Sets far from all pivots would fall in every window, so they are assigned to a virtual pivot at this distance from
# all sets. The triangle inequality holds for any such distance of at least 0.5.
_OUTER_DISTANCE = 0.7

_MIN_SPLIT_SIZE = 16
_ROWS_PER_BLOCK = 256
_MATRIX_CELLS = 1 << 22
_EPSILON = 1e-9


class SetCollection:
    """A collection of integer sets that stores only the set sizes and the elements shared by multiple sets."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        order = np.argsort(elements)
        starts, counts = runs(elements[order])
        starts = starts[counts > 1]
        counts = counts[counts > 1]
        shared_ids = np.full(len(elements), -1)
        shared_ids[order[concat_ranges(starts, counts)]] = segment_ids(counts)
        self.sizes = sizes
        self._shared = shared_ids[shared_ids >= 0]
        self._shared_count = len(counts)
        self._bounds = lengths_to_offsets(shared_ids >= 0)[lengths_to_offsets(sizes)]

    def overlaps(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise intersection sizes between the left and right sets using matrix multiplication."""
        sides = [self._entries(left_indices), self._entries(right_indices)]
        on_both_sides = np.logical_and(
            *[
                np.bincount(elements, minlength=self._shared_count)
                for _, elements in sides
            ]
        )
        columns = np.cumsum(on_both_sides) * on_both_sides - 1
        column_count = int(on_both_sides.sum())
        chunk_size = max(1, _MATRIX_CELLS // (len(left_indices) + len(right_indices)))
        overlaps = np.zeros((len(left_indices), len(right_indices)), np.int64)
        for start in range(0, column_count, chunk_size):
            width = min(chunk_size, column_count - start)
            left, right = (
                np.zeros((len(side), width), np.float32)
                for side in (left_indices, right_indices)
            )
            for matrix, (rows, elements) in zip((left, right), sides):
                chunk_columns = columns[elements] - start
                in_chunk = (chunk_columns >= 0) & (chunk_columns < chunk_size)
                matrix[rows[in_chunk], chunk_columns[in_chunk]] = 1
            overlaps += (left @ right.T).astype(np.int64)
        return np.where(
            left_indices[:, None] == right_indices, self.sizes[right_indices], overlaps
        )

    def distances(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise Jaccard distances between the left and right sets. All sets must be non-empty."""
        intersection_sizes = self.overlaps(left_indices, right_indices)
        return 1 - intersection_sizes / (
            self.sizes[left_indices, None]
            + self.sizes[right_indices]
            - intersection_sizes
        )

    def _entries(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._bounds[members + 1] - self._bounds[members]
        return (
            segment_ids(lengths),
            self._shared[concat_ranges(self._bounds[members], lengths)],
        )


def voronoi_cells(
    sets: SetCollection,
    members: np.ndarray,
    candidates: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's primary cell and a boolean matrix of all the cells it is assigned to.

    Pivots are selected from the candidates, most central first, skipping any so close to an existing pivot that their
    windows would cover everything. A member is only replicated to cells numbered below its primary cell, so a pair is
    compared in the lower of its two primary cells. In any other cell they share, both members are replicas.
    """
    window = 2 * float(1 - threshold) + _EPSILON
    candidate_distances = sets.distances(candidates, candidates)
    pivots = []
    for candidate in np.argsort(candidate_distances.sum(axis=1), kind="stable"):
        if (candidate_distances[candidate, pivots] > window).all():
            pivots.append(candidate)
    distances = np.insert(
        sets.distances(members, candidates[pivots]), 0, _OUTER_DISTANCE, axis=1
    )
    primary_cells = distances.argmin(axis=1)
    in_window = distances <= distances.min(axis=1, keepdims=True) + window
    return primary_cells, in_window & (
        np.arange(distances.shape[1]) <= primary_cells[:, None]
    )


def similar_pairs(
    sets: SetCollection, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each pair with similarity of at least `threshold` once, in blocks of (rows, columns, boolean matrix)."""
    regions = [(np.arange(len(sets.sizes)), np.zeros(len(sets.sizes), np.uint64))]
    while regions:
        members, replica_masks = regions.pop()
        if cells := _try_split_region(sets, members, replica_masks, threshold):
            regions += cells
        elif len(members) > 1:
            yield from _pairs_in_windows(sets, members, replica_masks, threshold)


def _try_split_region(
    sets: SetCollection,
    members: np.ndarray,
    replica_masks: np.ndarray,
    threshold: Fraction,
) -> list[tuple]:
    """Split a region into (members, replica_masks) cells, or return []. Bits mark levels where a set is a replica."""
    if len(members) < _MIN_SPLIT_SIZE or replica_masks.max() >> 63:
        return []
    candidates = members[
        np.linspace(
            0, len(members) - 1, min(PIVOTS_PER_SPLIT, len(members) // 4)
        ).astype(int)
    ]
    primary_cells, membership = voronoi_cells(sets, members, candidates, threshold)
    if (membership.sum(axis=0) ** 2).sum() > REQUIRED_SHRINK_RATIO * len(members) ** 2:
        return []
    return [
        (
            members[in_cell],
            replica_masks[in_cell] << 1 | (primary_cells[in_cell] != cell),
        )
        for cell, in_cell in enumerate(membership.T)
    ]


def _pairs_in_windows(
    sets: SetCollection,
    members: np.ndarray,
    replica_masks: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple]:
    """Sort a region by distance to one pivot and compute exact similarity for the sets within each distance window."""
    pivot_distances = sets.distances(members, members[:1])[:, 0]
    order = np.argsort(pivot_distances)
    members = members[order]
    replica_masks = replica_masks[order]
    pivot_distances = pivot_distances[order]
    window_ends = np.searchsorted(
        pivot_distances, pivot_distances + float(1 - threshold) + _EPSILON, "right"
    )
    candidate_rows = np.flatnonzero(window_ends > np.arange(len(members)) + 1)
    for start in range(0, len(candidate_rows), _ROWS_PER_BLOCK):
        rows = candidate_rows[start : start + _ROWS_PER_BLOCK]
        columns = np.arange(rows[0] + 1, window_ends[rows[-1]])
        left_indices = members[rows]
        right_indices = members[columns]
        intersection_sizes = sets.overlaps(left_indices, right_indices)
        union_sizes = (
            sets.sizes[left_indices, None]
            + sets.sizes[right_indices]
            - intersection_sizes
        )
        is_canonical_pair = (rows[:, None] < columns) & (
            replica_masks[rows, None] & replica_masks[columns] == 0
        )
        yield left_indices, right_indices, is_canonical_pair & (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
