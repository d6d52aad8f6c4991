"""Exact set similarity join within a single bounded partition.

Jaccard distance (1 - similarity) satisfies the triangle inequality, which allows pivot-based
pruning. See Jacox and Samet, "Metric Space Similarity Joins" (2008).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tunegrove.llm.kernels.batches import Array

NUM_PIVOTS = 8
# Partitions with at most this many sets are not split further.
MAX_LEAF_SETS = 16
# Accept a split only if at most this fraction of the partition's candidate pairs remains.
MAX_REMAINING_PAIR_RATIO = 0.8
# Added to the search radius; much larger than the floating-point error of a distance.
DISTANCE_TOLERANCE = 1e-9


def assign_voronoi_cells(distances: Array, radius: float) -> Array:
    """Return a set-by-cell membership mask, given each set's ``distances`` to the pivots.

    A set's primary cell is that of its nearest pivot. It can match a set from another cell only if
    that cell's pivot is at most ``2 * radius`` further away. It is replicated to such cells when
    they have a lower index, so every matching pair shares the lower of its two primary cells.
    """
    in_window = distances <= distances.min(axis=1, keepdims=True) + 2 * radius
    return in_window & (
        np.arange(distances.shape[1]) <= distances.argmin(axis=1)[:, None]
    )


class SetSpace:
    """Non-empty sets, indexed from 0 and stored as bitsets of elements found in multiple sets."""

    def __init__(self, elements: Array, sizes: Array, threshold: Fraction):
        self.sizes, self.threshold = sizes, threshold
        self.radius = 1 - float(threshold) + DISTANCE_TOLERANCE
        _, inverse, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
        columns = np.cumsum(counts > 1)[inverse[is_shared]] - 1
        width = columns.max(initial=0) // 64 + 1
        bits = np.zeros(len(sizes) * width, np.uint64)
        np.add.at(
            bits, rows * width + columns // 64, 1 << (columns % 64).astype(np.uint64)
        )
        self.bits = bits.reshape(-1, width)

    def compare(self, set_id: int, others: Array) -> tuple[Array, Array]:
        """Return the Jaccard distances from ``set_id`` to ``others`` and a mask of the matches.

        The threshold is checked with integer arithmetic to avoid rounding errors.
        """
        overlap = np.bitwise_count(self.bits[others] & self.bits[set_id]).sum(
            axis=1, dtype=np.int64
        )
        union = self.sizes[set_id] + self.sizes[others] - overlap
        is_match = (
            overlap * self.threshold.denominator >= union * self.threshold.numerator
        )
        return 1 - overlap / union, is_match

    def links(
        self, set_ids: Array, components: Array | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield matching pairs among ``set_ids``. Pairs that share several cells are repeated.

        If given, ``components`` holds each set's connected component label and is updated in place.
        Already connected pairs are skipped, and only edges that merge components are yielded.
        """
        pending = [set_ids]
        while pending:
            partition = pending.pop()
            if cells := self._divide(partition):
                pending += [cell for cell in cells if len(cell) > 1]
            else:
                yield from self._join_leaf(partition, components)

    def _divide(self, partition: Array) -> list[Array]:
        """Split into cells around farthest-first pivots, or return ``[]`` if not worthwhile."""
        if len(partition) <= MAX_LEAF_SETS:
            return []
        distances = [self.compare(partition[0], partition)[0]]
        while (
            len(distances) < NUM_PIVOTS
            and (min_dists := np.min(distances, axis=0)).max() > self.radius
        ):
            distances.append(self.compare(partition[min_dists.argmax()], partition)[0])
        cells = assign_voronoi_cells(np.transpose(distances), self.radius)
        if (cells.sum(axis=0) ** 2).sum() > MAX_REMAINING_PAIR_RATIO * len(
            partition
        ) ** 2:
            return []
        return [partition[mask] for mask in cells.T]

    def _join_leaf(
        self, partition: Array, components: Array | None
    ) -> Iterator[tuple[int, int]]:
        """Join a leaf, comparing only sets whose pivot distances differ by at most the radius."""
        distances = self.compare(partition[0], partition)[0]
        order = np.argsort(distances)
        partition = partition[order]
        distances = distances[order]
        window_ends = np.searchsorted(distances, distances + self.radius, side="right")
        for start, (set_id, end) in enumerate(
            zip(partition.tolist(), window_ends.tolist()), start=1
        ):
            candidates = partition[start:end]
            if components is not None:
                candidates = candidates[components[candidates] != components[set_id]]
            if len(candidates):
                candidates = candidates[self.compare(set_id, candidates)[1]]
            if components is not None and len(candidates):
                labels, first_indices = np.unique(
                    components[candidates], return_index=True
                )
                candidates = candidates[first_indices]
                components[np.isin(components, labels)] = components[set_id]
            yield from ((set_id, match_id) for match_id in candidates.tolist())
