"""Clustering, pruning and search kernels for the cosine index. All vectors have unit length.

The module is pickled by value, so executors do not need the package installed.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from tunegrove.operators.kernels import Array, merge_top_k, ordered_dot

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KMEANS_ITERATIONS = 4
# Number of cosine similarities held in memory at a time.
TILE_VALUES = 1 << 19
# Well above both the float32 cosine error and the rounding step of the scores.
PRUNING_TOLERANCE = 1e-4


def _split_into_tiles(rows: Array, width: int) -> list[Array]:
    return np.array_split(rows, len(rows) * width // TILE_VALUES + 1)


def find_nearest_centroids(vectors: Array, centroids: Array) -> tuple[Array, Array]:
    """Return the index of each vector's nearest centroid and its cosine similarity to it."""
    centroids_f32 = centroids.T.astype(np.float32)
    tiles = _split_into_tiles(vectors.astype(np.float32), len(centroids))
    nearest = np.concatenate([(tile @ centroids_f32).argmax(axis=1) for tile in tiles])
    return nearest, (vectors * centroids[nearest]).sum(axis=1)


def fit_centroids(sample: Array, max_centroids: int) -> Array:
    """Run spherical k-means on a shuffled sample and return the centroids ordered by proximity."""
    centroids = np.unique(sample[:max_centroids], axis=0)
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_centroids(sample, centroids)[0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > PRUNING_TOLERANCE)
    return _order_by_proximity(centroids)


def _order_by_proximity(centroids: Array) -> Array:
    if len(centroids) < 3:
        return centroids
    halves = np.array_split(
        centroids[centroids[:, centroids.var(axis=0).argmax()].argsort()], 2
    )
    return np.vstack([_order_by_proximity(half) for half in halves])


class Cells(NamedTuple):
    """Cell centroids (``axes``) and angular radii.

    The cells are concatenated and split into shards (racks) of ``rack_rows`` rows.
    """

    axes: Array
    radii: Array
    offsets: Array
    rack_rows: int

    @classmethod
    def measured(
        cls, centroids: Array, cell_stats: Iterable[tuple], rows_per_shard: int
    ) -> "Cells":
        """Build from ``cell_stats``: each cell's id, vector count and minimum cosine."""
        counts = np.zeros(len(centroids), np.int64)
        cosines = np.ones(len(centroids))
        for cell, count, cosine in cell_stats:
            counts[cell], cosines[cell] = count, cosine
        return cls(
            centroids,
            np.arccos(cosines.clip(-1, 1)),
            np.r_[0, counts.cumsum()],
            rows_per_shard,
        )

    @property
    def rack_count(self) -> int:
        return -(-self.offsets[-1] // self.rack_rows)

    def rack_of(self, cells: Array, salts: Array) -> Array:
        """Return each vector's shard, chosen by its salt if its cell spans several shards."""
        return (
            self.offsets[cells] + salts % np.diff(self.offsets)[cells]
        ) // self.rack_rows

    def reach(self, vectors: Array, min_scores: Array) -> tuple[Array, Array]:
        """Return query and cell rows whose dot product is negative if the cell can be pruned.

        A cell is pruned if the angle to its centroid exceeds its radius plus the angle of the
        query's minimum score. If either of those exceeds 90 degrees, nothing is pruned.
        """
        angles = np.arccos((min_scores - PRUNING_TOLERANCE).clip(-1, 1))
        query_terms = np.column_stack(
            [vectors, np.cos(angles), np.sin(angles), np.ones(len(angles))]
        )
        margins = np.full(len(self.axes), PRUNING_TOLERANCE)
        cell_terms = np.column_stack(
            [self.axes, -np.cos(self.radii), np.sin(self.radii), margins]
        )
        query_terms[angles > np.pi / 2], cell_terms[self.radii > np.pi / 2] = 0, 0
        return query_terms.astype(np.float32), cell_terms.astype(np.float32)

    def racks_in_reach(
        self, vectors: Array, min_scores: Array
    ) -> Iterator[tuple[Array, Array]]:
        """Yield batches of (vector index, shard) pairs where a cell may reach the minimum score.

        A cell is bounded by its radius and by the hyperplane halfway between its centroid and the
        vector's nearest centroid. It is pruned unless the search radius crosses both bounds.
        """
        query_terms, cell_terms = self.reach(vectors, min_scores)
        centroids = self.axes.astype(np.float32)
        vectors_f32 = vectors.astype(np.float32)
        chords = np.sqrt(2 - 2 * (min_scores - PRUNING_TOLERANCE).clip(-1, 1)).astype(
            np.float32
        )
        shard_bounds = np.arange(self.rack_count + 1) * self.rack_rows
        first_cells = np.searchsorted(self.offsets, shard_bounds[:-1], side="right") - 1
        last_cells = np.searchsorted(self.offsets[:-1], shard_bounds[1:]) - 1
        for tile in _split_into_tiles(np.arange(len(vectors)), len(cell_terms)):
            in_range = query_terms[tile] @ cell_terms.T >= 0
            similarity = vectors_f32[tile] @ centroids.T
            rows, cells = np.divmod(np.flatnonzero(in_range), len(centroids))
            nearest = similarity.argmax(axis=1)[rows]
            deltas = centroids.take(nearest, axis=0) - centroids.take(cells, axis=0)
            margins = (
                chords[tile][rows] * np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
                + PRUNING_TOLERANCE
            )
            in_range[rows, cells] = (
                similarity[rows, nearest] - similarity[rows, cells] <= margins
            )
            rows, shards = np.nonzero(
                np.logical_or.reduceat(in_range, first_cells, axis=1)
                | in_range[:, last_cells]
            )
            yield tile[rows], shards


class CellIndex:
    """In-memory index of a bounded set of vectors by cell. ``scored`` counts the pairs compared."""

    def __init__(self, cells: Cells, ids: Array, vectors: Array, cell_ids: Array):
        self.cells = cells
        self.ids = ids
        self.vectors = vectors
        self.scored = 0
        order = np.argsort(cell_ids)
        unique_cells, starts = np.unique(cell_ids[order], return_index=True)
        self.members = dict(zip(unique_cells.tolist(), np.split(order, starts[1:])))

    def best(
        self, query_ids, queries, query_cells, min_scores, k, decimals
    ) -> tuple[Array, Array]:
        """Return top-``k`` ids and scores per query, excluding itself. Padding scores ``-inf``."""
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        queries_f32 = queries.astype(np.float32)

        def search_cell(query_rows: Array, members: Array) -> None:
            self.scored += len(query_rows) * len(members)
            for tile in filter(len, _split_into_tiles(query_rows, len(members))):
                approx_scores = (
                    self.vectors[members].astype(np.float32) @ queries_f32[tile].T
                )
                thresholds = np.maximum(min_scores[tile], scores[tile, -1]).astype(
                    np.float32
                )
                if len(members) > k and (is_unset := np.isneginf(thresholds)).any():
                    thresholds[is_unset] = np.partition(
                        approx_scores[:, is_unset], -k - 1, axis=0
                    )[-k - 1]
                active = np.flatnonzero(
                    approx_scores.max(axis=0) >= thresholds - PRUNING_TOLERANCE
                )
                hits, rows = np.nonzero(
                    approx_scores[:, active] >= thresholds[active] - PRUNING_TOLERANCE
                )
                hits, rows = members[hits], tile[active[rows]]
                not_self = self.ids[hits] != query_ids[rows]
                hits, rows = hits[not_self], rows[not_self]
                exact_scores = ordered_dot(queries[rows], self.vectors[hits], decimals)
                merge_top_k(ids, scores, rows, self.ids[hits], exact_scores)

        for cell, members in self.members.items():
            search_cell(np.flatnonzero(query_cells == cell), members)
        query_terms, cell_terms = self.cells.reach(
            queries, np.maximum(min_scores, scores[:, -1])
        )
        for cell, members in self.members.items():
            search_cell(
                np.flatnonzero(
                    (query_terms @ cell_terms[cell] >= 0) & (query_cells != cell)
                ),
                members,
            )
        return ids, scores
