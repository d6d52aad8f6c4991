"""NumPy helpers that tasks apply to one bounded batch of rows.

The module is pickled by value with its tasks, so executors do not need the package installed.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Array = np.ndarray

# Number of queries and candidates per tile of the matrix multiplication.
QUERY_TILE = 2_048
FIRST_CANDIDATE_TILE = 256
LAST_CANDIDATE_TILE = 1_024
# Far above the relative error of a dot product, so that no bound prunes a true match.
RELATIVE_TOLERANCE = 1e-12


def to_matrix(vectors: pa.ListArray, size: int) -> Array:
    """Convert an Arrow column of equal-length lists to a matrix of doubles."""
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, size)


def find_component_representatives(
    left: Array, right: Array, left_priorities: Array, right_priorities: Array
) -> tuple[Array, Array]:
    """Return distinct vertex ids and, for each, the connected id with the lowest priority value."""
    ids, first_indices, endpoints = np.unique(
        np.r_[left, right], return_index=True, return_inverse=True
    )
    by_priority = np.argsort(np.r_[left_priorities, right_priorities][first_indices])
    endpoints = np.argsort(by_priority)[endpoints].reshape(2, -1)
    parent = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return ids[by_priority], ids[by_priority][parent]


def to_list_array(matrix: Array) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _run_starts(keys: Array) -> Array:
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])


def sum_runs(chunks: Iterable[tuple[Array, Array]]) -> Iterator[tuple[Array, Array]]:
    """Sum the rows of each run of equal keys, over a stream of ``(keys, rows)`` chunks."""
    pending_key = pending_sum = None
    for keys, rows in chunks:
        starts = _run_starts(keys)
        keys = keys[starts]
        sums = np.add.reduceat(rows, starts)
        if pending_key is not None and pending_key[0] == keys[0]:
            sums[:1] += pending_sum
        elif pending_key is not None:
            keys = np.r_[pending_key, keys]
            sums = np.r_[pending_sum, sums]
        pending_key, pending_sum = keys[-1:], sums[-1:]
        if len(keys) > 1:
            yield keys[:-1], sums[:-1]
    if pending_key is not None:
        yield pending_key, pending_sum


def sum_normal_equations(
    keys: Array,
    counts: list[Array],
    preference: Array,
    confidence: Array,
    vectors: Array,
) -> tuple[Array, Array]:
    """Sum counts, ``preference * y`` and the upper triangle of ``confidence * yy'`` per key run."""
    starts = _run_starts(keys)
    factors = np.ascontiguousarray(vectors.T)
    triangle = (confidence * factor * factors[i:] for i, factor in enumerate(factors))
    terms = chain(counts, [preference * factors], triangle)
    return (
        keys[starts],
        np.vstack([np.add.reduceat(term, starts, axis=-1) for term in terms]).T,
    )


def solve_symmetric(upper: Array, targets: Array, ridges: Array) -> Array:
    """Solve ``(U + ridge * I) x = target`` for each row, given the upper triangle of ``U``.

    A zero target yields a zero solution, even if its matrix is singular.
    """
    size = targets.shape[1]
    rows, columns = np.triu_indices(size)
    packed_index = np.empty((size, size), dtype=int)
    packed_index[rows, columns] = packed_index[columns, rows] = np.arange(len(rows))
    is_nonzero = targets.any(axis=1)
    systems = upper[is_nonzero][:, packed_index] + ridges[
        is_nonzero, None, None
    ] * np.eye(size)
    solutions = np.zeros(targets.shape)
    solutions[is_nonzero] = np.linalg.solve(systems, targets[is_nonzero, :, None])[
        :, :, 0
    ]
    return solutions


def cone_cosines(unit_vectors: Array, axes: Array) -> tuple[Array, Array]:
    """Return each vector's cone and, per cone, an upper bound on its cosine with any member.

    A cone contains the vectors nearest to its axis. All of them lie beyond the hyperplane that
    bisects that axis and the query's nearest axis, so the angle to the hyperplane gives the bound.
    """
    similarities = unit_vectors @ axes.T
    nearest_cone = similarities.argmax(axis=1)
    axis_distances = np.sqrt(
        np.maximum(2 - 2 * axes[nearest_cone] @ axes.T, 0) + RELATIVE_TOLERANCE
    )
    sine = (similarities.max(axis=1, keepdims=True) - similarities) / axis_distances
    return nearest_cone, np.sqrt(np.maximum(1 - sine**2, 0)) + np.sqrt(
        RELATIVE_TOLERANCE
    )


class Shelf(NamedTuple):
    """A bounded index of candidate vectors, sorted by descending norm, duplicates in id order."""

    ids: Array
    vectors: Array
    norms: Array
    by_id: Array
    earlier_copies: Array

    @classmethod
    def of(cls, ids: Array, vectors: Array) -> "Shelf":
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, vectors[:, 0], -norms))
        ids, vectors, positions = ids[order], vectors[order], np.arange(len(ids))
        is_run_start = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
        duplicate_ranks = positions - np.maximum.accumulate(positions * is_run_start)
        return cls(ids, vectors, norms[order], np.argsort(ids), duplicate_ranks)

    def best(self, queries, min_scores, excluded_rows, excluded_ids, k, decimals):
        """Return ids and scores of each query's top ``k`` candidates; unused slots score ``-inf``.

        Candidates below the query's minimum score may be skipped. Candidate ``excluded_ids[i]``
        is never returned for query ``excluded_rows[i]``.
        """
        id_indices = np.searchsorted(self.ids, excluded_ids, sorter=self.by_id) % len(
            self.ids
        )
        is_present = self.ids[self.by_id[id_indices]] == excluded_ids
        excluded_rows = excluded_rows[is_present]
        excluded_positions = self.by_id[id_indices[is_present]]
        # Ties are broken by the smaller id, so among tied candidates a query needs only the first
        # k plus its number of exclusions. Queries with similar search depths are scanned together.
        required_counts = k + np.bincount(excluded_rows, minlength=len(queries))
        depths = 8 ** np.ceil(np.log2(required_counts) / 3).astype(int)
        group_keys = np.column_stack([depths, ~queries.any(axis=1)])
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        for depth, is_zero_query in np.unique(group_keys, axis=0):
            rows = np.flatnonzero((group_keys == (depth, is_zero_query)).all(axis=1))
            if is_zero_query:
                positions = np.sort(self.by_id[:depth])
            else:
                positions = np.flatnonzero(self.earlier_copies < depth)
            for start in range(0, len(rows), QUERY_TILE):
                tile = rows[start : start + QUERY_TILE]
                in_tile = np.isin(excluded_rows, tile)
                excluded_pairs = (
                    tile.searchsorted(excluded_rows[in_tile]) * len(self.ids)
                    + excluded_positions[in_tile]
                )
                ids[tile], scores[tile] = self._scan(
                    queries[tile],
                    min_scores[tile],
                    np.sort(excluded_pairs),
                    positions,
                    k,
                    decimals,
                )
        return ids, scores

    def _scan(self, queries, min_scores, excluded_pairs, positions, k, decimals):
        """Scan ``positions`` in order, stopping once norms are too small to affect any result.

        ``excluded_pairs`` is sorted and encodes each pair as ``query * len(self.ids) + position``.
        """
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        query_norms = np.linalg.norm(queries, axis=1)
        query_norms[query_norms == 0] = 1
        unit_queries = (queries / query_norms[:, None]).astype(np.float32)
        error_bound = 2 * (queries.shape[1] + 2) * np.finfo(np.float32).eps
        required_counts = k + np.bincount(
            excluded_pairs // len(self.ids), minlength=len(queries)
        )
        for tile in _iter_growing_tiles(positions):
            # Approximate scores only prefilter. They are float32, relative to the maximum possible.
            max_norm = self.norms[tile[0]] or 1.0
            tolerance = error_bound + rounding_step(decimals) / (query_norms * max_norm)
            thresholds = np.maximum(min_scores, scores[:, -1]) / (
                query_norms * max_norm
            )
            active = np.flatnonzero(thresholds - tolerance <= 1)
            if not len(active):
                break
            approx_scores = (
                unit_queries[active]
                @ (self.vectors[tile] / max_norm).astype(np.float32).T
            )
            thresholds = thresholds[active]
            unset = np.flatnonzero(
                np.isneginf(thresholds) & (required_counts[active] <= len(tile))
            )
            thresholds[unset] = np.sort(approx_scores[unset])[
                np.arange(len(unset)), -required_counts[active[unset]]
            ]
            thresholds = (
                (thresholds - tolerance[active]).clip(min=-2).astype(np.float32)
            )
            hit_rows = np.flatnonzero(approx_scores.max(axis=1) >= thresholds)
            flat_hits = np.flatnonzero(
                approx_scores[hit_rows] >= thresholds[hit_rows, None]
            )
            rows = active[hit_rows[flat_hits // len(tile)]]
            hits = tile[flat_hits % len(tile)]
            is_allowed = ~_isin_sorted(rows * len(self.ids) + hits, excluded_pairs)
            rows, hits = rows[is_allowed], hits[is_allowed]
            exact_scores = ordered_dot(queries[rows], self.vectors[hits], decimals)
            merge_top_k(ids, scores, rows, self.ids[hits], exact_scores)
        return ids, scores


def _iter_growing_tiles(positions: Array) -> Iterator[Array]:
    """Yield small tiles at first, while the top-k lists change quickly, and larger ones later."""
    start = 0
    while start < len(positions):
        width = min(max(start // 8, FIRST_CANDIDATE_TILE), LAST_CANDIDATE_TILE)
        yield positions[start : start + width]
        start += width


def rounding_step(decimals: int | None) -> float:
    """Return how far apart two scores can be and still tie after rounding."""
    return 0.0 if decimals is None else 10.0**-decimals


def _isin_sorted(keys: Array, sorted_keys: Array) -> Array:
    return np.searchsorted(sorted_keys, keys) < np.searchsorted(
        sorted_keys, keys, side="right"
    )


def ordered_dot(left: Array, right: Array, decimals: int | None) -> Array:
    """Compute row-wise dot products in a fixed summation order, so equal vectors always tie."""
    products = np.cumsum(left * right, axis=1)[:, -1]
    if decimals is not None:
        scale = 10.0**decimals
        products = (
            np.copysign(np.floor(np.abs(products) * scale + 0.5), products) / scale
        )
    return products + 0.0


def merge_top_k(
    ids: Array, scores: Array, rows: Array, new_ids: Array, new_scores: Array
) -> None:
    """Merge new matches into the sorted top-k lists of their ``rows``, in place."""
    k = ids.shape[1]
    updated_rows = np.unique(rows)
    rows = np.concatenate([np.repeat(updated_rows, k), rows])
    new_ids = np.concatenate([ids[updated_rows].ravel(), new_ids])
    new_scores = np.concatenate([scores[updated_rows].ravel(), new_scores])
    order = np.lexsort((new_ids, -new_scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
    ]
    ids[updated_rows], scores[updated_rows] = (
        new_ids[top_indices],
        new_scores[top_indices],
    )
