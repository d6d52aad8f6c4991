"""Top-k search over partial score lists for one block of queries and one block of candidates."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tunegrove.llm.kernels.batches import Array

# Sentinel below any real score: masks self-matches and is the cutoff if candidates are too few.
MIN_SCORE = -(2**62)
# Number of partial scores that a task buffers per list.
MAX_BUFFERED_ENTRIES = 1 << 19

# Maps partial scores (list, query, candidate) and query cutoffs to a mask of pairs to score exactly.
Selector = Callable[[Array, Array], Array]


@dataclass(frozen=True)
class ScoreLists:
    """Top-``k`` search over vectors whose ``size`` dimensions are split into ``lists`` slices."""

    k: int
    lists: int
    size: int

    def nominate(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Phase 1: return each query's best matches among the top ``k`` entries of its lists."""
        return self._resolve(queries, candidates, self._heads)

    def settle(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Phases 2 and 3: return each query's best matches that score at least its cutoff."""
        return self._resolve(queries, candidates, self._within_reach)

    def _heads(self, partials: Array, _cutoffs: Array) -> Array:
        k = min(self.k, partials.shape[2])
        in_top_k = np.zeros(partials.shape[1:], bool)
        for indices in np.argpartition(partials, -k)[:, :, -k:]:
            np.put_along_axis(in_top_k, indices, True, axis=1)
        return in_top_k

    def _within_reach(self, partials: Array, cutoffs: Array) -> Array:
        """Return a mask of the candidates whose score upper bound meets the cutoff.

        Partial scores below the uniform threshold are bounded by that threshold minus one.
        """
        thresholds = -(-cutoffs // self.lists)
        return (
            np.where(partials >= thresholds, partials, thresholds - 1).sum(axis=0)
            >= cutoffs
        )

    def _resolve(
        self, queries: pa.Table, candidates: pa.Table, selector: Selector
    ) -> pa.Table:
        """Sum the partial scores of the selected candidates and keep the top ``k`` per query."""
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        vectors = self._matrix(candidates)
        results = [np.zeros((3, 0), np.int64)]
        batch_size = MAX_BUFFERED_ENTRIES // max(1, len(ids)) + 1
        for start in range(0, len(queries) if len(ids) else 0, batch_size):
            batch = queries.slice(start, batch_size)
            query_ids = batch["vec_id"].to_numpy()
            cutoffs = batch["cutoff"].to_numpy()
            partials = self._entries(self._matrix(batch), vectors)
            not_self = query_ids[:, None] != ids
            partials[:, ~not_self] = MIN_SCORE // self.lists
            rows, columns = np.nonzero(selector(partials, cutoffs[:, None]) & not_self)
            scores = partials[:, rows, columns].sum(axis=0)
            order = np.flatnonzero(scores >= cutoffs[rows])
            order = order[np.lexsort((-scores[order], rows[order]))]
            top_k = order[
                np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
                < self.k
            ]
            results.append([query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]])
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    def _matrix(self, table: pa.Table) -> Array:
        vectors = table["vector"].combine_chunks()
        matrix = np.zeros((len(vectors), self.size), np.int64)
        has_value = np.arange(self.size) < vectors.value_lengths().to_numpy()[:, None]
        matrix[has_value] = vectors.flatten()
        return matrix

    def _entries(self, queries: Array, vectors: Array) -> Array:
        """Compute partial dot products, using float64 (faster than int64) whenever it is exact."""
        bound = self.size * math.prod(
            int(np.abs(m).max(initial=0)) for m in (queries, vectors)
        )
        dtype = np.float64 if bound < 2**53 else np.int64
        slices = (
            np.array_split(m.astype(dtype), self.lists, axis=1)
            for m in (queries, vectors)
        )
        return np.array([left @ right.T for left, right in zip(*slices)], np.int64)
