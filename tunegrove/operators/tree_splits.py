"""Executor-side tree training: feature binning, class histograms and split selection.

Splitting follows the rules of MLlib's classifiers. A node is identified by its tree and its *path*:
the root has path 1, and path n has children 2n and 2n + 1.

The module is pickled by value, so the package does not need to be installed on executors.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tunegrove.operators.kernels import Array, to_list_array

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAINED_NODES_SCHEMA = (
    "tree bigint, path bigint, prediction double, impurity double, counts array<double>, "
    "gain double, feature bigint, test array<double>, categories bigint"
)
# Gain differences below this tolerance are treated as floating-point error.
GAIN_TOLERANCE = 1e-13
# Rows that have reached a leaf are only dropped once they exceed this fraction of the rows.
SETTLED_FRACTION = 0.3


def compute_bin_thresholds(values: Array, max_bins: int) -> Array:
    """Return midpoints between adjacent values that form up to ``max_bins`` quantile bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    cum_counts = counts.cumsum().tolist()
    threshold_idx = []
    target = stride = len(values) / max_bins
    for i in range(len(midpoints)):
        if abs(cum_counts[i] - target) < abs(cum_counts[i + 1] - target):
            threshold_idx.append(i)
            target += stride
    return midpoints[threshold_idx]


def pack_bins(bins: Array) -> tuple[Array, Array, Array]:
    """Compress a bin matrix by bit-packing the features that contain only 0 and 1."""
    is_binary = bins.max(axis=1, initial=0) <= 1
    return is_binary, np.packbits(bins[is_binary] > 0, axis=1), bins[~is_binary]


def unpack_bins(is_binary: Array, bits: Array, nonbinary: Array) -> Array:
    bins = np.empty((len(is_binary), nonbinary.shape[1]), nonbinary.dtype)
    bins[is_binary], bins[~is_binary] = (
        np.unpackbits(bits, axis=1, count=nonbinary.shape[1]),
        nonbinary,
    )
    return bins


class Rows(NamedTuple):
    """Binned training rows. ``bins`` has shape (features, rows)."""

    bins: Array
    labels: Array
    weights: Array

    def take(self, indices: Array) -> "Rows":
        return Rows(*(values.take(indices, axis=-1) for values in self))


class Nodes(NamedTuple):
    """A batch of nodes from one tree, with their class ``counts``. Unsplit nodes have zero gain."""

    paths: Array
    counts: Array
    gains: Array
    features: Array
    left_counts: Array
    left_bins: Array

    def children(self) -> tuple[Array, Array]:
        """Return the paths and class counts of the child nodes."""
        is_split = self.gains > 0
        counts = np.stack([self.left_counts, self.counts - self.left_counts], axis=1)[
            is_split
        ]
        paths = 2 * self.paths[is_split, None] + [0, 1]
        return paths.ravel(), counts.reshape(-1, self.counts.shape[1])


@dataclass(frozen=True)
class Splitter:
    """Split selection for one fit.

    Each feature has either thresholds in ``cuts`` or a category count in ``categories``.
    """

    cuts: Mapping[int, Array]
    categories: Mapping[int, int]
    classes: int
    impurity: str
    max_depth: int
    max_bins: int
    min_info_gain: float
    trees: int
    seed: int

    @cached_property
    def widths(self) -> list[int]:
        """The number of bins for each feature."""
        num_bins = {
            feature: len(edges) + 1 for feature, edges in self.cuts.items()
        } | self.categories
        return [num_bins[feature] for feature in range(len(num_bins))]

    def bag(self, tree: int, block_id: Sequence[int], num_rows: int) -> Array:
        """Return a tree's bootstrap weights for a block's rows, or all ones for a single tree."""
        if self.trees == 1:
            return np.ones(num_rows, np.uint8)
        return (
            np.random.default_rng([self.seed, 1, tree, *block_id])
            .poisson(1, num_rows)
            .astype(np.uint8)
        )

    def offered(self, tree: int, paths: Array) -> Array:
        """Return each node's candidate feature mask. Forests sample sqrt(n) of the n features."""
        num_features = len(self.widths)
        if self.trees == 1:
            return np.ones((len(paths), num_features), bool)
        salts = np.random.SeedSequence([self.seed, 2, tree]).generate_state(
            num_features, np.uint64
        )
        hashes = paths.astype(np.uint64)[:, None] + salts
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ (hashes >> 30)) * np.uint64(factor)
        return hashes.argsort(axis=1).argsort(axis=1) < math.ceil(
            math.sqrt(num_features)
        )

    def may_split(self, paths: Array, counts: Array) -> Array:
        return (paths < 2**self.max_depth) & (np.count_nonzero(counts, axis=-1) > 1)

    def leaves(self, paths: Array, counts: Array) -> Nodes:
        left_bins = np.zeros((len(paths), max(self.widths)), bool)
        gains = np.zeros(len(paths))
        features = np.zeros(len(paths), np.int64)
        return Nodes(paths, counts, gains, features, np.zeros(counts.shape), left_bins)

    def _disorder(self, counts: Array) -> Array:
        """Return the impurity weighted by row count for each column of class counts."""
        totals = counts.sum(axis=0).clip(min=1)
        if self.impurity == "gini":
            return totals - (counts * counts).sum(axis=0) / totals
        return totals * np.log2(totals) - (counts * np.log2(counts.clip(min=1))).sum(
            axis=0
        )

    def choose(self, paths: Array, counts: Array, histograms: Iterable[tuple]) -> Nodes:
        """Find each node's best split, breaking ties by earliest feature and then earliest bin.

        Each histogram holds a feature, its non-empty cells (``node * num_bins + bin``) in ascending
        order, and their class counts. Low-cardinality categorical features are searched over all
        subsets; for high-cardinality ones, categories are ordered by impurity.
        """
        best = self.leaves(paths, counts)
        totals = np.ascontiguousarray(counts.T)
        sizes = counts.sum(axis=1)
        parent_impurity = self._disorder(totals)
        for feature, cells, hist in histograms:
            num_bins, subsets = self.widths[feature], None
            nodes, bins = np.divmod(cells, num_bins)
            is_first = np.diff(nodes, prepend=-1) > 0
            unique_nodes = nodes[is_first]
            starts = np.flatnonzero(is_first)
            groups = is_first.cumsum() - 1
            if (
                feature in self.categories
                and 2 ** (num_bins - 1) <= self.max_bins // 2 + 1
            ):
                subsets = (
                    np.arange(1, 2 ** (num_bins - 1))[:, None] >> np.arange(num_bins)
                ) & 1
                dense = np.zeros((self.classes, len(unique_nodes), num_bins))
                dense[:, groups, bins] = hist
                left = (dense @ subsets.T).reshape(self.classes, -1)
                groups, bins = np.divmod(np.arange(left.shape[1]), len(subsets))
                nodes = unique_nodes[groups]
                starts = np.flatnonzero(bins == 0)
            else:
                if feature in self.categories:
                    bin_impurity = (self._disorder(hist) / hist.sum(axis=0)).round(12)
                    order = np.lexsort(
                        (bin_impurity if self.classes > 2 else hist[1], nodes)
                    )
                    bins, hist = bins[order], hist[:, order]
                hist[:, starts[1:]] -= totals[:, unique_nodes[:-1]]
                left = hist.cumsum(axis=1)
            child_impurity = self._disorder(left) + self._disorder(
                totals.take(nodes, axis=1) - left
            )
            gains = (parent_impurity[nodes] - child_impurity) / sizes[nodes]
            left_sizes = left.sum(axis=0)
            gains[
                (left_sizes == 0)
                | (left_sizes == sizes[nodes])
                | (gains < self.min_info_gain)
            ] = 0
            max_idx = np.flatnonzero(
                gains >= np.maximum.reduceat(gains, starts)[groups] - GAIN_TOLERANCE
            )
            max_idx = max_idx[np.searchsorted(max_idx, starts)]
            is_better = gains[max_idx] > best.gains[unique_nodes] + GAIN_TOLERANCE
            improved = unique_nodes[is_better]
            split_idx = max_idx[is_better]
            best.gains[improved], best.features[improved] = gains[split_idx], feature
            best.left_counts[improved], best.left_bins[improved] = (
                left[:, split_idx].T,
                False,
            )
            if subsets is not None:
                best.left_bins[improved, :num_bins] = subsets[bins[split_idx]]
            elif feature in self.categories:
                is_left = is_better[groups] & (
                    np.arange(len(groups)) <= max_idx[groups]
                )
                best.left_bins[nodes[is_left], bins[is_left]] = True
            else:
                best.left_bins[improved, :num_bins] = (
                    np.arange(num_bins) <= bins[split_idx, None]
                )
        return best

    def _histograms(
        self, rows: Rows, nodes: Array, feature_mask: Array, counts: Array
    ) -> Iterator:
        """Yield histograms for the candidate features, ignoring rows whose node is out of range.

        Only minority rows (those outside their node's majority class) are counted by class. The
        best threshold never lies between two pure bins of the same class (Fayyad and Irani, 1992),
        so each run of ordered bins without minority rows is merged into its last cell.
        """
        num_classes = self.classes
        majority_class = counts.argmax(axis=1)
        labels = rows.labels.astype(np.intp)
        weights = rows.weights.astype(np.float64)
        minority_idx = np.flatnonzero(
            (nodes < len(counts)) & (labels != majority_class.take(nodes, mode="clip"))
        )
        minority_nodes = nodes.take(minority_idx)
        for feature in np.flatnonzero(
            rows.bins.min(axis=1) < rows.bins.max(axis=1)
        ).tolist():
            num_bins = self.widths[feature]
            bins = rows.bins[feature]
            is_candidate = feature_mask[:, feature]
            if num_bins == 2 and feature not in self.categories:
                # Indicator features are mostly zero, so counting only the nonzero rows is faster.
                row_idx = np.flatnonzero(bins > 0)
                flat_idx = nodes.take(row_idx) * num_classes + labels.take(row_idx)
                ones = np.bincount(flat_idx, weights.take(row_idx), counts.size)[
                    : counts.size
                ]
                ones = ones.reshape(counts.shape)
                if len(
                    active := np.flatnonzero(
                        is_candidate & (ones @ np.ones(num_classes) > 0)
                    )
                ):
                    hist = np.stack(
                        [(counts[active] - ones[active]).T, ones[active].T], axis=2
                    )
                    yield feature, (2 * active[:, None] + [0, 1]).ravel(), hist.reshape(
                        num_classes, -1
                    )
                continue
            if not len(active := np.flatnonzero(is_candidate)):
                continue
            offsets = np.full(len(counts) + 1, size := len(active) * num_bins)
            offsets[active] = np.arange(0, size, num_bins)
            keys = offsets.take(nodes, mode="clip")
            keys += bins
            totals = np.bincount(keys, weights, size)[:size]
            cells = np.flatnonzero(totals > 0)
            row_idx = minority_idx.compress(is_candidate.take(minority_nodes))
            totals = totals.take(cells)
            keys = keys.take(row_idx)
            if feature not in self.categories:
                has_minority = np.zeros(size, bool)
                has_minority[keys] = True
                is_mixed = has_minority.take(cells)
                is_end = is_mixed[:-1] | is_mixed[1:] | (np.diff(cells // num_bins) > 0)
                ends = np.append(np.flatnonzero(is_end), len(cells) - 1)
                cells = cells.take(ends)
                totals = np.diff(totals.cumsum().take(ends), prepend=0)
            cell_idx = np.empty(size, np.int32)
            num_cells = len(cells)
            cell_idx[cells] = np.arange(num_cells)
            flat_idx = labels.take(row_idx) * num_cells + cell_idx.take(keys)
            hist = np.bincount(flat_idx, weights.take(row_idx), num_classes * num_cells)
            hist = hist.astype(np.float64, copy=False).reshape(num_classes, -1)
            cell_nodes = active.take(ranks := cells // num_bins)
            hist[majority_class.take(cell_nodes), np.arange(num_cells)] = (
                totals - hist.sum(axis=0)
            )
            yield feature, cells + (cell_nodes - ranks) * num_bins, hist

    def subtree(self, tree: int, path: int, rows: Rows) -> Iterator[Nodes]:
        """Train the subtree at ``path`` on all rows that reach it, yielding one level at a time."""
        paths = np.array([path])
        counts = np.bincount(rows.labels, rows.weights, self.classes)[None]
        nodes = np.zeros(len(rows.labels), np.intp)
        while (is_splittable := self.may_split(paths, counts)).any():
            is_active = np.append(is_splittable, False).take(nodes, mode="clip")
            if np.count_nonzero(~is_active) > SETTLED_FRACTION * len(nodes):
                rows = rows.take(np.flatnonzero(is_active))
                nodes = nodes.compress(is_active)
            feature_mask = self.offered(tree, paths) & is_splittable[:, None]
            level = self.choose(
                paths, counts, self._histograms(rows, nodes, feature_mask, counts)
            )
            yield level
            paths, counts = level.children()
            offsets = (level.features * len(nodes)).take(nodes, mode="clip")
            bins = rows.bins.take(offsets + np.arange(len(nodes)))
            is_left = level.left_bins.take(
                nodes * level.left_bins.shape[1] + bins, mode="clip"
            )
            left_child = np.where(
                level.gains > 0, paths.searchsorted(2 * level.paths), len(paths)
            )
            nodes = (
                np.append(left_child, len(paths)).take(nodes, mode="clip") + ~is_left
            )
        yield self.leaves(paths, counts)

    def table(
        self, tree: int, levels: Iterable[Nodes], subtree_roots: Sequence[int] = ()
    ) -> pa.Table:
        """Convert nodes sorted by path to a ``TRAINED_NODES_SCHEMA`` table.

        Splits whose leaves all predict the same class are collapsed. Paths in ``subtree_roots``
        count as splits but are omitted because they are emitted with their subtrees.
        """
        nodes = Nodes(*map(np.concatenate, zip(*levels)))
        paths = nodes.paths
        labels = nodes.counts.argmax(axis=1)
        depths = np.frexp(paths)[1]
        is_split = np.isin(paths, subtree_roots)
        for depth in np.unique(depths)[::-1]:
            parents = np.flatnonzero((depths == depth) & (nodes.gains > 0))
            left = paths.searchsorted(2 * paths[parents])
            labels_differ = labels[left] != labels[left + 1]
            is_split[parents] = is_split[left] | is_split[left + 1] | labels_differ
        retained = np.r_[True, is_split[paths.searchsorted(paths[1:] // 2)]] & ~np.isin(
            paths, subtree_roots
        )
        nodes, is_split = (
            Nodes(*(values[retained] for values in nodes)),
            is_split[retained],
        )
        features = np.where(is_split, nodes.features, -1)

        def get_split_values(feature: int, left_bins: Array) -> list[float]:
            if feature in self.cuts:
                return [self.cuts[feature][np.count_nonzero(left_bins) - 1]]
            return np.flatnonzero(left_bins).tolist() if feature >= 0 else []

        split_values = list(map(get_split_values, features.tolist(), nodes.left_bins))
        return pa.table(
            {
                "tree": np.full(len(features), tree),
                "path": nodes.paths,
                "prediction": labels[retained].astype(np.float64),
                "impurity": self._disorder(nodes.counts.T)
                / nodes.counts.sum(axis=1).clip(min=1),
                "counts": to_list_array(nodes.counts),
                "gain": np.where(is_split, nodes.gains, -1),
                "feature": features,
                "test": pa.array(split_values, pa.list_(pa.float64())),
                "categories": pa.array(
                    [self.categories.get(f, -1) for f in features], pa.int64()
                ),
            }
        )
