"""Flat array representation of a decision tree for vectorized batch prediction.

The module is pickled by value, so the package does not need to be installed on executors.
"""

import sys
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tunegrove.operators.kernels import Array, to_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Value-to-index mapping for each categorical feature.
CategoryMaps = Mapping[int, Mapping[float, int]]


def to_feature_matrix(
    rows: pa.ListArray, num_features: int, category_maps: CategoryMaps
) -> Array:
    """One line of doubles for each feature. An unseen category gets the first free index.

    A row's features come as one list, which Spark hands over faster than so many columns.
    """
    matrix = (
        rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features).T.copy()
    )
    for feature, mapping in category_maps.items():
        known, codes = np.array(sorted(mapping.items())).T
        indices = known.searchsorted(matrix[feature]).clip(max=len(known) - 1)
        matrix[feature] = np.where(
            known[indices] == matrix[feature], codes[indices], len(known)
        )
    return matrix


def prune_tree(nodes: pa.Table, max_depth: int, min_info_gain: float) -> pa.Table:
    """Prune a saved tree to stricter depth and gain limits and renumber its nodes in order.

    As in training, a split is collapsed if all of its leaves predict the same class.
    """
    order = nodes["id"].to_numpy().argsort()
    columns = "leftChild", "rightChild", "gain", "prediction"
    left, right, gains, labels = (nodes[name].to_numpy()[order] for name in columns)
    current = np.array([0])
    levels = []
    is_split = np.zeros(len(order), bool)
    for _ in range(max_depth):
        levels.append(
            parents := current[(left[current] >= 0) & (gains[current] >= min_info_gain)]
        )
        current = np.r_[left[parents], right[parents]]
    for parents in reversed(levels):
        lefts, rights = left[parents], right[parents]
        is_split[parents] = (
            is_split[lefts] | is_split[rights] | (labels[lefts] != labels[rights])
        )
    retained = np.sort(np.r_[0, left[is_split], right[is_split]])
    nodes = nodes.take(order[retained]).drop_columns(["id", "leftChild", "rightChild"])
    for name, children in (("leftChild", left), ("rightChild", right)):
        child_ids = np.where(
            is_split[retained], retained.searchsorted(children[retained]), -1
        )
        nodes = nodes.append_column(name, pa.array(child_ids, pa.int32()))
    return nodes.append_column("id", pa.array(np.arange(len(retained)), pa.int32()))


class FlatTree(NamedTuple):
    """A decision tree stored as arrays of each node's feature, test and two children.

    The root is node 0, and leaves have feature -1. An entry in ``tests`` is a threshold, a row
    index into ``goes_left`` for a categorical (``is_unordered``) feature, or a row index into
    ``shares`` (class probabilities) for a leaf. The last column of ``goes_left`` handles unseen
    categories.
    """

    features: Array
    tests: Array
    children: Array
    is_unordered: Array
    goes_left: Array
    shares: Array

    @classmethod
    def of(cls, nodes: pa.Table, num_features: int, num_classes: int) -> "FlatTree":
        """Build a flat tree from the nodes of one tree saved in MLlib's format."""
        order = nodes["id"].to_numpy().argsort()
        columns = "featureIndex", "numCategories", "leftChild", "rightChild"
        features, arities, left, right = (
            nodes[name].to_numpy()[order] for name in columns
        )
        is_leaf, tests = left < 0, np.zeros(len(order))
        is_categorical = ~is_leaf & (arities >= 0)
        is_continuous = ~is_leaf & (arities < 0)

        def select_lists(name: str, mask: Array) -> pa.ListArray:
            return nodes[name].take(order[mask]).combine_chunks()

        tests[is_continuous] = select_lists(
            "leftCategoriesOrThreshold", is_continuous
        ).flatten()
        left_sets = select_lists("leftCategoriesOrThreshold", is_categorical)
        arities = arities[is_categorical]
        # As in MLlib, unseen categories go to the child with more categories.
        is_left_larger = left_sets.value_lengths().to_numpy() > arities // 2
        is_unseen = np.arange(arities.max(initial=0) + 1) >= arities[:, None]
        goes_left = is_unseen & is_left_larger[:, None]
        left_categories = left_sets.flatten().to_numpy().astype(np.intp)
        goes_left[left_sets.value_parent_indices().to_numpy(), left_categories] = True
        tests[is_categorical] = np.arange(len(arities))

        counts = to_matrix(select_lists("impurityStats", is_leaf), num_classes)
        totals = counts.sum(axis=1, keepdims=True)
        probs = counts / np.where(totals > 0, totals, 1)
        _, unique_idx, tests[is_leaf] = np.unique(
            probs.view(f"V{8 * num_classes}").ravel(), True, True
        )
        return cls(
            np.where(is_leaf, -1, features).astype(np.min_scalar_type(-num_features)),
            tests,
            np.column_stack([left, right]).ravel(),
            np.isin(np.arange(num_features), features[is_categorical]),
            goes_left,
            probs[unique_idx],
        )

    def class_shares(self, feature_matrix: Array) -> Array:
        """Predict class probabilities for each sample in a ``to_feature_matrix`` result."""
        num_rows = feature_matrix.shape[1]
        width = self.goes_left.shape[1]
        rows, nodes, leaves = (
            np.arange(num_rows),
            np.zeros(num_rows, np.intp),
            np.zeros(num_rows, np.intp),
        )
        while len(rows):
            features, tests = self.features.take(nodes).astype(
                np.intp
            ), self.tests.take(nodes)
            if len(at_leaf := np.flatnonzero(features < 0)):
                leaves[rows[at_leaf]], active = tests[at_leaf], np.flatnonzero(
                    features >= 0
                )
                rows, nodes, features, tests = (
                    x.take(active) for x in (rows, nodes, features, tests)
                )
            values = feature_matrix.take(features * num_rows + rows)
            is_left = values <= tests
            if len(cat_idx := np.flatnonzero(self.is_unordered.take(features))):
                codes = np.where(
                    values[cat_idx] >= 0, values[cat_idx].clip(max=width - 1), width - 1
                )
                is_left[cat_idx] = self.goes_left.take(
                    (tests[cat_idx] * width + codes).astype(np.intp)
                )
            nodes = self.children.take(2 * nodes + ~is_left).astype(np.intp)
        return self.shares.take(leaves, axis=0)
