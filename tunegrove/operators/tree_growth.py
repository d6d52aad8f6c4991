"""Train decision trees and random forests on large tables in few passes, regardless of node count.

The *upper nodes* of a tree are those with too many rows for one task. For each upper level, tasks
count classes by node and bin, and an aggregation by node merges these histograms and selects the
splits. The rows are then shuffled once by subtree root, and each bounded-size group trains its
entire subtree. This follows Panda, Herbach, Basu and Bayardo, "PLANET: Massively
Parallel Learning of Tree Ensembles with MapReduce" (2009). The result is a saved MLlib model.
"""

import json
import pickle
import threading
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from tunegrove.operators.features import to_double_array
from tunegrove.operators.kernels import Array
from tunegrove.operators.stored_trees import (
    StoredTrees,
    build_model_metadata,
    write_metadata,
)
from tunegrove.operators.tree_arrays import CategoryMaps, prune_tree, to_feature_matrix
from tunegrove.operators.tree_splits import (
    TRAINED_NODES_SCHEMA,
    Nodes,
    Rows,
    Splitter,
    pack_bins,
    compute_bin_thresholds,
    unpack_bins,
)
from tunegrove.session import create_small_table
from tunegrove.sources.scratch import materialize, scratch_path, scratch_scope

Batches = Iterator[pa.RecordBatch]
# Identifies a node as (tree index, path).
NodeKey = tuple[int, int]

PACKETS_SCHEMA = "no int, packet binary"
# Maximum number of rows for training a subtree in a single task.
SUBTREE_ROWS = 400_000
# Number of Arrow batches packed into one block of binned rows.
BLOCK_BATCHES = 8
# Minimum sample size for bin thresholds. As in MLlib, ``max_bins`` squared is used if larger.
MIN_SAMPLES = 10_000


class Grower:
    """Train tree models on a cached DataFrame of feature columns followed by a label column.

    Fits with the same binning share cached blocks. ``feature_metadata`` is the MLlib metadata the
    features would have if assembled into a vector.
    """

    def __init__(
        self,
        train_df: DataFrame,
        feature_metadata: dict,
        category_maps: CategoryMaps,
        rows: int,
        classes: int,
        num_tasks: int,
    ):
        attrs = feature_metadata.get("attrs", {})
        arities = {attr["idx"]: 2 for attr in attrs.get("binary", [])}
        for attr in attrs.get("nominal", []):
            arities[attr["idx"]] = attr.get("num_vals") or len(attr["vals"])
        self._categories = {
            feature: arity for feature, arity in arities.items() if arity > 1
        }
        self._table = train_df
        self._category_maps = category_maps
        self._size = feature_metadata["num_attrs"]
        self._rows = rows
        self._classes = classes
        self._tasks = num_tasks
        self._binned = {}
        self._lock = threading.Lock()

    def close(self) -> None:
        for _, blocks_df in self._binned.values():
            blocks_df.unpersist()

    def fit(self, estimator: Estimator) -> StoredTrees:
        """Train a model using the params of a decision tree or random forest classifier."""
        num_trees = _tree_count(estimator)
        bin_params = max_bins, seed = (
            estimator.getMaxBins(),
            estimator.getSeed() % 2**63,
        )
        if estimator.getImpurity().lower() not in estimator.supportedImpurities:
            raise ValueError(f"Unknown impurity {estimator.getImpurity()!r}")
        if not 0 <= estimator.getMaxDepth() <= 30:
            raise ValueError("A tree's depth lies between 0 and 30")
        if max_bins < max([2, *self._categories.values()]):
            raise ValueError(
                "There must be two bins at least, and one for each category"
            )
        with self._lock:
            if bin_params not in self._binned:
                self._binned[bin_params] = self._bin(*bin_params)
        thresholds, blocks_df = self._binned[bin_params]
        splitter = Splitter(
            thresholds,
            self._categories,
            self._classes,
            estimator.getImpurity().lower(),
            estimator.getMaxDepth(),
            max_bins,
            estimator.getMinInfoGain(),
            num_trees,
            seed,
        )
        max_subtree_rows = min(SUBTREE_ROWS, self._rows * num_trees // self._tasks)
        path = scratch_path(blocks_df.sparkSession)
        with scratch_scope(blocks_df.sparkSession):
            upper_nodes = _Crown(blocks_df, splitter)
            subtree_roots = upper_nodes.grow(
                max_subtree_rows, estimator.getMaxMemoryInMB()
            )
            nodes_df = _to_mllib_node_data(upper_nodes.with_subtrees(subtree_roots))
            return _save_model(nodes_df, estimator, self._size, self._classes, path)

    def cut(self, model: StoredTrees, estimator: Estimator) -> StoredTrees:
        """Prune ``model`` to match what ``fit(estimator)`` would return.

        The model's params must differ only by looser depth and gain limits. These limits determine
        whether a node is split but never how, so the training data is not read again.
        """
        limits = max_depth, _ = estimator.getMaxDepth(), estimator.getMinInfoGain()

        def prune_nodes(nodes: pa.Table) -> pa.Table:
            return prune_tree(nodes, *limits).select(nodes.column_names)

        # Node IDs are assigned breadth-first, so higher IDs exceed the depth limit.
        candidates_df = model.saved_nodes.where(col("id") < 2 ** (max_depth + 1))
        pruned_df = candidates_df.groupBy("treeID").applyInArrow(
            prune_nodes, candidates_df.schema.toNullable()
        )
        no_split = _split_fields(lit(-1), array().cast("array<double>"), lit(-1))
        for name, leaf_value in (("gain", lit(-1.0)), ("split", no_split)):
            value = when(col("leftChild") < 0, leaf_value).otherwise(col(name))
            pruned_df = pruned_df.withColumn(name, value)
        nodes_df = pruned_df.select(
            "treeID", struct(*pruned_df.drop("treeID").columns).alias("nodeData")
        )
        return _save_model(
            nodes_df,
            estimator,
            self._size,
            self._classes,
            scratch_path(nodes_df.sparkSession),
        )

    def _bin(self, max_bins: int, seed: int) -> tuple[dict[int, Array], DataFrame]:
        """Return the continuous features' thresholds and all rows as cached, binned blocks."""
        num_features = self._size
        num_classes = self._classes
        block_batches = BLOCK_BATCHES
        category_maps = self._category_maps
        fraction = min(1.0, max(max_bins**2, MIN_SAMPLES) / self._rows)
        *feature_cols, label_col = self._table.columns
        sampled = (
            self._table.sample(fraction, seed)
            .select(to_double_array(feature_cols))
            .toArrow()
        )
        sample = to_feature_matrix(
            sampled.column(0).combine_chunks(), num_features, category_maps
        )
        continuous = [
            feature
            for feature in range(num_features)
            if feature not in self._categories
        ]
        thresholds = {
            feature: compute_bin_thresholds(sample[feature], max_bins)
            for feature in continuous
        }

        def bin_batch(batch: pa.RecordBatch) -> tuple[Array, Array]:
            values = to_feature_matrix(batch.column(0), num_features, category_maps)
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            if not (
                np.isfinite(values).all() and np.isin(labels, range(num_classes)).all()
            ):
                raise ValueError(
                    f"Features must be finite, and labels from 0 to {num_classes - 1}"
                )
            for feature, edges in thresholds.items():
                values[feature] = edges.searchsorted(values[feature])
            bins = values.astype(np.min_scalar_type(max_bins))
            return bins, labels.astype(np.min_scalar_type(num_classes))

        def pack_blocks(batches: Batches) -> Batches:
            binned = map(bin_batch, batches)
            for block_idx, chunk in enumerate(
                iter(lambda: list(islice(binned, block_batches)), [])
            ):
                bins, labels = map(np.hstack, zip(*chunk))
                block = (
                    (TaskContext.get().partitionId(), block_idx),
                    pack_bins(bins),
                    labels,
                )
                yield pa.record_batch({"packet": [pickle.dumps(block, 5)]})

        input_df = self._table.select(
            to_double_array(feature_cols).alias("_values"), label_col
        )
        return thresholds, input_df.mapInArrow(pack_blocks, "packet binary").persist()


class _Crown:
    """The upper nodes of all trees in one fit, held on the driver."""

    def __init__(self, blocks_df: DataFrame, splitter: Splitter):
        self.blocks, self.splitter = blocks_df, splitter
        self.nodes: list[dict[int, Nodes]] = [{} for _ in range(splitter.trees)]

    def grow(self, most_rows: int, memory_mb: int) -> list[NodeKey]:
        """Split until no splittable node exceeds ``most_rows``; return those left, largest first."""
        splitter, subtree_sizes = self.splitter, {}
        nodes_per_pass = max(
            1, memory_mb * 2**20 // (8 * splitter.classes * sum(splitter.widths))
        )
        pending = [(tree, 1) for tree in range(splitter.trees)]
        while pending:
            node_keys = pending[:nodes_per_pass]
            pending = pending[nodes_per_pass:]
            for (tree, path), node in zip(
                node_keys, self._split(node_keys), strict=True
            ):
                self.nodes[tree][path] = node
                paths, counts = node.children()
                for child, child_counts in zip(paths.tolist(), counts):
                    self.nodes[tree][child] = splitter.leaves(
                        np.array([child]), child_counts[None]
                    )
                    if (
                        splitter.may_split(child, child_counts)
                        and child_counts.sum() > most_rows
                    ):
                        pending.append((tree, child))
                    elif splitter.may_split(child, child_counts):
                        subtree_sizes[tree, child] = child_counts.sum()
        return sorted(subtree_sizes, key=subtree_sizes.get, reverse=True)

    def _router(self, node_keys: Sequence[NodeKey]):
        """Build an executor-side function that yields each block's rows for the given nodes."""
        splitter = self.splitter
        index_by_key = {key: idx for idx, key in enumerate(node_keys)}
        ancestor_splits = {tree: {} for tree, _ in node_keys}
        for tree, path in node_keys:
            while path := path // 2:
                node = self.nodes[tree][path]
                ancestor_splits[tree][path] = node.features[0], node.left_bins[0]

        def route_rows(batches: Batches) -> Iterator[tuple[int, Rows]]:
            for payload in (
                payload for batch in batches for payload in batch["packet"]
            ):
                block_id, packed, labels = pickle.loads(payload.as_buffer())
                bins = unpack_bins(*packed)
                for tree, splits in ancestor_splits.items():
                    rows = Rows(bins, labels, splitter.bag(tree, block_id, len(labels)))
                    pending = [(1, np.flatnonzero(rows.weights))]
                    while pending:
                        path, row_idx = pending.pop()
                        if path in splits:
                            feature, left_bins = splits[path]
                            is_left = left_bins.take(bins[feature].take(row_idx))
                            pending.append((2 * path, row_idx.compress(is_left)))
                            pending.append((2 * path + 1, row_idx.compress(~is_left)))
                        elif len(row_idx) and (tree, path) in index_by_key:
                            yield index_by_key[tree, path], rows.take(row_idx)

        return route_rows

    def _split(self, node_keys: Sequence[NodeKey]) -> list[Nodes]:
        """Find the best split for each of the given upper nodes in one pass over the data."""
        splitter = self.splitter
        route_rows = self._router(node_keys)
        num_classes = splitter.classes
        offsets = np.r_[0, np.cumsum(splitter.widths)]
        feature_subsets = [
            np.flatnonzero(splitter.offered(t, np.array([p]))).tolist()
            for t, p in node_keys
        ]

        def build_histograms(batches: Batches) -> Batches:
            sums = np.zeros((len(node_keys), offsets[-1] * num_classes))
            for node_idx, rows in route_rows(batches):
                weights = rows.weights.astype(np.float64)
                totals = np.bincount(rows.labels, weights, num_classes)
                for feature in feature_subsets[node_idx]:
                    if splitter.widths[feature] == 2:
                        row_idx = np.flatnonzero(rows.bins[feature] > 0)
                        ones = np.bincount(
                            rows.labels.take(row_idx),
                            weights.take(row_idx),
                            num_classes,
                        )
                        hist = np.concatenate([totals - ones, ones])
                    else:
                        flat_idx = (
                            rows.bins[feature] * np.intp(num_classes) + rows.labels
                        )
                        hist = np.bincount(flat_idx, weights)
                    start = offsets[feature] * num_classes
                    sums[node_idx, start : start + len(hist)] += hist
            for node_idx, row_idx in enumerate(sums):
                # ``row_idx`` is reused here for the node's flattened histograms.
                yield pa.record_batch(
                    {
                        "no": pa.array([node_idx], pa.int32()),
                        "packet": [row_idx.tobytes()],
                    }
                )

        def find_best_split(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            node_idx = key[0].as_py()
            partials = (
                np.frombuffer(part.as_py())
                for batch in batches
                for part in batch["packet"]
            )
            by_feature = np.split(sum(partials).reshape(-1, num_classes), offsets[1:-1])
            paths = np.array([node_keys[node_idx][1]])
            counts = by_feature[feature_subsets[node_idx][0]].sum(axis=0)[None]
            histograms = [
                (feature, cells, by_feature[feature][cells].T)
                for feature in (
                    feature_subsets[node_idx]
                    if splitter.may_split(paths, counts)[0]
                    else []
                )
                if len(cells := np.flatnonzero(by_feature[feature].any(axis=1))) > 1
            ]
            payload = pickle.dumps(tuple(splitter.choose(paths, counts, histograms)))
            yield pa.record_batch(
                {"no": pa.array([node_idx], pa.int32()), "packet": [payload]}
            )

        splits_df = (
            self.blocks.mapInArrow(build_histograms, PACKETS_SCHEMA)
            .groupBy("no")
            .applyInArrow(find_best_split, PACKETS_SCHEMA)
        )
        return [
            Nodes(*pickle.loads(payload)) for _, payload in sorted(splits_df.collect())
        ]

    def with_subtrees(self, node_keys: Sequence[NodeKey]) -> DataFrame:
        """Train a subtree at each given node; return the full trees as ``TRAINED_NODES_SCHEMA``."""
        spark = self.blocks.sparkSession
        splitter = self.splitter
        route_rows = self._router(node_keys)

        def pack_node_rows(batches: Batches) -> Batches:
            for node_idx, rows in route_rows(batches):
                payload = pickle.dumps(
                    (pack_bins(rows.bins), rows.labels, rows.weights), 5
                )
                yield pa.record_batch(
                    {"no": pa.array([node_idx], pa.int32()), "packet": [payload]}
                )

        def train_subtree(group: pa.Table) -> pa.Table:
            tree, path = node_keys[group["no"][0].as_py()]
            parts = (pickle.loads(payload.as_buffer()) for payload in group["packet"])
            packed, *labels_and_weights = zip(*parts)
            rows = Rows(
                np.hstack([unpack_bins(*bins) for bins in packed]),
                *map(np.hstack, labels_and_weights),
            )
            nodes = splitter.table(tree, splitter.subtree(tree, path, rows))
            nodes = nodes.append_column("is_top", pa.array(np.arange(len(nodes)) == 0))
            # A subtree root that remains a leaf is emitted with the upper nodes.
            return nodes if len(nodes) > 1 else nodes.slice(0, 0)

        subtree_roots = []
        if node_keys:
            partitioned_df = self.blocks.mapInArrow(
                pack_node_rows, PACKETS_SCHEMA
            ).repartitionById(len(node_keys), "no")
            schema = f"{TRAINED_NODES_SCHEMA}, is_top boolean"
            subtrees_df = materialize(
                partitioned_df.groupBy("no").applyInArrow(train_subtree, schema)
            )
            subtree_roots = subtrees_df.where("is_top").select("tree", "path").collect()
        upper_tables = [
            splitter.table(
                tree,
                map(nodes.get, sorted(nodes)),
                [p for t, p in subtree_roots if t == tree],
            )
            for tree, nodes in enumerate(self.nodes)
        ]
        upper_df = spark.createDataFrame(
            pa.concat_tables(upper_tables).combine_chunks(), TRAINED_NODES_SCHEMA
        )
        return (
            upper_df.unionByName(subtrees_df.drop("is_top"))
            if subtree_roots
            else upper_df
        )


def _tree_count(estimator: Estimator) -> int:
    return estimator.getNumTrees() if estimator.hasParam("numTrees") else 1


def _split_fields(feature: Column, test: Column, categories: Column) -> Column:
    return struct(
        feature.cast("int").alias("featureIndex"),
        test.alias("leftCategoriesOrThreshold"),
        categories.cast("int").alias("numCategories"),
    )


def _to_mllib_node_data(nodes_df: DataFrame) -> DataFrame:
    """Convert ``TRAINED_NODES_SCHEMA`` to MLlib's ``treeID, nodeData``, numbering parents first."""
    window = Window.partitionBy("tree").orderBy("path")
    is_split = col("feature") >= 0
    right_child = (2 * count_if(is_split).over(window)).cast("int")
    node = struct(
        (row_number().over(window) - 1).alias("id"),
        "prediction",
        "impurity",
        col("counts").alias("impurityStats"),
        expr("bigint(aggregate(counts, 0D, (a, b) -> a + b))").alias("rawCount"),
        "gain",
        when(is_split, right_child - 1).otherwise(-1).alias("leftChild"),
        when(is_split, right_child).otherwise(-1).alias("rightChild"),
        _split_fields(col("feature"), col("test"), col("categories")).alias("split"),
    )
    return nodes_df.select(
        col("tree").cast("int").alias("treeID"), node.alias("nodeData")
    )


def _save_model(
    nodes_df: DataFrame, estimator: Estimator, size: int, classes: int, path: str
) -> StoredTrees:
    """Save ``treeID, nodeData`` rows as the ``estimator``'s MLlib model with ``size`` features."""
    spark = nodes_df.sparkSession
    num_trees = _tree_count(estimator)
    params = {param.name: value for param, value in estimator.extractParamMap().items()}

    def build_metadata(model_cls: type, model_params: dict) -> dict:
        return build_model_metadata(
            spark,
            f"classification.{model_cls.__name__}",
            estimator.uid,
            model_params,
            numFeatures=size,
            numClasses=classes,
            numTrees=num_trees,
        )

    model_cls = DecisionTreeClassificationModel
    if estimator.hasParam("numTrees"):
        tree_params = {
            name: params[name]
            for name in params
            if hasattr(DecisionTreeClassifier, name)
        }
        tree_rows = [
            (tree, json.dumps(build_metadata(model_cls, tree_params)), 1.0)
            for tree in range(num_trees)
        ]
        trees_df = create_small_table(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        trees_df.write.parquet(f"{path}/treesMetadata")
        model_cls = RandomForestClassificationModel
    else:
        nodes_df = nodes_df.select("nodeData.*")
    nodes_df.write.parquet(f"{path}/data")
    write_metadata(spark, metadata := build_metadata(model_cls, params), path)
    return StoredTrees(spark, path, metadata)
