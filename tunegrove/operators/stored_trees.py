"""Tree models backed by a node table in MLlib's persistence format.

MLlib holds a model as several objects per node. It serialises them for every stage and deserialises
them in every task, which for millions of nodes takes far longer than training. This module saves a
model by copying its node table, and flattens each tree into arrays that are broadcast once.
"""

import json
import pickle
import time
from collections.abc import Sequence
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model, PipelineModel, classification
from pyspark.ml.linalg import DenseVector
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit

from tunegrove.operators.features import to_double_array
from tunegrove.operators.kernels import to_list_array
from tunegrove.operators.tree_arrays import CategoryMaps, FlatTree, to_feature_matrix
from tunegrove.session import create_small_table


def build_model_metadata(
    spark: SparkSession, class_name: str, uid: str, params: dict, **extra_metadata
) -> dict:
    """Build the metadata that MLlib saves with a model of type ``class_name``."""
    return {
        "class": f"org.apache.spark.ml.{class_name}",
        "timestamp": round(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": uid,
        "paramMap": params,
        "defaultParamMap": {},
        **extra_metadata,
    }


def write_metadata(spark: SparkSession, metadata: dict, path: str) -> None:
    create_small_table(spark, [(json.dumps(metadata),)], "value string").write.text(
        f"{path}/metadata"
    )


class StoredTrees:
    """A decision tree or random forest classifier saved at ``path``.

    Acts as a proxy for the MLlib model, which is loaded lazily for attributes not defined here.
    """

    def __init__(self, spark: SparkSession, path: str, metadata: dict):
        self._spark = spark
        self._path = path
        self._metadata = metadata
        self._kind = getattr(classification, metadata["class"].rpartition(".")[2])
        self._is_forest = self._kind is classification.RandomForestClassificationModel
        self.uid = metadata["uid"]

    def __getattr__(self, name: str):
        if name.startswith("_"):
            raise AttributeError(name)
        return getattr(self._model, name)

    @cached_property
    def _model(self) -> Model:
        return self._kind.load(self._path)

    @cached_property
    def saved_nodes(self) -> DataFrame:
        """The node table, with ``treeID`` and MLlib's saved node fields."""
        nodes = self._spark.read.parquet(f"{self._path}/data")
        if self._is_forest:
            return nodes.select("treeID", "nodeData.*")
        return nodes.withColumn("treeID", lit(0))

    @cached_property
    def _flat_trees(self) -> Broadcast:
        num_features = self._metadata["numFeatures"]
        num_classes = self._metadata["numClasses"]

        def flatten_tree(nodes: pa.Table) -> pa.Table:
            payload = pickle.dumps(
                tuple(FlatTree.of(nodes, num_features, num_classes)), 5
            )
            return pa.table({"tree": nodes["treeID"][:1], "packet": [payload]})

        node_cols = (
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "impurityStats",
            "split.*",
        )
        nodes_by_tree = self.saved_nodes.select(*node_cols).groupBy("treeID")
        pickled_trees = sorted(
            nodes_by_tree.applyInArrow(
                flatten_tree, "tree int, packet binary"
            ).collect()
        )
        return self._spark.sparkContext.broadcast(
            [pickle.loads(payload) for _, payload in pickled_trees]
        )

    def probability(
        self, features: Sequence[str], category_maps: CategoryMaps
    ) -> Column:
        """Predict class probabilities from the ``features`` columns, averaged over all trees."""
        trees = self._flat_trees
        num_features = len(features)

        @arrow_udf("array<double>")
        def predict_probabilities(batch: pa.Array) -> pa.Array:
            feature_matrix = to_feature_matrix(batch, num_features, category_maps)
            votes = sum(
                FlatTree(*tree).class_shares(feature_matrix) for tree in trees.value
            )
            return to_list_array(votes / sum(votes.T)[:, None])

        return predict_probabilities(to_double_array(features))

    @cached_property
    def featureImportances(self) -> DenseVector:
        """Each feature's gain, weighted by row count, normalized per tree and averaged over trees."""
        row_count = expr("aggregate(impurityStats, 0D, (a, b) -> a + b)")
        splits = self.saved_nodes.where("leftChild >= 0")
        gains = splits.select(
            "treeID", "split.featureIndex", (col("gain") * row_count).alias("gain")
        )
        # Sum as decimals so the result does not depend on aggregation order.
        total_gain = F.sum(col("gain").cast("decimal(38, 20)"))
        gain_sums = gains.groupBy("treeID", "featureIndex").agg(total_gain).collect()
        importances = np.zeros(self._metadata["numFeatures"])
        for _, tree_rows in groupby(sorted(gain_sums), key=itemgetter(0)):
            _, feature_indices, totals = zip(*tree_rows)
            importances[list(feature_indices)] += np.array(totals, np.float64) / float(
                sum(totals) or 1
            )
        return DenseVector(importances / (importances.sum() or 1))

    def save(self, path: str) -> None:
        write_metadata(self._spark, self._metadata, path)
        for table in ("data", "treesMetadata") if self._is_forest else ("data",):
            self._spark.read.parquet(f"{self._path}/{table}").write.parquet(
                f"{path}/{table}"
            )


def _stage_paths(path: str, uids: Sequence[str]) -> list[str]:
    get_stage_path = PipelineSharedReadWrite.getStagePath
    return [
        get_stage_path(uid, index, len(uids), f"{path}/stages")
        for index, uid in enumerate(uids)
    ]


class StoredPipeline(PipelineModel):
    """A pipeline whose last stage is a ``StoredTrees``. Saved as a standard ``PipelineModel``."""

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "StoredPipeline":
        """Load any saved pipeline whose last stage is a tree or forest classifier."""
        uids = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]["stageUids"]
        *transformer_paths, model_path = _stage_paths(path, uids)
        stages = [
            DefaultParamsReader.loadParamsInstance(stage_path, spark)
            for stage_path in transformer_paths
        ]
        tree_model = StoredTrees(
            spark, model_path, DefaultParamsReader.loadMetadata(model_path, spark)
        )
        return cls([*stages, tree_model])

    def write(self) -> MLWriter:
        return _PipelineWriter(self)


class _PipelineWriter(MLWriter):
    def __init__(self, model: StoredPipeline):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        uids = [stage.uid for stage in self.model.stages]
        metadata = build_model_metadata(
            spark, "PipelineModel", self.model.uid, {"stageUids": uids}
        )
        write_metadata(spark, metadata, path)
        for stage, stage_path in zip(self.model.stages, _stage_paths(path, uids)):
            stage.save(stage_path)
