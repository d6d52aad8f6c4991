"""Train, apply and inspect decision trees and random forests.

A fitted model is a ``PipelineModel`` that reads named feature columns, and once saved it can be
loaded and applied without this package. Small training sets are fitted with MLlib. The number of
passes MLlib makes over the data grows with the node count, so large sets use ``tree_growth``, which
applies the same split rules and stores the nodes in a table (``stored_trees``).
"""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from operator import attrgetter

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tunegrove.functions.chance import DEFAULT_SEED
from tunegrove.functions.vectors import has_no_nulls
from tunegrove.operators.features import (
    all_not_null,
    to_double_array,
    build_vector_assembler,
    build_indexer_fit_rows,
    build_vector_indexer,
)
from tunegrove.operators.stored_trees import StoredPipeline, StoredTrees
from tunegrove.operators.tree_arrays import CategoryMaps
from tunegrove.operators.tree_growth import Grower
from tunegrove.session import create_small_table, task_count
from tunegrove.sources.scratch import checkpoint_folder, scratch_path

MAX_MEMORY_MB = 256
# Maximum number of training rows for which MLlib fits the trees.
MLLIB_ROWS = 100_000
NODES_SCHEMA = (
    "node_id int, depth int, feature string, threshold double, rows bigint, "
    "class_counts array<bigint>, prediction double, impurity double, gain double"
)


@dataclass(frozen=True)
class Examples:
    """A labelled dataset with a unique ``key`` column. Labels are used without reindexing.

    ``size`` is the approximate row count and determines the number of tasks per fit. With
    ``categorical``, low-cardinality features are treated as unordered categories.
    """

    rows: DataFrame
    size: int
    key: str
    features: Sequence[str]
    label: str
    classes: range
    categorical: bool = False

    def where(self, condition: Column) -> "Examples":
        return replace(self, rows=self.rows.where(condition))

    def tasks(self, fits: int) -> int:
        """Return the task count per fit. Each task emits stats for all nodes, so fewer cost less."""
        return task_count(
            self.rows.sparkSession,
            self.size,
            fewest_rows=5_000,
            most_rows=2_000_000,
            actions=fits,
        )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a decision tree, or for a random forest if ``num_trees`` is set.

    Each task aggregates statistics for as many nodes as fit in ``max_memory_mb``, so a higher
    limit means fewer passes over the data.
    """

    impurity: str = "gini"
    max_depth: int = 5
    max_bins: int = 32
    min_info_gain: float = 0.0
    num_trees: int | None = None
    max_memory_mb: int = MAX_MEMORY_MB

    @property
    def effort(self) -> tuple:
        """Sort key that orders settings by expected training time."""
        return self.max_depth, self.num_trees or 1, self.max_bins, -self.min_info_gain

    def covers(self, other: "TreeSettings") -> bool:
        """Return whether ``other`` produces the same trees or pruned versions of them."""
        return (
            0 <= other.max_depth <= self.max_depth
            and other.min_info_gain >= self.min_info_gain
            and replace(
                other, max_depth=self.max_depth, min_info_gain=self.min_info_gain
            )
            == self
        )

    def estimator(self, seed: int) -> DecisionTreeClassifier | RandomForestClassifier:
        params = {
            "impurity": self.impurity,
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "minInfoGain": self.min_info_gain,
            "maxMemoryInMB": self.max_memory_mb,
            "seed": seed,
        }
        if self.num_trees is None:
            return DecisionTreeClassifier(**params)
        # Bagging only helps when several trees are averaged, so a single tree trains on all rows.
        use_bootstrap = self.num_trees > 1
        return RandomForestClassifier(
            numTrees=self.num_trees,
            bootstrap=use_bootstrap,
            cacheNodeIds=use_bootstrap,
            **params,
        )


SIMPLE_TREE = TreeSettings()
DEEP_TREE = TreeSettings(impurity="entropy", max_depth=20, max_bins=300)
FOREST = TreeSettings(impurity="entropy", max_depth=20, max_bins=300, num_trees=10)


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training data and the pipeline stages that produced it."""

    vectors: DataFrame
    stages: Sequence[Transformer]
    grower: Grower | None = None

    def families(self, trials: Sequence[TreeSettings]) -> list[list[TreeSettings]]:
        """Group ``trials``, slowest first, so that pruning a group's first model gives the rest."""
        groups = {}
        for settings in sorted(
            dict.fromkeys(trials), key=attrgetter("effort"), reverse=True
        ):
            covering_trials = (
                base for base in groups if self.grower and base.covers(settings)
            )
            groups.setdefault(next(covering_trials, settings), []).append(settings)
        return list(groups.values())

    def fit(self, settings: TreeSettings, seed: int = DEFAULT_SEED) -> PipelineModel:
        estimator = self._estimator(settings, seed)
        if self.grower:
            return StoredPipeline([*self.stages, self.grower.fit(estimator)])
        return PipelineModel([*self.stages, estimator.fit(self.vectors)])

    def cut(
        self,
        base_model: PipelineModel,
        settings: TreeSettings,
        seed: int = DEFAULT_SEED,
    ) -> PipelineModel:
        """Prune ``base_model`` to the model that ``fit`` would return for ``settings``.

        ``base_model`` must be fitted with the same seed and the first trial of the same group.
        """
        classifier = self.grower.cut(
            base_model.stages[-1], self._estimator(settings, seed)
        )
        return StoredPipeline([*self.stages, classifier])

    def _estimator(self, settings: TreeSettings, seed: int) -> Estimator:
        estimator = settings.estimator(seed).setFeaturesCol(
            self.stages[-1].getOutputCol()
        )
        return estimator.setLabelCol("_label")


@contextmanager
def training_set(examples: Examples, fits: int = 1) -> Iterator[TrainingSet]:
    """Assemble, index and cache ``examples`` once, for the given number of fits in the block.

    Rows are partitioned and sorted by key. MLlib samples by position, so this makes training
    reproducible for a given seed, and lets a lost partition be recomputed with the same samples.
    Large datasets are binned directly from their columns, since assembling a vector for each row
    costs more than training a tree.
    """
    checkpoint_folder(examples.rows.sparkSession)
    num_tasks = examples.tasks(fits)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": examples.classes.stop}}
    label = col(examples.label).cast("double").alias("_label", metadata=label_metadata)
    assembler = build_vector_assembler(examples.features)
    partitioned_df = examples.rows.repartition(
        num_tasks, examples.key
    ).sortWithinPartitions(examples.key)
    train_df = partitioned_df.select(
        *(f"`{name}`" for name in examples.features), label
    ).persist()
    vectors = assembler.transform(train_df).select(assembler.getOutputCol(), "_label")
    try:
        if not (row_count := train_df.count()):
            raise ValueError("There are no rows to train on")
        if row_count <= MLLIB_ROWS:
            vectors.persist()
        train_set = TrainingSet(vectors, [assembler])
        if examples.categorical:
            indexer_fit_df = assembler.transform(
                build_indexer_fit_rows(train_df, examples.features)
            )
            indexer = build_vector_indexer().fit(
                vectors if row_count <= MLLIB_ROWS else indexer_fit_df
            )
            # Only inference needs an index for unseen values. In training it would take up a bin.
            inference_indexer = indexer.copy({indexer.handleInvalid: "keep"})
            train_set = TrainingSet(
                indexer.transform(vectors), [assembler, inference_indexer]
            )
        if row_count <= MLLIB_ROWS:
            yield train_set
        else:
            vector_field = train_set.vectors.schema[train_set.stages[-1].getOutputCol()]
            feature_metadata = vector_field.metadata["ml_attr"], _category_maps(
                train_set.stages
            )
            with closing(
                Grower(
                    train_df,
                    *feature_metadata,
                    row_count,
                    examples.classes.stop,
                    num_tasks,
                )
            ) as trainer:
                yield replace(train_set, grower=trainer)
    finally:
        vectors.unpersist()
        train_df.unpersist()


def _category_maps(stages: Sequence[Transformer]) -> CategoryMaps:
    indexers = [stage for stage in stages if isinstance(stage, VectorIndexerModel)]
    return indexers[0].categoryMaps if indexers else {}


def fit_model(
    examples: Examples, settings: TreeSettings, seed: int = DEFAULT_SEED
) -> PipelineModel:
    """Fit a single decision tree or random forest."""
    with training_set(examples) as train_set:
        return train_set.fit(settings, seed)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved tree or forest of any size. Its nodes are read lazily."""
    return StoredPipeline.at(spark, path)


def feature_names(model: PipelineModel) -> list[str]:
    """Return the names of the model's input columns."""
    return model.stages[0].getInputCols()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Replace the feature columns of ``rows`` with ``prediction`` and ``probability`` columns.

    ``probability`` is an array indexed by class, starting at 0. Ties resolve to the lowest class,
    and both columns are null if any feature is null. No label column is required, and ``rows`` may
    be a streaming DataFrame.
    """
    feature_cols = feature_names(model)
    passthrough_cols = [name for name in rows.columns if name not in feature_cols]
    if isinstance(classifier := model.stages[-1], StoredTrees):
        probability = classifier.probability(feature_cols, _category_maps(model.stages))
        scored_df = rows.select(
            *passthrough_cols,
            when(all_not_null(feature_cols), probability).alias("probability"),
        )
    else:
        scored_df = _mllib_probabilities(model, rows, passthrough_cols)
    prediction = expr("double(array_position(probability, array_max(probability)) - 1)")
    return scored_df.select(
        *passthrough_cols, prediction.alias("prediction"), "probability"
    )


def _mllib_probabilities(
    model: PipelineModel, rows: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    features = feature_names(model)
    # Build the vectors manually, because the model's VectorAssembler stage fails on nulls.
    assembler, *remaining_stages = model.stages
    values_df = rows.select(
        *passthrough_cols, to_double_array(features).alias("_values")
    )
    flagged_df = values_df.withColumn("_complete", has_no_nulls(col("_values")))
    vector = array_to_vector(
        expr(f"if(_complete, _values, array_repeat(0D, {len(features)}))")
    )
    assembled_df = flagged_df.withColumn(assembler.getOutputCol(), vector)
    scored_df = PipelineModel(remaining_stages).transform(assembled_df)
    probability = when(col("_complete"), vector_to_array("probability")).alias(
        "probability"
    )
    return scored_df.select(*passthrough_cols, probability)


def get_feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return ``feature, importance, rank``, ranked by importance and then name, both descending."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    ranked = enumerate(
        sorted(zip(importances, feature_names(model)), reverse=True), start=1
    )
    return create_small_table(
        spark,
        [(name, importance, rank) for rank, (importance, name) in ranked],
        "feature string, importance double, rank int",
    )


def node_table(spark: SparkSession, model: PipelineModel, classes: range) -> DataFrame:
    """Return one row per node of a tree. The root is node 1; node n has children 2n and 2n + 1.

    Rows go left when their ``feature`` is at most ``threshold``, which is null for a categorical
    split. PySpark has no tree traversal API, so the nodes are read from the saved model.
    """
    feature_cols = feature_names(model)
    path = scratch_path(spark)
    model.stages[-1].save(path)
    saved_nodes = {
        node.id: node for node in spark.read.parquet(f"{path}/data").collect()
    }

    def traverse_subtree(saved_id: int, node_id: int) -> Iterator[tuple]:
        node = saved_nodes[saved_id]
        is_split = node.leftChild >= 0
        is_continuous = is_split and node.split.numCategories < 0
        yield (
            node_id,
            node_id.bit_length() - 1,
            feature_cols[node.split.featureIndex] if is_split else None,
            node.split.leftCategoriesOrThreshold[0] if is_continuous else None,
            node.rawCount,
            [int(node.impurityStats[label]) for label in classes],
            node.prediction,
            node.impurity,
            node.gain if is_split else None,
        )
        if is_split:
            yield from traverse_subtree(node.leftChild, 2 * node_id)
            yield from traverse_subtree(node.rightChild, 2 * node_id + 1)

    return create_small_table(spark, sorted(traverse_subtree(0, 1)), NODES_SCHEMA)
