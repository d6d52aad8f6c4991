"""Jobs that train and tune classifiers on the CSV file, holding out 10% as a test set."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, when

from tunegrove.functions.chance import DEFAULT_SEED
from tunegrove.operators import class_metrics, trees, tuning
from tunegrove.operators.cover_lines import parse_cover
from tunegrove.operators.sampling import is_held_out
from tunegrove.plans.cover.evaluation import random_baseline_by_class
from tunegrove.plans.cover.inputs import (
    LandCoverInputs,
    cover_examples,
    with_decoded_features,
)
from tunegrove.session import run_concurrently, create_small_table, repartition_if_small
from tunegrove.sources.folders import OutputFolder
from tunegrove.sources.schemas import COVER_CLASSES, COVER_TYPE
from tunegrove.sources.scratch import materialize_with_metrics

Grid = Sequence[trees.TreeSettings]

TRIALS_SCHEMA = (
    "trial_no int, impurity string, max_depth int, max_bins int, min_info_gain double, "
    "num_trees int, validation_accuracy double, rank int, test_accuracy double, "
    "train_accuracy double"
)
STAGES_SCHEMA = (
    "stage string, feature_count int, scored_on string, total_rows bigint, test_rows bigint, "
    "accuracy double"
)

_get_reported_params = attrgetter(
    "impurity", "max_depth", "max_bins", "min_info_gain", "num_trees"
)


class Experiment:
    """Runs training stages on a shared train/test split, parsing the CSV file only once."""

    def __init__(self, spark: SparkSession, path: str, output: str | None, seed: int):
        self.spark, self.seed = spark, seed
        self.delivery = OutputFolder(spark, output)
        self.is_test = is_held_out("line_no", seed)
        self.rows, self.sizes = materialize_with_metrics(
            parse_cover(repartition_if_small(LandCoverInputs(spark, path).lines)),
            total=count("*"),
            test=count_if(self.is_test),
        )
        self.wide = cover_examples(self.rows, self.sizes["total"], "line_no")
        self.decoded = with_decoded_features(self.wide)

    def simple_tree(self) -> dict[str, DataFrame]:
        """Fit the default decision tree, then write and return its predictions and reports."""
        model = trees.fit_model(
            self.wide.where(~self.is_test), trees.SIMPLE_TREE, self.seed
        )
        split = when(self.is_test, "test").otherwise("train").alias("split")
        scored_df = trees.predict(model, self.rows).withColumnRenamed(
            COVER_TYPE, "label"
        )
        predictions, nodes = run_concurrently(
            self.spark,
            [
                lambda: self.delivery.table(
                    "simple_tree_predictions",
                    scored_df.select(
                        "line_no", "label", split, "prediction", "probability"
                    ),
                ),
                lambda: trees.node_table(self.spark, model, COVER_CLASSES),
            ],
        )
        counts = class_metrics.confusion_counts(predictions.where("split = 'train'"))
        matrix = class_metrics.confusion_matrix(counts, COVER_CLASSES)
        reports = self.delivery.tables(
            simple_tree_nodes=nodes,
            simple_tree_importances=trees.get_feature_importances(self.spark, model),
            simple_tree_scores=class_metrics.overall_scores(counts),
            simple_tree_confusion_counts=counts,
            simple_tree_confusion_matrix=matrix.orderBy("label"),
        )
        return {"simple_tree_predictions": predictions, **reports}

    def search(
        self, name: str, examples: trees.Examples, trials: Grid, max_memory_mb: int
    ) -> DataFrame:
        """Run a grid search and return its trials; only the best has test and train accuracies.

        Writes the refitted best model as ``NAME_model``, along with the tables ``NAME_trials``,
        ``NAME_importances`` and ``NAME_test_predictions``.
        """
        train = examples.where(~self.is_test)
        test = examples.where(self.is_test)
        trials = [replace(settings, max_memory_mb=max_memory_mb) for settings in trials]
        result = tuning.search_trees(train, trials, self.seed)
        test_predictions = trees.predict(result.winner, test.rows.drop(test.label))
        test_accuracy, train_accuracy, *_ = run_concurrently(
            self.spark,
            [
                partial(tuning.model_accuracy, result.winner, test),
                partial(tuning.model_accuracy, result.winner, train),
                partial(self.delivery.model, f"{name}_model", result.winner),
                partial(
                    self.delivery.table, f"{name}_test_predictions", test_predictions
                ),
            ],
        )
        records = []
        for i, (settings, rank) in enumerate(zip(trials, result.ranks)):
            validation_accuracy = result.validation_accuracies[i]
            refit_accuracies = (
                (test_accuracy, train_accuracy) if rank == 1 else (None, None)
            )
            records.append(
                (
                    i + 1,
                    *_get_reported_params(settings),
                    validation_accuracy,
                    rank,
                    *refit_accuracies,
                )
            )
        trials_df = create_small_table(self.spark, records, TRIALS_SCHEMA)
        importances = trees.get_feature_importances(self.spark, result.winner)
        self.delivery.tables(
            **{f"{name}_trials": trials_df, f"{name}_importances": importances}
        )
        return trials_df


def simple_tree_training(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the default decision tree and return each row's prediction and class probabilities.

    Writes ``simple_tree_`` tables for the predictions, the tree's nodes and feature importances,
    and its metrics and confusion matrix on the training set.
    """
    return Experiment(spark, folder, output, seed).simple_tree()[
        "simple_tree_predictions"
    ]


def tree_grid_search(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    trials: Grid = tuning.TREE_GRID,
    max_memory_mb: int = trees.MAX_MEMORY_MB,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a decision tree on the 54 features and save the best model as ``tuned_tree_model``."""
    experiment = Experiment(spark, folder, output, seed)
    return experiment.search("tuned_tree", experiment.wide, trials, max_memory_mb).drop(
        "num_trees"
    )


def categorical_tree_search(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    trials: Grid = tuning.TREE_GRID,
    max_memory_mb: int = trees.MAX_MEMORY_MB,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a decision tree on the 12 decoded features and evaluate the best model on the test set.

    The model is saved, with its fitted category index, as ``categorical_tree_model``.
    """
    experiment = Experiment(spark, folder, output, seed)
    trials_df = experiment.search(
        "categorical_tree", experiment.decoded, trials, max_memory_mb
    )
    return trials_df.drop("num_trees", "train_accuracy")


def forest_grid_search(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    trials: Grid = tuning.FOREST_GRID,
    max_memory_mb: int = trees.MAX_MEMORY_MB,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a random forest on the 12 decoded features and evaluate the best model on the test set.

    Writes ``forest_model``, ``forest_importances`` and ``forest_test_predictions``.
    """
    experiment = Experiment(spark, folder, output, seed)
    trials_df = experiment.search("forest", experiment.decoded, trials, max_memory_mb)
    return trials_df.drop("impurity", "max_depth", "max_bins", "train_accuracy")


def classifier_run(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    tree_trials: Grid = tuning.TREE_GRID,
    forest_trials: Grid = tuning.FOREST_GRID,
    max_memory_mb: int = trees.MAX_MEMORY_MB,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full pipeline on one split: a simple tree, a random baseline and three grid searches.

    ``folder`` may also be the path of the CSV file. Returns each stage's accuracy, and writes the
    same outputs as the individual jobs.
    """
    experiment = Experiment(spark, folder, output, seed)

    def run_simple_tree() -> tuple:
        scores = experiment.simple_tree()["simple_tree_scores"]
        return (
            "simple_tree",
            len(experiment.wide.features),
            "train",
            scores.first().accuracy,
        )

    def run_random_baseline() -> tuple:
        baseline_df = random_baseline_by_class(experiment.rows, seed)
        return "random_guess", 0, "test", baseline_df.first().expected_accuracy

    def run_grid_search(name: str, examples: trees.Examples, trials: Grid) -> tuple:
        best_trial = (
            experiment.search(name, examples, trials, max_memory_mb)
            .where("rank = 1")
            .first()
        )
        return name, len(examples.features), "test", best_trial.test_accuracy

    stage_results = run_concurrently(
        spark,
        [
            run_simple_tree,
            run_random_baseline,
            partial(run_grid_search, "tuned_tree", experiment.wide, tree_trials),
            partial(
                run_grid_search, "categorical_tree", experiment.decoded, tree_trials
            ),
            partial(run_grid_search, "forest", experiment.decoded, forest_trials),
        ],
        experiment.wide.tasks(len(tree_trials)),
    )
    row_counts = experiment.sizes["total"], experiment.sizes["test"]
    return create_small_table(
        spark,
        [(*stage, *row_counts, accuracy) for *stage, accuracy in stage_results],
        STAGES_SCHEMA,
    )
