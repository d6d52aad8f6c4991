"""Jobs that train models on the newer plots, explain those models, and run batch inference."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tunegrove.functions.chance import DEFAULT_SEED
from tunegrove.operators import class_metrics, trees, tuning
from tunegrove.operators.features import all_not_null
from tunegrove.operators.joins import union_all
from tunegrove.operators.sampling import is_held_out
from tunegrove.plans.cover.inputs import (
    LandCoverInputs,
    cover_examples,
    decoded,
    is_training_plot,
    with_decoded_features,
)
from tunegrove.session import run_concurrently, create_small_table, repartition_if_small
from tunegrove.sources.folders import OutputFolder
from tunegrove.sources.schemas import (
    COVER_CLASSES,
    COVER_COLUMNS,
    COVER_TYPE,
    DECODED_FEATURES,
    MEASURES,
)
from tunegrove.sources.scratch import materialize, materialize_with_count


def tree_nodes(
    spark: SparkSession, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train the default decision tree on the plots and list its splits and leaves."""
    model = trees.fit_model(
        LandCoverInputs(spark, folder).plot_examples, trees.SIMPLE_TREE, seed
    )
    return trees.node_table(spark, model, COVER_CLASSES).withColumnRenamed(
        "rows", "plots"
    )


def feature_importances(
    spark: SparkSession, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank the features by importance for the default decision tree and a random forest."""
    plot_examples = LandCoverInputs(spark, folder).plot_examples

    def rank_features(
        model_name: str, examples: trees.Examples, settings: trees.TreeSettings
    ) -> DataFrame:
        importances = trees.get_feature_importances(
            spark, trees.fit_model(examples, settings, seed)
        )
        return importances.select(lit(model_name).alias("model"), "*")

    tree_job = partial(rank_features, "tree", plot_examples, trees.SIMPLE_TREE)
    forest_job = partial(
        rank_features, "forest", with_decoded_features(plot_examples), trees.FOREST
    )
    return union_all(run_concurrently(spark, [tree_job, forest_job]))


def tree_cross_validation(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate a deep tree on the training plots for a lower-variance accuracy estimate.

    Returns the out-of-fold predictions, and writes the per-fold and mean accuracy to the table
    ``fold_accuracy``.
    """
    plot_examples = LandCoverInputs(spark, folder).plot_examples
    predictions = tuning.cross_predict(
        plot_examples, trees.DEEP_TREE, folds, seed
    ).select("plot_id", col(COVER_TYPE).alias("label"), "fold", "prediction")
    counts = class_metrics.confusion_counts(predictions, ["fold"])
    fold_accuracy = class_metrics.accuracy(counts, ["fold"])
    mean_accuracy = fold_accuracy.agg(avg("accuracy")).scalar()
    OutputFolder(spark, output).table(
        "fold_accuracy", fold_accuracy.withColumn("mean_accuracy", mean_accuracy)
    )
    return predictions


def forest_predict_plots(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    settings: trees.TreeSettings = trees.FOREST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a random forest on the CSV file, save it, and score all plots with the saved model.

    Writes ``forest_model``. A plot with a null numeric feature gets a null prediction.
    """
    inputs = LandCoverInputs(spark, folder)
    forest = trees.fit_model(
        with_decoded_features(inputs.line_examples), settings, seed
    )
    saved_model = trees.load_model(
        spark, OutputFolder(spark, output).model("forest_model", forest)
    )
    return trees.predict(
        saved_model, repartition_if_small(decoded(inputs.plots.drop(COVER_TYPE)))
    )


def classifier_retrain_and_promote(
    spark: SparkSession,
    folder: str,
    *,
    csv: str | None = None,
    output: str | None = None,
    settings: trees.TreeSettings = trees.FOREST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Retrain the forest with the labelled plots added, and promote it only if accuracy improves.

    The 'current' forest is trained on the CSV file alone, which ``csv`` may specify as a file, a
    folder of part files or a glob. A random 10% of the labelled plots is held out from both
    forests, and 'retrained' must have strictly higher accuracy on it. Writes ``holdout_accuracy``,
    ``promoted_model`` and, from that saved model, ``promoted_predictions`` for every plot with no
    null numeric features.
    """
    inputs = LandCoverInputs(spark, folder)
    output_folder = OutputFolder(spark, output)
    split = when(is_held_out("plot_id", seed), "holdout").otherwise("train")
    plots = inputs.plots.withColumn(
        "split", when(is_training_plot(), split).otherwise("other")
    )
    plots = materialize(repartition_if_small(plots.where(all_not_null(MEASURES))))
    csv_df = LandCoverInputs(spark, csv or folder).labelled.withColumn(
        "key", xxhash64("line_no")
    )
    train_plots = plots.where("split = 'train'").withColumn(
        "key", xxhash64("split", "plot_id")
    )

    def fit_forest(*sources: DataFrame) -> PipelineModel:
        train_df = union_all(source.select("key", *COVER_COLUMNS) for source in sources)
        examples = cover_examples(*materialize_with_count(train_df), "key")
        return trees.fit_model(with_decoded_features(examples), settings, seed)

    def with_prediction(
        df: DataFrame, model: PipelineModel, output_col: str
    ) -> DataFrame:
        scored_df = trees.predict(
            model, df.withColumn("_kept", struct(*DECODED_FEATURES))
        )
        renamed_df = scored_df.withColumnRenamed("prediction", output_col)
        return renamed_df.select("*", "_kept.*").drop("_kept", "probability")

    fit_jobs = {
        "current": partial(fit_forest, csv_df),
        "retrained": partial(fit_forest, csv_df, train_plots),
    }
    forests = dict(zip(fit_jobs, run_concurrently(spark, fit_jobs.values())))
    comparison_df = decoded(plots).select(
        "plot_id", "split", COVER_TYPE, *DECODED_FEATURES
    )
    for name, forest in forests.items():
        comparison_df = with_prediction(comparison_df, forest, f"{name}_prediction")
    comparison_df = materialize(comparison_df)
    correct_exprs = [
        count_if(col(f"{name}_prediction") == col(COVER_TYPE)) for name in forests
    ]
    holdout_count, *correct_counts = (
        comparison_df.where("split = 'holdout'")
        .agg(F.count("*"), *correct_exprs)
        .first()
    )
    scores = [
        (name, holdout_count, count) for name, count in zip(forests, correct_counts)
    ]
    report = create_small_table(
        spark, scores, "forest string, plots bigint, correct bigint"
    )
    accuracy = try_divide("correct", "plots")
    output_folder.table("holdout_accuracy", report.withColumn("accuracy", accuracy))

    promoted_name = "retrained" if correct_counts[1] > correct_counts[0] else "current"
    saved_model = trees.load_model(
        spark, output_folder.model("promoted_model", forests[promoted_name])
    )
    inference_df = comparison_df.drop(COVER_TYPE).withColumn(
        "promoted", lit(promoted_name)
    )
    predictions = trees.predict(saved_model, inference_df).drop("probability")
    return output_folder.table("promoted_predictions", predictions)


def tree_calibration(
    spark: SparkSession, folder: str, *, bands: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train the default tree on the CSV file and return its calibration curve on labelled plots."""
    inputs = LandCoverInputs(spark, folder)
    tree = trees.fit_model(inputs.line_examples, trees.SIMPLE_TREE, seed)
    predictions = trees.predict(tree, repartition_if_small(inputs.training_plots))
    return class_metrics.calibration_curve(predictions, bands, COVER_TYPE)
