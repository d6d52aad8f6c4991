"""Jobs that evaluate classifiers against ground-truth labels from field visits.

Rows with a null label or prediction are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from tunegrove.functions.bands import first_set_index
from tunegrove.functions.chance import DEFAULT_SEED
from tunegrove.functions.shares import safe_ratio
from tunegrove.operators import class_metrics
from tunegrove.operators.joins import lookup, with_totals
from tunegrove.operators.ordering import add_global_row_number
from tunegrove.operators.sampling import is_held_out
from tunegrove.plans.cover.inputs import LandCoverInputs
from tunegrove.sources.schemas import COVER_CLASSES, COVER_TYPE, INDICATOR_GROUPS
from tunegrove.sources.scratch import materialize

MODEL_KEYS = ("model_id",)


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each classifier's confusion matrix in long format, over all observed classes."""
    return class_metrics.confusion_counts(
        LandCoverInputs(spark, folder).checks, MODEL_KEYS
    )


def confusion_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each classifier's confusion matrix, pivoted to one column per class from 1 to 7."""
    return class_metrics.confusion_matrix(
        confusion_counts(spark, folder), COVER_CLASSES, MODEL_KEYS
    )


def accuracy_and_weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's accuracy and class-weighted F1 score."""
    return class_metrics.overall_scores(confusion_counts(spark, folder), MODEL_KEYS)


def per_class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall and F1 to show which rare classes a classifier misses."""
    scores = class_metrics.class_scores(confusion_counts(spark, folder), MODEL_KEYS)
    return scores.withColumnRenamed("class", "cover_class")


def model_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank classifiers by accuracy, with a random baseline based on the CSV file's class priors."""
    class_counts = materialize(
        class_metrics.class_counts(LandCoverInputs(spark, folder).labelled, COVER_TYPE)
    )
    model_scores = class_metrics.accuracy_vs_random_baseline(
        confusion_counts(spark, folder),
        class_metrics.class_shares(class_counts),
        MODEL_KEYS,
    )
    ranked_df, _ = add_global_row_number(
        model_scores, [desc("accuracy"), "model_id"], "rank"
    )
    return ranked_df.withColumns(
        {"rank": col("rank").cast("int"), "is_best": col("rank") == 1}
    )


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare pairs of classifiers with McNemar's test, on the plots where both were evaluated."""
    comparisons = class_metrics.compare_models_mcnemar(
        LandCoverInputs(spark, folder).checks, "model_id", "plot_id"
    )
    return comparisons.withColumnRenamed("shared", "shared_plots")


def accuracy_by_terrain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's accuracy by wilderness area and by soil type."""
    inputs = LandCoverInputs(spark, folder)
    code_cols = [
        first_set_index(indicators).alias(name)
        for name, indicators in INDICATOR_GROUPS.items()
    ]
    predictions = lookup(
        inputs.checks, inputs.plots.select("plot_id", *code_cols), "plot_id", "inner"
    )
    group_cols = [*MODEL_KEYS, "feature", "code"]
    unpivoted_df = predictions.unpivot(
        [*MODEL_KEYS, "label", "prediction"], list(INDICATOR_GROUPS), "feature", "code"
    )
    return class_metrics.accuracy(
        class_metrics.confusion_counts(unpivoted_df, group_cols), group_cols
    )


def random_baseline_by_class(df: DataFrame, seed: int) -> DataFrame:
    """Return per-class train and test counts and proportions, with the random baseline accuracy."""
    is_test = is_held_out("line_no", seed)
    class_counts = df.groupBy(col(COVER_TYPE).alias("label")).agg(
        count("*").alias("total_rows"),
        count_if(~is_test).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
    )
    totals = with_totals(
        class_counts,
        train=F.sum("train_rows"),
        test=F.sum("test_rows"),
        agreeing=F.sum(col("train_rows").cast("double") * col("test_rows")),
    )
    expected_accuracy = safe_ratio(
        "agreeing", col("train").cast("double") * col("test")
    )
    return totals.select(
        *class_counts.columns,
        safe_ratio("train_rows", "train").alias("train_share"),
        safe_ratio("test_rows", "test").alias("test_share"),
        expected_accuracy.alias("expected_accuracy"),
    )


def random_guess_baseline(
    spark: SparkSession, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the expected test accuracy of random guessing from the training class priors.

    This is the baseline that any model should beat.
    """
    return random_baseline_by_class(LandCoverInputs(spark, folder).labelled, seed)
