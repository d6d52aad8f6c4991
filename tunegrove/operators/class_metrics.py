"""Evaluation metrics for classifiers.

Metrics are derived from ``confusion_counts``, the only step that scans every prediction. ``by``
lists optional grouping columns, such as a model id.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    bool_and,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tunegrove.functions.shares import safe_ratio


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Count rows per ``label, prediction`` as ``checks``, ignoring rows where either is null."""
    # Skip nulls in the count instead of filtering them, because a filter would run a model twice.
    return (
        predictions.groupBy(*by, col(label).alias("label"), "prediction")
        .agg(count(col(label) == col("prediction")).alias("checks"))
        .where("checks > 0")
    )


def count_predictions_where(condition: Column) -> Column:
    """Return an aggregate over confusion counts that counts predictions matching ``condition``."""
    return F.sum(when(condition, col("checks")).otherwise(0))


def confusion_matrix(
    counts: DataFrame, classes: Iterable[int], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per label and one ``predicted_CLASS`` column for each of ``classes``."""
    class_cols = [
        count_predictions_where(col("prediction") == c).alias(f"predicted_{c}")
        for c in classes
    ]
    return counts.groupBy(*by, "label").agg(*class_cols)


def accuracy(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the prediction count (``checks``), the ``correct`` count and the ``accuracy``."""
    correct = count_predictions_where(col("label") == col("prediction"))
    totals = counts.groupBy(*by).agg(
        F.sum("checks").alias("checks"), correct.alias("correct")
    )
    return totals.withColumn("accuracy", try_divide("correct", "checks"))


def class_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for each ``class`` that occurs as a label or prediction."""
    exploded = counts.select(
        "*", posexplode(array("label", "prediction")).alias("is_prediction", "class")
    )
    is_label = col("is_prediction") == 0
    class_totals = exploded.groupBy(*by, "class").agg(
        count_predictions_where(is_label).alias("labelled"),
        count_predictions_where(~is_label).alias("predicted"),
        count_predictions_where(is_label & (col("label") == col("prediction"))).alias(
            "correct"
        ),
    )
    return class_totals.withColumns(
        {
            "class_precision": safe_ratio("correct", "predicted"),
            "class_recall": safe_ratio("correct", "labelled"),
            "f1": safe_ratio(2 * col("correct"), col("labelled") + col("predicted")),
        }
    )


def overall_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``checks``, ``accuracy`` and ``weighted_f1``, which weights classes by support."""
    total_support = F.sum("labelled")
    return (
        class_scores(counts, by)
        .groupBy(*by)
        .agg(
            total_support.alias("checks"),
            try_divide(F.sum("correct"), total_support).alias("accuracy"),
            try_divide(F.sum(col("f1") * col("labelled")), total_support).alias(
                "weighted_f1"
            ),
        )
    )


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Return the row count per class as ``label, rows``, ignoring null labels."""
    labels = df.select(col(label).alias("label")).where("label IS NOT NULL")
    return labels.groupBy("label").agg(count("*").alias("rows"))


def class_shares(counts: DataFrame) -> DataFrame:
    """Add ``prior``, each class's fraction of all rows, to the output of ``class_counts``."""
    return counts.withColumn("prior", col("rows") / counts.agg(F.sum("rows")).scalar())


def accuracy_vs_random_baseline(
    counts: DataFrame, priors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``accuracy`` and the ``guess_accuracy`` expected from sampling by ``class_shares``.

    Priors are joined by class, so a class missing from either side adds nothing to the baseline.
    """
    correct = count_predictions_where(col("label") == col("prediction"))
    expected_correct = F.sum(col("checks") * col("prior"))
    return (
        counts.join(priors.select("label", "prior"), "label", "left")
        .groupBy(*by)
        .agg(
            safe_ratio(correct, F.sum("checks")).alias("accuracy"),
            safe_ratio(expected_correct, F.sum("checks")).alias("guess_accuracy"),
        )
    )


def calibration_curve(
    predictions: DataFrame, num_bins: int, label: str = "label"
) -> DataFrame:
    """Compute mean confidence and accuracy in equal-width bins of the top class ``probability``."""
    confidence = array_max("probability")
    bin_index = least(floor(confidence * num_bins), lit(num_bins - 1))
    is_correct = col(label) == col("prediction")
    return (
        predictions.where(col(label).isNotNull())
        .groupBy((bin_index / num_bins).alias("min_confidence"))
        .agg(
            count(is_correct).alias("checks"),
            avg(confidence).alias("mean_confidence"),
            avg(is_correct.cast("double")).alias("accuracy"),
        )
        .where("checks > 0")
    )


def compare_models_mcnemar(
    predictions: DataFrame, model_col: str, item_col: str
) -> DataFrame:
    """Run McNemar's test for each pair of models, on the items that both have predictions for.

    A model is correct on an item if all its predictions for it are. There are few models, so items
    are first counted by outcome pattern, and models are paired per pattern instead of per item.
    """
    item_outcomes = (
        predictions.dropna(subset=[model_col, item_col, "label", "prediction"])
        .groupBy(item_col, model_col)
        .agg(bool_and(col("label") == col("prediction")).alias("right"))
        .groupBy(item_col)
        .agg(sort_array(collect_list(struct(model_col, "right"))).alias("marks"))
    )
    paired = item_outcomes.groupBy("marks").count()
    for side in ("a", "b"):
        paired = paired.select("*", inline("marks").alias(f"model_{side}", side))
    outcomes = {
        "shared": "true",
        "both_right": "a AND b",
        "only_a": "a > b",
        "only_b": "b > a",
    }
    count_exprs = [
        expr(f"sum(if({condition}, count, 0)) AS {name}")
        for name, condition in outcomes.items()
    ]
    difference = col("only_a") - col("only_b")
    discordant = col("only_a") + col("only_b")
    return (
        paired.where("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(*count_exprs)
        .withColumn("accuracy_gap", difference / col("shared"))
        .withColumn("z_score", zeroifnull(try_divide(difference, sqrt(discordant))))
    )
