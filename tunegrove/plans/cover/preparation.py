"""Data profiling and feature engineering jobs for the plots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tunegrove.functions.chance import DEFAULT_SEED
from tunegrove.operators import features, profiling
from tunegrove.operators.class_metrics import class_counts, class_shares
from tunegrove.operators.sampling import is_held_out, is_validation
from tunegrove.operators.trees import SIMPLE_TREE
from tunegrove.plans.cover.inputs import LandCoverInputs, decoded
from tunegrove.session import create_small_table, repartition_if_small
from tunegrove.sources.schemas import (
    COVER_CLASSES,
    COVER_TYPE,
    DECODED_FEATURES,
    MEASURES,
    WIDE_FEATURES,
)


def _label() -> Column:
    return col(COVER_TYPE).alias("label")


def plot_holdout_split(
    spark: SparkSession, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the training plots deterministically: 10% to test, 10% of the rest to validation."""
    split = (
        when(is_held_out("plot_id", seed), "test")
        .when(is_validation("plot_id", seed), "validation")
        .otherwise("fit")
    )
    return LandCoverInputs(spark, folder).training_plots.select(
        "plot_id", _label(), split.alias("split")
    )


def class_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the proportion of labelled plots in each cover class."""
    priors = class_shares(
        class_counts(LandCoverInputs(spark, folder).plots, COVER_TYPE)
    )
    return priors.withColumnRenamed("rows", "plots")


def one_hot_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each plot's 44 one-hot columns into wilderness and soil codes (-1 if none is set)."""
    return decoded(LandCoverInputs(spark, folder).plots)


def feature_vectors(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Assemble the 54 features into one array for each plot with no null features."""
    plots = LandCoverInputs(spark, folder).plots
    is_complete = features.all_not_null(WIDE_FEATURES)
    if strict:
        features.raise_on_invalid_rows(
            plots.where(~is_complete), "plot_id", "a null feature"
        )
    feature_array = features.to_double_array(WIDE_FEATURES).alias("features")
    return plots.where(is_complete).select("plot_id", _label(), feature_array)


def category_index_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Identify which of the CSV file's 12 decoded features are categorical, and their values."""
    categories = features.fit_categories(
        decoded(LandCoverInputs(spark, folder).labelled), DECODED_FEATURES
    )
    rows = [
        (i, name, name in categories, categories.get(name, []))
        for i, name in enumerate(DECODED_FEATURES)
    ]
    schema = "feature_no int, feature string, is_categorical boolean, categories array<double>"
    return create_small_table(spark, rows, schema)


def category_index_apply(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Apply the category index fitted on the CSV file to plots with no null numeric features."""
    inputs = LandCoverInputs(spark, folder)
    categories = features.fit_categories(decoded(inputs.labelled), DECODED_FEATURES)
    plots = decoded(inputs.plots.where(features.all_not_null(MEASURES)))
    indexed_df = features.index_categories(plots, DECODED_FEATURES, categories)
    if strict:
        features.raise_on_invalid_rows(
            indexed_df.where("unseen_values > 0"), "plot_id", "an unseen category"
        )
    return indexed_df.select("plot_id", "indexed", "unseen_values")


def measure_profile_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each of the 10 numeric features, grouped by cover class."""
    labelled_df = (
        LandCoverInputs(spark, folder)
        .plots.select(_label(), *MEASURES)
        .where("label IS NOT NULL")
    )
    return profiling.profile_columns(labelled_df, MEASURES, by=["label"])


def approx_measure_bins(
    spark: SparkSession, folder: str, *, bins: int = SIMPLE_TREE.max_bins
) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries for each numeric feature."""
    probabilities = [i / bins for i in range(1, bins)]
    measures = repartition_if_small(
        LandCoverInputs(spark, folder).plots.select(*MEASURES)
    )
    quantiles = profiling.approx_quantiles(
        measures, MEASURES, probabilities, rank_error=0.001
    )
    return quantiles.select(
        col("column").alias("measure"),
        (col("share_no") + 1).alias("cut_no"),
        "n",
        col("value").alias("cut_value"),
    )


def single_split_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Score each feature by the information gain of its best single-threshold split."""
    plots = LandCoverInputs(spark, folder).training_plots
    best_splits = profiling.find_best_thresholds(
        plots, WIDE_FEATURES, COVER_TYPE, COVER_CLASSES
    )
    return best_splits.withColumnsRenamed(
        {"left_rows": "left_plots", "right_rows": "right_plots"}
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each decoded feature between the CSV file and the newer plots.

    Drift is reported as the Kolmogorov-Smirnov distance. A model trained on the file is applied to
    the plots, so a large distance calls for retraining.
    """
    inputs = LandCoverInputs(spark, folder)
    reference_df = decoded(inputs.labelled)
    current_df = decoded(inputs.plots)
    return profiling.ks_distances(reference_df, current_df, DECODED_FEATURES)
