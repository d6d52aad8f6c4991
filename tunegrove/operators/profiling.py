"""Summary statistics of numeric columns, for data profiling and feature screening before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
)

from tunegrove.functions.shares import entropy, gini, total
from tunegrove.operators.features import to_double_array
from tunegrove.operators.ordering import running_sums

IMPURITY_FUNCTIONS = {"gini": gini, "entropy": entropy}
# Round gains and CDF differences to this precision so floating-point error does not break ties.
TIE_DECIMALS = 9


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute counts, min, max, mean and sample stddev per column and group in a single pass."""
    profiles = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("present"),
            (count("*") - count(name)).alias("missing"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_dev"),
        )
        for name in columns
    ]
    aggregated = df.groupBy(*by).agg(array(*profiles).alias("profiles"))
    return aggregated.select(*by, inline("profiles"))


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return approximate quantiles of each column as ``column, n, share_no, value``.

    ``share_no`` is the zero-based index into ``probabilities``. Tasks build fixed-size mergeable
    sketches, so no sort is needed. A value's rank among the ``n`` non-null values is off by at most
    ``rank_error * n``.
    """
    # Merging many sketches can lose precision, so use twice the requested accuracy.
    accuracy = int(2 / rank_error)
    percentages = lit(list(probabilities))
    sketches = [
        struct(
            lit(name).alias("column"),
            count(name).alias("n"),
            percentile_approx(name, percentages, accuracy).alias("values"),
        )
        for name in columns
    ]
    per_column = df.agg(array(*sketches).alias("sketches")).select(inline("sketches"))
    return per_column.select(
        "column", "n", posexplode("values").alias("share_no", "value")
    )


def find_best_thresholds(
    df: DataFrame, features: Sequence[str], label_col: str, classes: Sequence[int]
) -> DataFrame:
    """Find the highest-gain split ``threshold`` per feature and impurity by exhaustive search.

    Rows are first aggregated to class counts per value; running sums then give both sides of every
    split. Ties go to the smallest threshold, and constant features are omitted.
    """
    count_cols = [f"class_{c}" for c in classes]
    histogram = (
        df.select(
            label_col, posexplode(array(*features)).alias("feature_no", "threshold")
        )
        .groupBy("feature_no", "threshold")
        .agg(
            *(
                count_if(col(label_col) == c).alias(name)
                for c, name in zip(classes, count_cols)
            )
        )
    )
    left_counts = [col(f"{name}_before") + col(name) for name in count_cols]
    parent_counts = [col(f"{name}_total") for name in count_cols]
    right_counts = [parent - left for parent, left in zip(parent_counts, left_counts)]
    node_counts = {"whole": parent_counts, "left": left_counts, "right": right_counts}
    splits = running_sums(histogram, count_cols, ["feature_no"], ["threshold"]).select(
        "feature_no",
        "threshold",
        *(array(*counts).alias(name) for name, counts in node_counts.items()),
        *(total(counts).alias(f"{name}_rows") for name, counts in node_counts.items()),
    )

    def compute_gain(impurity: str) -> Column:
        impurities = {
            name: IMPURITY_FUNCTIONS[impurity](col(name), col(f"{name}_rows"))
            for name in node_counts
        }
        weighted_sum = impurities["left"] * col("left_rows") + impurities[
            "right"
        ] * col("right_rows")
        gain = F.round(
            impurities["whole"] - weighted_sum / col("whole_rows"), TIE_DECIMALS
        )
        return struct(lit(impurity).alias("impurity"), gain.alias("gain"))

    scored_splits = splits.where("right_rows > 0").select(
        "*", inline(array(*map(compute_gain, IMPURITY_FUNCTIONS)))
    )
    sort_key = struct(-col("gain"), "threshold", "gain", "left_rows", "right_rows")
    best_splits = scored_splits.groupBy("feature_no", "impurity").agg(
        F.min(sort_key).alias("best")
    )
    return best_splits.select(
        "impurity",
        get(lit(list(features)), "feature_no").alias("feature"),
        "best.threshold",
        "best.gain",
        "best.left_rows",
        "best.right_rows",
    )


def ks_distances(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov ``distance`` for each feature.

    This is the maximum absolute difference between the empirical CDFs, and ``at_value`` is the
    smallest value where it occurs. Nulls are ignored, and a feature must have values in both inputs.
    """
    feature_value = posexplode(to_double_array(features)).alias("feature_no", "value")
    unpivoted = old_df.select(feature_value, lit(True).alias("is_old")).union(
        new_df.select(feature_value, lit(False))
    )
    histogram = (
        unpivoted.where("value IS NOT NULL")
        .groupBy("feature_no", "value")
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
    )
    cdf_diff = expr(
        "abs((old_before + old) / old_total - (new_before + new) / new_total)"
    )
    max_diff = F.min(
        struct((-F.round(cdf_diff, TIE_DECIMALS)).alias("closeness"), "value")
    )
    return (
        running_sums(histogram, ["old", "new"], ["feature_no"], ["value"])
        .where("old_total > 0 AND new_total > 0")
        .groupBy(get(lit(list(features)), "feature_no").alias("feature"))
        .agg(
            F.sum("old").alias("old_values"),
            F.sum("new").alias("new_values"),
            F.abs(max_diff.closeness).alias("distance"),
            max_diff.value.alias("at_value"),
        )
    )
