"""Input datasets for the land-cover jobs, read from a single input folder."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tunegrove.operators.cover_lines import parse_cover
from tunegrove.operators.features import all_not_null, decode_one_hot
from tunegrove.operators.trees import Examples
from tunegrove.sources.folders import InputFolder
from tunegrove.sources.schemas import (
    COVER_CLASSES,
    COVER_TYPE,
    DECODED_FEATURES,
    INDICATOR_GROUPS,
    WIDE_FEATURES,
)
from tunegrove.sources.text import read_lines


def decoded(df: DataFrame) -> DataFrame:
    """Replace the one-hot columns of ``df`` with ``wilderness`` and ``soil`` category codes."""
    return decode_one_hot(df, INDICATOR_GROUPS)


def with_decoded_features(examples: Examples) -> Examples:
    """Return ``examples`` with the 12 ``decoded`` features instead of the original 54."""
    decoded_df = decoded(examples.rows)
    return replace(
        examples, rows=decoded_df, features=DECODED_FEATURES, categorical=True
    )


def is_training_plot() -> Column:
    """Return a predicate that matches plots with no null features and a valid label."""
    has_valid_label = col(COVER_TYPE).between(COVER_CLASSES[0], COVER_CLASSES[-1])
    return all_not_null(WIDE_FEATURES) & has_valid_label


def cover_examples(df: DataFrame, row_count: int, key: str) -> Examples:
    """Build examples for predicting cover type from the 10 numeric and 44 one-hot features."""
    return Examples(df, row_count, key, WIDE_FEATURES, COVER_TYPE, COVER_CLASSES)


class LandCoverInputs:
    """Lazily loaded land-cover datasets.

    Jobs that need only the CSV file also accept its path directly: a file, a folder of part files
    or a glob.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = InputFolder(spark, path)

    @cached_property
    def lines(self) -> DataFrame:
        """The raw lines of the labelled CSV file."""
        location = self.folder.location
        if location.is_folder() and self.folder.has("cover_lines"):
            return self.folder.lines("cover_lines")
        return read_lines(location.spark, location.path)

    @cached_property
    def labelled(self) -> DataFrame:
        """The well-formed CSV lines parsed into typed rows, without deduplication."""
        return parse_cover(self.lines)

    @cached_property
    def plots(self) -> DataFrame:
        """The newer plots. All features are nullable, and the label is null for unvisited plots."""
        plots = self.folder.table("cover_plots")
        return plots.withColumn(COVER_TYPE, col(COVER_TYPE).cast("double"))

    @cached_property
    def training_plots(self) -> DataFrame:
        """The plots with no null features and a valid label."""
        return self.plots.where(is_training_plot())

    @cached_property
    def line_examples(self) -> Examples:
        return cover_examples(self.labelled, self.lines.count(), "line_no")

    @cached_property
    def plot_examples(self) -> Examples:
        return cover_examples(self.training_plots, self.plots.count(), "plot_id")

    @cached_property
    def checks(self) -> DataFrame:
        """Predictions from other classifiers, with ground-truth labels from field visits."""
        return self.folder.table("cover_checks")
